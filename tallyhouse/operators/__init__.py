"""Domain-agnostic DataFrame operations: loads, joins, ordering and graph algorithms."""
