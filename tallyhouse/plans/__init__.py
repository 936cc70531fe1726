"""End-to-end jobs, each exposed as a single function that a scheduler can run and safely retry."""
