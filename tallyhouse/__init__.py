"""Spark jobs for an accounting firm's warehouse: property ledger, clients, payroll and billing."""

__version__ = "0.1.0"
