"""Billing: monthly payslip counts per contract, and the contract updates that charge for them."""
