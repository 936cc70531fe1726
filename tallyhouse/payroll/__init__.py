"""Payroll: companies, pay periods, payslips and contractor payments."""
