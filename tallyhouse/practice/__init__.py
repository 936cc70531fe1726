"""The practice's client master data: clients and their traits, services and departments."""
