"""The property ledger: daily revenue and expense reports of the managed properties."""
