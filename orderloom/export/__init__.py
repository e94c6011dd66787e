"""Export runs that read shop tables, publish feeds and commit the ledger."""
