"""Payment ledger jobs: reconciliation, as-of balances, USD valuation, ownership rollups, migration and skewed joins."""
