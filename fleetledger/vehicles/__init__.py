"""DataFrame transformations for the vehicle feed, the vehicle master and the ledger's value set."""
