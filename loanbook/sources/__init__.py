"""Data sources and storage: the ledger, the database and persisted tables."""
