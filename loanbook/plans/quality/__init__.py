"""Ledger loading, data quality checks and reconciliation."""
