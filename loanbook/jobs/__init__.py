"""Batch jobs that read a ledger, apply operators, and write or deliver the result."""
