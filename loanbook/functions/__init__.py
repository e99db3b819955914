"""Column expressions that define the ledger's conventions, shared by all operators."""
