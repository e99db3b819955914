"""Credit risk models trained on the ledger's history with Spark MLlib."""
