"""Risk scores, customer segments and forecasts from models trained on the ledger."""
