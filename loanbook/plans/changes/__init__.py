"""Change log and cursor queries."""
