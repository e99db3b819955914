"""Loan statement generation, partner delivery, and portfolio analytics on Apache Spark."""
