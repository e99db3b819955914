"""Named queries that take a SparkSession and a directory of Parquet tables and return a DataFrame.

There is one package per subject area. Its ``queries`` module wires operators and jobs to the
tables, and its ``.sql`` files are the reference implementations that the tests compare against.
Queries that persist data write under ``output``, which defaults to a new work directory. Queries
given a ``payments_inbox`` read only the payment lines that have arrived there since the last run.
"""
