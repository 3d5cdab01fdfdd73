"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that write output use a new root under the session's shared directory. The `*_sql`
modules define the equivalent DuckDB queries, and the tests compare the results.
"""
