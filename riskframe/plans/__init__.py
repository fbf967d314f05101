"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job write to a new path in the cluster's shared directory and return the written
output. Where a result can be expressed in SQL, the matching ``_sql`` module has the DuckDB
equivalent.
"""
