"""Predefined analytical queries on the bank's tables. Each takes a SparkSession and a data directory.

Queries with an exact result have an independent DuckDB SQL reference implementation in the
corresponding `_sql` module, which the tests compare against the Spark output.
"""
