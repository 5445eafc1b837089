"""Read-only queries. Each takes a SparkSession and an input directory and returns a DataFrame.

The ``sql`` directory contains the equivalent SQL queries, which the tests use to verify results.
"""
