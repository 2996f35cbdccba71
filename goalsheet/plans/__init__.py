"""Batch reports, with one package per subject area.

In each package, ``jobs`` contains the entry points, which take a SparkSession and a data directory.
The other modules implement the logic as DataFrame transformations, and the ``.sql`` files contain
equivalent DuckDB queries that the tests compare against.
"""
