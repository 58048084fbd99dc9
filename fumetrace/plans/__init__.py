"""Predefined queries. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Queries that write tables or files use a scratch directory that is removed when the application exits.
To keep that output, call the underlying job with your own output directory.
"""
