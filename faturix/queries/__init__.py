"""Predefined queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``NAME.parquet`` and is never modified. Queries that write output
use a new folder under ``spark.checkpoint.dir`` or, when given a ``location``, overwrite their previous
output there. Where a result can be expressed in plain SQL, the matching ``_sql`` module provides a
DuckDB reference query, and the tests check that both return the same result.
"""
