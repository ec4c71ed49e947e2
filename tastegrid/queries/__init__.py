"""Predefined queries over a directory of the rating service's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take a ``folder``,
which defaults to a new directory under ``spark.checkpoint.dir``; pass a previous run's directory to resume it.
Queries that can be expressed in SQL have a reference DuckDB statement defined next to them, and the tests
compare the two results.
"""
