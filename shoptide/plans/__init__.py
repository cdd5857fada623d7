"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that persist tables accept an optional ``warehouse`` directory, which lets later calls resume
from the previous run. If it is omitted, they use a new directory under ``spark.checkpoint.dir``.

All queries share the definitions of *launch*, *order* and *line* in ``records``. Dates and hours are
in UTC, strings are compared exactly, and null amounts and quantities are treated as 0 in sums.

Each ``*_sql`` module provides DuckDB reference queries for testing the corresponding PySpark module.
"""
