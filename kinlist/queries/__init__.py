"""Predefined queries over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take an
output folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Queries expressible in SQL have a ``*_SQL`` constant with a reference implementation in DuckDB's
dialect, written for clarity rather than performance. Tests compare each query with its reference.
"""
