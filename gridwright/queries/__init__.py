"""Predefined queries over the standard tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables or files use a new folder under ``spark.checkpoint.dir``. Each query module
has a matching ``*_sql`` module with the DuckDB reference SQL that its results are tested against.
"""
