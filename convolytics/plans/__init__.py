"""Predefined analyses, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Plans that write tables use a new
directory under ``spark.checkpoint.dir``. Each group of plans has a matching ``*_sql`` module with
DuckDB reference queries, which the tests use to compute the expected results.
"""
