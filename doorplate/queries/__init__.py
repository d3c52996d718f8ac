"""Predefined queries over a data directory that holds the register's tables as ``<name>.parquet``.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that write output
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
