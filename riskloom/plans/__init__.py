"""Runnable jobs: each reads tables from a data folder, applies operators and returns a DataFrame.

A job is called as ``job(spark, data_dir)``. Jobs that write output also take ``output_dir``,
which defaults to a new folder under ``spark.checkpoint.dir``. Each module has a matching
``*_sql`` module of DuckDB reference queries, and the tests compare their results.
"""
