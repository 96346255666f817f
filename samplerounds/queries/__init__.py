"""Named queries that run the jobs with standard settings on a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
folder under ``spark.checkpoint.dir``. Constants ending in ``_SQL`` hold the equivalent DuckDB
query, and the tests compare the two results.
"""
