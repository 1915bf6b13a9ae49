"""Predefined queries that run each job and operator on a directory of Parquet datasets.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write tables use
their own warehouse under `spark.checkpoint.dir` and never modify `data_dir`. If the nightly job does
not also write those tables, the query accepts a `warehouse` directory to persist them in.
Queries that can be expressed in SQL have a `.sql` file of the same name in the same directory.
"""
