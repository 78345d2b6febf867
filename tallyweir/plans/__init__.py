"""Predefined pipelines that run the library on a directory of input tables.

Each plan is a function that takes `(spark, sf_dir)` and returns a DataFrame. `sf_dir` is the input
directory. Keyword arguments override the defaults. Plans that write tables also accept `output`, the
warehouse directory, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `_sql` module with an independent reference implementation in DuckDB
SQL. The tests compare their results.
"""
