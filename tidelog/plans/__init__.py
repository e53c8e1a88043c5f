"""Predefined pipelines over a directory of loyalty tables.

Each plan is a function `(spark, data_dir) -> DataFrame`. The input directory is never modified:
plans that write use a scratch directory under `spark.checkpoint.dir` and return the data read back
from it. Each plan with an exact result is followed by a `<PLAN>_SQL` constant containing the
equivalent DuckDB query; the tests compare the two results.
"""
