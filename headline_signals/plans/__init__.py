"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB SQL reference
implementations that the tests compare the jobs against.
"""
