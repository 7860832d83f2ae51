"""Predefined queries over a folder of Parquet tables, each called as ``query(spark, data_dir)``.

A plan only selects tables and parameters; the logic lives in the operators and jobs. Plans that
persist output write it to ``output_dir`` (by default a new folder under ``spark.checkpoint.dir``)
and return the data read back from it. Each ``*_sql`` module defines the equivalent DuckDB SQL,
which the tests use as a reference.
"""
