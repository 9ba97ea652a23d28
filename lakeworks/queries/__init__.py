"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job or report on a directory of raw tables.

Some accept extra parameters, such as ``run_time``, with fixed defaults for reproducible results.
Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the written data.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
