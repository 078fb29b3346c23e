"""Predefined queries over a directory of sensor tables. Each takes ``(spark, data_dir)``.

Queries that involve a job run it to completion in a new directory under ``spark.checkpoint.dir``
and return its output. Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
