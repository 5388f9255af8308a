"""Spark job definitions.

Each job takes its inputs and output directories. It is accompanied by queries with the signature
``(spark, data_dir) -> DataFrame``, which run the job on the tables in ``data_dir``, write to a new
directory under ``spark.checkpoint.dir`` and return the result. Inputs are never modified.

The ``*_sql`` modules compute the same results in DuckDB SQL as an independent check.
"""
