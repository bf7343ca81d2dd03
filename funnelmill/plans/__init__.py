"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also take a ``work_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Queries that land or stream their input redeliver it
on every run, so they need a new ``work_dir`` each time.

Each module has a companion ``_sql`` module that expresses the same results in plain DuckDB SQL, and the
tests compare the two.
"""
