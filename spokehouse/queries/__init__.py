"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of raw tables, or a warehouse they were ingested into, and is never
written to. Jobs that persist tables use a new warehouse under ``spark.checkpoint.dir``. For
durable storage, pass ``warehouse`` to the queries that accept it, or use the command line or
``spokehouse.plans``.

Most modules have a companion ``_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare each query's output with its reference.
"""
