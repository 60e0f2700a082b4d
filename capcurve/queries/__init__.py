"""Predefined queries. Each takes ``(spark, data_dir)`` and reads from a directory of raw tables.

Queries that write data use a new warehouse under the session's checkpoint directory,
which lasts until the application ends. To persist results, run the jobs in ``capcurve.plans``
against your own warehouse. Each ``*_sql`` module reproduces its companion module's results in DuckDB
SQL, as an independent check.
"""
