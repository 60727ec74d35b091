"""Predefined queries: functions that take ``(spark, folder)``, where ``folder`` holds the warehouse tables.

The input folder is never modified. Queries that run a write job point it at a new warehouse in the
session's shared folder and return its output, so any job can be tried safely.

Each ``*_sql`` module holds the DuckDB reference SQL that tests compare its matching query module against.
"""
