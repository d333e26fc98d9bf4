"""Predefined queries over a directory of Parquet tables, each taking ``(spark, tables_dir)``.

The ``*_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL and is
not designed to scale. The tests compare the two results.
"""
