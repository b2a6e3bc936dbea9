"""Predefined queries over an extract, configured for the September 2026 month-end close.

Each query takes a SparkSession and the directory of a Parquet extract and returns a DataFrame. Queries
that run a job publish to a scratch location and return the published output. Each module has a
matching `*_sql.py` with reference implementations in plain DuckDB SQL, which the tests compare against.
"""
