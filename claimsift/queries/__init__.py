"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the Parquet tables defined in :mod:`claimsift.sources.tables`. Queries that run
a job write to a new temporary folder; call the job directly to keep its output. Each ``*_sql``
module reimplements its sibling's exact queries in DuckDB SQL as a reference for the tests.
"""
