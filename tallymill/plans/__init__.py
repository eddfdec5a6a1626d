"""End-to-end batch jobs, one module per domain.

Each module defines its jobs, which take DataFrames or paths, followed by predefined queries, which
take ``(spark, data_dir)`` and run a job on the standard tables in that directory. A sibling ``*_sql``
module provides equivalent DuckDB queries that the tests use as a reference.
"""
