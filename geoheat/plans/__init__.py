"""Queries and jobs over a data folder: each function takes (spark, root).

``root`` is a folder holding the input tables as ``<name>.parquet``. Jobs
that store results write under ``geoheat.session.output_root(spark)``.
Beside each query sits, where one can state its result, an SQL text over
the same tables that tests run on DuckDB.
"""
