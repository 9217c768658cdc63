"""Predefined queries over a data directory that stores each input table as ``<name>.parquet``.

Every query takes a SparkSession and that directory and returns a DataFrame. Queries that run a job give it a new
scratch location in the session's shared directory. Where a result can be specified exactly, the matching ``_sql``
module provides reference DuckDB SQL, and the tests compare the query against it.
"""
