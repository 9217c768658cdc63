"""Readers and writers for tables, CSV directory trees, reports and models.

A *location* is any path or URI accessible to Spark. A location ending in ``.parquet`` is a Parquet
file or directory; any other input location is a directory tree or a single file.
"""
