"""Batch job entry points. Each takes a SparkSession and paths, and writes its results to the given output paths."""
