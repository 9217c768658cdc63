"""Data-parallel trainers. Rows stay on the executors; only model-sized aggregates are collected to the driver."""
