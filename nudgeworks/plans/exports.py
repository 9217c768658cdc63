"""Queries over the directory tree of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs import prepare
from nudgeworks.operators import profiling
from nudgeworks.session import new_scratch_location
from nudgeworks.sources.csv_lines import read_lines
from nudgeworks.sources.tables import EXPORT_FILES, INDICATOR_ROWS


def preprocess_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align well-formed export lines by column name and split them into exactly 80% train and 20% test."""
    output_dir = new_scratch_location(spark, "preprocess")
    return prepare.preprocess(
        spark,
        EXPORT_FILES.within(data_dir),
        f"{output_dir}/train",
        f"{output_dir}/test",
    )


def csv_tree_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the tree, with whether a scan includes it and its column and line counts."""
    return profiling.build_file_manifest(
        read_lines(spark, EXPORT_FILES.within(data_dir))
    )


def empty_folder_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder contains CSV rows for a job to read."""
    return profiling.summarize_folders(csv_tree_manifest(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, to detect schema drift between files."""
    return profiling.infer_column_types(
        read_lines(spark, EXPORT_FILES.within(data_dir))
    )


def union_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the union schema of all exports and the completeness of each column."""
    return profiling.profile_union_schema(
        read_lines(spark, EXPORT_FILES.within(data_dir))
    )


def load_channel_first_11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load training and evaluation examples: any file's first 11 columns as indicators, the rest as a class code."""
    return prepare.load_leading_indicators(
        spark, EXPORT_FILES.within(data_dir), new_scratch_location(spark, "quarantine")
    )


def load_channel_last_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tuning examples: each CSV file's last four columns as a class code, the rest as indicators."""
    return prepare.load_trailing_labels(
        spark, EXPORT_FILES.within(data_dir), new_scratch_location(spark, "quarantine")
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the indicator table to CSV and return it as the downstream stage would read it."""
    return prepare.export_csv(
        spark,
        INDICATOR_ROWS.within(data_dir),
        new_scratch_location(spark, "indicator-csv"),
    )
