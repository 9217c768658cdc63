"""Read job inputs from tables or CSV files and flag invalid rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.domain import (
    HOUSING_COLUMNS,
    HOUSING_FEATURES,
    HOUSING_TARGET,
    INDICATORS,
)
from nudgeworks.functions import csv_text, sql
from nudgeworks.operators import csv_records
from nudgeworks.operators.examples import IS_VALID, validate_examples
from nudgeworks.operators.sequences import sample_error_sql
from nudgeworks.session import cached
from nudgeworks.sources import storage
from nudgeworks.sources.checked import ValidatedRows
from nudgeworks.sources.csv_lines import LINE_KEY, CsvFiles, read_lines
from nudgeworks.sources.tables import HOUSING_BLOCKS, INDICATOR_ROWS, SEQUENCE_SAMPLES

LAYOUTS = ("first", "last", "names")

# Housing column names as they appear in CSV headers. The table's column names are also accepted.
HOUSING_HEADER = (
    "longitude",
    "latitude",
    "housingMedianAge",
    "totalRooms",
    "totalBedrooms",
    "population",
    "households",
    "medianIncome",
    "medianHouseValue",
)


@dataclass(frozen=True)
class Examples(ValidatedRows):
    """Validated rows with a ``features`` array of length ``width`` and a class ``code``."""

    width: int

    @classmethod
    def of_indicator_rows(
        cls, df: DataFrame, key_columns: tuple[str, ...] = ("row_id",)
    ) -> "Examples":
        """Build examples from a DataFrame with typed indicator and label columns."""
        return cls(
            validate_examples(df), key_columns, len(INDICATORS), is_usable=IS_VALID
        )


def require_files(files: CsvFiles, location: str) -> None:
    """Raise ``ValueError`` if the scan matched no files."""
    if files.headers.isEmpty():
        raise ValueError(f"There is no file to read in {location}")


@contextmanager
def read_examples(
    spark: SparkSession, location: str, layout: str = "first", width: int | None = None
) -> Iterator[Examples]:
    """Read examples from an indicator table or CSV files. Parsed CSV rows are cached within the ``with`` block.

    ``layout`` controls how CSV columns are mapped. ``first`` reads every file regardless of name, and ``width``
    defaults to 11. ``last`` reads only .csv files, which must all have the same width if ``width`` is omitted.
    In both layouts, a file must have ``width`` indicators followed by four labels, or the whole file is rejected.
    ``names`` maps columns by header name. The files may also be supplied as a table with a ``file_text`` column.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"Unknown layout {layout!r}; expected one of {', '.join(LAYOUTS)}"
        )
    storage.require_exists(spark, location)
    is_typed = (
        storage.is_parquet_path(location)
        and "file_text" not in spark.read.parquet(location).columns
    )
    if (is_typed or layout == "names") and width not in (None, len(INDICATORS)):
        raise ValueError(
            f"The rows of {location} are read as {len(INDICATORS)} indicators, not {width}"
        )
    if is_typed:
        yield Examples.of_indicator_rows(INDICATOR_ROWS.read(spark, location))
        return

    files = CsvFiles.at(spark, location, csv_only=layout != "first")
    if layout == "names":
        parsed_df = csv_records.parse_examples_by_name(files.lines())
    elif width or layout == "first":
        parsed_df = csv_records.parse_examples_by_shape(
            files.lines(), width or len(INDICATORS)
        )
    else:
        parsed_df = csv_records.parse_examples_by_label_count(files.lines())
    with cached(parsed_df):
        n_lines, widths = parsed_df.selectExpr(
            "count(*)", "collect_set(IF(problem IS NULL, size(features), NULL))"
        ).first()
        if not n_lines:
            require_files(files, location)
        if len(widths) > 1:
            raise ValueError(
                f"The files in {location} differ in their number of indicators, {sorted(widths)}; name one"
            )
        yield Examples(
            parsed_df, LINE_KEY, max(widths, default=width or len(INDICATORS))
        )


def read_housing(spark: SparkSession, location: str, channel: str) -> ValidatedRows:
    """Read and validate one channel of a housing table, or all rows of CSV files with columns matched by name."""
    error_reason = f"""CASE
        WHEN {sql.is_finite(*HOUSING_FEATURES)} IS NOT TRUE THEN 'bad_features'
        WHEN {sql.is_finite(HOUSING_TARGET)} IS NOT TRUE THEN 'bad_target'
    END"""
    if storage.is_parquet_path(location):
        housing_df = HOUSING_BLOCKS.read(spark, location).filter(
            f"channel = {sql.text(channel)}"
        )
        return ValidatedRows(
            housing_df.selectExpr("*", f"{error_reason} AS problem"), ("block_id",)
        )

    lines_df = csv_records.parse_data_lines(
        read_lines(spark, location, names=HOUSING_HEADER + HOUSING_COLUMNS)
    )
    n_columns = len(HOUSING_COLUMNS)
    column_indices = sql.array(
        f"greatest(places[{index}], places[{index + n_columns}])"
        for index in range(n_columns)
    )
    parsed_df = lines_df.selectExpr(
        "*",
        sql.pushdown_barrier(
            numbers=csv_text.parse_doubles(csv_text.cells_at(column_indices))
        ),
    )
    columns = (
        f"numbers[{index}] AS {name}" for index, name in enumerate(HOUSING_COLUMNS)
    )
    housing_df = parsed_df.selectExpr(
        *LINE_KEY,
        "line",
        *columns,
        f"IF(is_malformed, 'malformed', {error_reason}) AS problem",
    )
    return ValidatedRows(housing_df, LINE_KEY)


def read_samples(
    spark: SparkSession, location: str, channel: str, width: int, n_classes: int
) -> ValidatedRows:
    """Read and validate one channel of a sequence samples table."""
    samples_df = SEQUENCE_SAMPLES.read(spark, location).filter(
        f"channel = {sql.text(channel)}"
    )
    return ValidatedRows(
        samples_df.selectExpr("*", f"{sample_error_sql(width, n_classes)} AS problem"),
        ("sample_id",),
    )
