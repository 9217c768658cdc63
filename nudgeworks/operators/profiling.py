"""Profile a directory tree of exports. Each report is a map-side aggregation over the line table."""

from pyspark.sql import DataFrame

from nudgeworks.functions import csv_text
from nudgeworks.operators.csv_records import with_parsed_cells
from nudgeworks.operators.relational import aggregate_by
from nudgeworks.session import checkpoint_to_shared_dir

_COLUMN_KEY = ("place", "column_name", "is_first_of_its_name")
# Maximum number of lines per file whose type patterns are exploded in a single task.
_LEADING_LINES = 1_000


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per file, with column, well-formed row and malformed row counts for files scanned as CSV."""
    counts = aggregate_by(
        with_parsed_cells(lines),
        ["file_path", "n_columns"],
        n_lines="count_if(row_no > 0)",
        n_malformed="count_if(row_no > 0 AND is_malformed)",
    )
    return counts.selectExpr(
        "file_path",
        "n_columns IS NOT NULL AS is_csv",
        "n_columns",
        "IF(is_csv, n_lines - n_malformed, NULL) AS n_rows",
        "IF(is_csv, n_malformed, NULL) AS n_malformed",
    )


def summarize_folders(manifest: DataFrame) -> DataFrame:
    """Return recursive file and row counts per folder ('' for the root), and whether it has readable rows."""
    depths = "sequence(0, size(split(file_path, '/')) - 1)"
    folders = f"array_distinct(transform({depths}, depth -> substring_index(file_path, '/', depth)))"
    totals = aggregate_by(
        manifest.selectExpr("*", f"explode({folders}) AS folder"),
        ["folder"],
        n_files="count(*)",
        n_csv_files="count_if(is_csv)",
        n_rows="coalesce(sum(n_rows), 0)",
    )
    status = "CASE WHEN n_csv_files = 0 THEN 'no_csv' WHEN n_rows = 0 THEN 'no_rows' ELSE 'ok' END"
    return totals.selectExpr("*", f"{status} AS status")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed lines.

    A column with any text, or with no rows, is ``string``. A column containing only 64-bit integers is
    ``bigint``. A decimal point or a single missing value makes it ``double``.
    """
    inferred_type = """CASE
        WHEN n_filled > n_numbers OR n_lines = 0 THEN 'string'
        WHEN n_integers = n_lines THEN 'bigint'
        ELSE 'double'
    END"""
    return _column_counts(lines, "file_path").selectExpr(
        "file_path",
        "place + 1 AS column_no",
        "column_name",
        f"{inferred_type} AS inferred_type",
        "n_lines - n_filled AS n_missing",
        "n_filled - n_numbers AS n_text",
    )


def profile_union_schema(lines: DataFrame) -> DataFrame:
    """For each column of a union by name, count the files containing it and its numeric, text and null values."""
    counts_by_name = aggregate_by(
        _column_counts(lines).filter("is_first_of_its_name"),
        ["column_name"],
        n_files="sum(n_files)",
        n_filled="sum(n_filled)",
        n_numbers="sum(n_numbers)",
        n_lines_led="sum(IF(place = 0, n_lines, 0))",
    )
    counts = checkpoint_to_shared_dir(counts_by_name)
    # Every line has exactly one first column, so this sum is the union's row count.
    n_rows = counts.selectExpr("coalesce(sum(n_lines_led), 0)").first()[0]
    return counts.selectExpr(
        "column_name",
        "n_files",
        "n_numbers",
        "n_filled - n_numbers AS n_text",
        f"{n_rows}L - n_filled AS n_null",
    )


def _column_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Count files, well-formed lines and cells of each type, grouped by ``keys`` and column.

    Each line is first reduced to a type pattern with one letter per cell. Most lines in a file share a pattern,
    so patterns are aggregated before being exploded into one row per column.
    """
    type_pattern = f"array_join(transform(cells, cell -> {csv_text.kind('cell')}), '')"
    valid_lines = with_parsed_cells(lines).filter("row_no = 0 OR NOT is_malformed")
    line_patterns = valid_lines.selectExpr(
        "*", f"IF(row_no > 0, {type_pattern}, NULL) AS kinds"
    )
    patterns = aggregate_by(
        line_patterns, [*keys, "header", "kinds"], n="count(*)", first_row="min(row_no)"
    )
    cells = (
        _explode_and_partition_patterns(patterns, *keys)
        if keys
        else _explode_patterns(patterns)
    )
    return aggregate_by(
        cells,
        [*keys, *_COLUMN_KEY],
        n_files="sum(IF(kind IS NULL, n, 0))",
        n_lines="sum(IF(kind IS NULL, 0, n))",
        n_filled="sum(IF(kind IN ('i', 'n', 't'), n, 0))",
        n_numbers="sum(IF(kind IN ('i', 'n'), n, 0))",
        n_integers="sum(IF(kind = 'i', n, 0))",
    )


def _explode_patterns(patterns: DataFrame, *keys: str) -> DataFrame:
    """Explode each pattern into one row per column, with the cell type ``kind`` and pattern count ``n``."""
    return patterns.selectExpr(
        "*", "posexplode(header) AS (place, column_name)"
    ).selectExpr(
        *keys,
        "place",
        "column_name",
        "array_position(header, column_name) = place + 1 AS is_first_of_its_name",
        "substring(kinds, place + 1, 1) AS kind",
        "n",
    )


def _explode_and_partition_patterns(patterns: DataFrame, *keys: str) -> DataFrame:
    """Apply ``_explode_patterns``, partitioning by ``keys`` so the final aggregation needs no further shuffle.

    Patterns from a file's leading lines are shuffled before exploding, which moves far less data. A long file can
    have any number of other patterns, so those are pre-aggregated across all tasks and only the sums repartitioned.
    """
    # Set the partition count explicitly, or Spark would size tasks by the much smaller unexploded patterns.
    n_partitions = int(patterns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading_patterns = patterns.filter(f"first_row <= {_LEADING_LINES}").repartition(
        n_partitions, *keys
    )
    tail_cells = _explode_patterns(
        patterns.filter(f"first_row > {_LEADING_LINES}"), *keys
    )
    tail_counts = aggregate_by(
        tail_cells, [*keys, *_COLUMN_KEY, "kind"], n="sum(n)"
    ).repartition(n_partitions, *keys)
    return _explode_patterns(leading_patterns, *keys).unionByName(tail_counts)
