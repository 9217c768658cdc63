"""Read CSV files from a directory tree or a table of file contents into a table of numbered lines.

The *line table* has ``file_path``, ``row_no`` and ``line``. Data lines are numbered from 1, and every file also has
a file-level row with ``row_no`` 0, so empty files are still represented.

Each row also carries file metadata: the ``header``, ``n_columns``, and the indices of the requested
columns (``places``). These are computed once per chunk. A file skipped by the scan has only its file-level
row, with a null header.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit

from nudgeworks.domain import EXPORT_COLUMNS
from nudgeworks.functions import csv_text
from nudgeworks.session import checkpoint_to_shared_dir, get_parallelism
from nudgeworks.sources import storage
from nudgeworks.sources.file_tree import (
    CHUNK_BYTES,
    FileTree,
    UnsupportedFileSystemError,
    read_whole_files,
)
from nudgeworks.sources.tables import EXPORT_FILES

LINE_KEY = ("file_path", "row_no")
_FILE_START_EXPRS = ("0L AS lines_before", "string(NULL) AS header_line")
_LINES_PER_CHUNK = 512
# A string value in a table is under 2 GB, equivalent to at most this many scan partitions.
_PARTITIONS_IN_LARGEST_TEXT = 16


def read_lines(
    spark: SparkSession,
    location: str,
    csv_only: bool = True,
    names: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Read an export table, a directory tree or a single file as a line table."""
    return CsvFiles.at(spark, location, csv_only).lines(names)


@dataclass(frozen=True)
class CsvFiles:
    """Files split into bounded, line-aligned chunks (``pieces``). With ``csv_only``, only .csv paths are scanned.

    ``headers`` contains the ``header`` of each included file, computed from its first line only.
    """

    pieces: DataFrame
    headers: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, csv_only: bool = True
    ) -> "CsvFiles":
        """Load from an export table, a directory tree or a single file."""
        if storage.is_parquet_path(location):
            return cls.of_texts(EXPORT_FILES.read(spark, location), csv_only)
        try:
            return cls.of_tree(FileTree.open(spark, location), csv_only)
        except UnsupportedFileSystemError:
            return cls.of_texts(read_whole_files(spark, location), csv_only)

    @classmethod
    def of_texts(cls, files_df: DataFrame, csv_only: bool = True) -> "CsvFiles":
        """Build from a DataFrame with one ``file_path`` and its full ``file_text`` per row."""
        file_filter = _file_filter_sql(csv_only)
        text_expr = csv_text.strip_bom("file_text")
        lines_expr = csv_text.lines(f"IF({file_filter}, {text_expr}, NULL)")
        offsets_expr = (
            f"sequence(0, greatest(size(all_lines) - 1, 0), {_LINES_PER_CHUNK})"
        )
        chunks_expr = f"transform({offsets_expr}, start -> struct(start, slice(all_lines, start + 1, {_LINES_PER_CHUNK})))"
        chunks_df = (
            files_df.selectExpr(
                "file_path", f"{file_filter} AS is_taken", f"{lines_expr} AS all_lines"
            )
            .selectExpr(
                "file_path",
                "is_taken",
                "get(all_lines, 0) AS header_line",
                f"{chunks_expr} AS parts",
            )
            .selectExpr(
                "file_path",
                "is_taken",
                "header_line",
                "inline(parts) AS (start, lines)",
            )
        )
        indexed_df = _rebalance_chunks(chunks_df).selectExpr(
            "*", "bigint(start) AS lines_before"
        )
        return cls(
            _with_header(indexed_df),
            _parse_headers(files_df.filter(file_filter), text_expr),
        )

    @classmethod
    def of_tree(
        cls, tree: FileTree, csv_only: bool = True, chunk_bytes: int = CHUNK_BYTES
    ) -> "CsvFiles":
        """Build from a directory tree, splitting files into chunks so that none has to fit in one task.

        Files larger than one chunk are read twice. The first pass only finds the header and counts
        the lines in each chunk, so the second pass can number them without shuffling any text.
        """
        offsets_expr = f"sequence(0L, greatest(n_wanted - 1, 0), {chunk_bytes}L)"
        chunks_df = (
            tree.files.selectExpr(
                "*",
                f"{_file_filter_sql(csv_only)} AS is_taken",
                "IF(is_taken, n_bytes, 0) AS n_wanted",
            )
            .selectExpr("*", f"posexplode({offsets_expr}) AS (piece_no, start)")
            .selectExpr("*", f"least(start + {chunk_bytes}, n_wanted) AS stop")
        )
        indexed_df = chunks_df.filter(f"n_wanted <= {chunk_bytes}").selectExpr(
            "*", *_FILE_START_EXPRS
        )
        if tree.largest > chunk_bytes:
            line_counts_df = _with_lines(
                tree, chunks_df.filter(f"n_wanted > {chunk_bytes}")
            ).selectExpr(
                *chunks_df.columns,
                "size(lines) AS n_lines",
                "get(lines, 0) AS first_line",
            )
            lines_before = (
                "sum(n_lines) OVER (PARTITION BY file_path ORDER BY start) - n_lines"
            )
            header_line = "min_by(first_line, IF(n_lines > 0, start, NULL)) OVER (PARTITION BY file_path)"
            indexed_df = indexed_df.union(
                checkpoint_to_shared_dir(
                    line_counts_df.selectExpr(
                        *chunks_df.columns, lines_before, header_line
                    )
                )
            )
        header_chunks_df = chunks_df.filter("is_taken AND start = 0").withColumn(
            "stop", expr("bigint(NULL)")
        )
        return cls(
            _with_header(_with_lines(tree, indexed_df)),
            _parse_headers(tree.with_text(header_chunks_df), "text"),
        )

    def signature(self) -> str:
        """Return a fingerprint of the paths and lines of the included files."""
        return str(
            self.pieces.filter("is_taken")
            .selectExpr("bit_xor(xxhash64(file_path, start, lines))")
            .first()[0]
        )

    def lines(self, names: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
        """Return the line table, with the column indices of ``names`` in ``places``."""
        chunks_df = self.pieces.withColumn(
            "names", from_json(lit(json.dumps(names)), "array<string>")
        ).selectExpr(
            "*",
            "array_size(header) AS n_columns",
            f"{csv_text.column_indices('names')} AS places",
        )
        lines_expr = (
            "CASE WHEN n_columns > 0 THEN lines WHEN start = 0 THEN array('') END"
        )
        return chunks_df.selectExpr(
            "*", f"posexplode({lines_expr}) AS (place, line)"
        ).selectExpr(
            "file_path",
            "lines_before + place AS row_no",
            "line",
            "header",
            "n_columns",
            "places",
        )


def _file_filter_sql(csv_only: bool) -> str:
    return csv_text.is_csv_path("file_path") if csv_only else "true"


def _with_lines(tree: FileTree, chunks_df: DataFrame) -> DataFrame:
    return tree.with_text(chunks_df).selectExpr(
        *chunks_df.columns, f"{csv_text.lines('text')} AS lines"
    )


def _with_header(chunks_df: DataFrame) -> DataFrame:
    """Add the parsed ``header``. Malformed quoting yields no columns, so the file is treated as empty."""
    header_expr = csv_text.cells("coalesce(header_line, get(lines, 0))")
    return chunks_df.selectExpr(
        "*", f"IF(is_taken, coalesce({header_expr}, array()), NULL) AS header"
    )


def _parse_headers(files_df: DataFrame, text_expr: str) -> DataFrame:
    header_lines_df = files_df.selectExpr(
        f"{csv_text.first_line(text_expr)} AS header_line"
    )
    return header_lines_df.selectExpr(
        f"coalesce({csv_text.cells('header_line')}, array()) AS header"
    )


def _rebalance_chunks(chunks_df: DataFrame) -> DataFrame:
    """Repartition chunks across all cores, unless the scan is so large that no single file can cause a straggler."""
    n_partitions = chunks_df.rdd.getNumPartitions()
    n_cores = get_parallelism(chunks_df.sparkSession)
    if n_partitions > _PARTITIONS_IN_LARGEST_TEXT * n_cores:
        return chunks_df
    return chunks_df.repartition(max(n_partitions, n_cores), "file_path", "start")
