"""Small-file I/O and directory listings through Spark's Hadoop file system."""

import json
import re
from itertools import combinations, product
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries that Spark's writers create in an output directory.
_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.spark-staging-*}"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _below(folder: str, pattern: str) -> str:
    """Append a glob pattern to ``folder``, escaping any glob characters in ``folder`` itself."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/" + pattern


def is_parquet_path(location: str) -> bool:
    """Return whether a location has a ``.parquet`` extension."""
    return location.rstrip("/").endswith(".parquet")


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location to an absolute URI."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_exists(
    spark: SparkSession, location: str, what: str = "file or folder"
) -> None:
    """Raise a ``ValueError`` naming the location if it does not exist."""
    if not exists(spark, location):
        raise ValueError(f"There is no {what} at {location}")


def n_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under a location."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def table_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when a table's files are added, removed or rewritten. Reads only metadata."""
    require_exists(spark, location)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, _below(folder, pattern))
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString().split("/") for status in fs.globStatus(path) or ()
    )
    return sorted("/".join(parts[-depth:]) for parts in matches)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Write a small file, creating parent directories as needed."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, location))


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small JSON file, creating parent directories as needed."""
    write_bytes(spark, location, json.dumps(value).encode())


def require_disjoint_paths(
    spark: SparkSession, inputs: list[str], outputs: list[str]
) -> None:
    """Raise if an output path equals, contains or is nested under an input or another output."""
    uris = {
        location: to_absolute_uri(spark, location).rstrip("/") + "/"
        for location in inputs + outputs
    }
    for left, right in [*product(inputs, outputs), *combinations(outputs, 2)]:
        if uris[left].startswith(uris[right]) or uris[right].startswith(uris[left]):
            raise ValueError(f"The locations {left} and {right} overlap")


def overwrite_writer(rows: DataFrame, location: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous output at ``location``.

    Raises if the location contains anything other than the files of a previous Spark write, which
    catches most mistyped paths.
    """
    fs, path = _resolve_hadoop_path(rows.sparkSession, location)
    _, output_glob = _resolve_hadoop_path(
        rows.sparkSession, _below(location, _SPARK_OUTPUT_GLOB)
    )
    if fs.exists(path) and len(fs.listStatus(path)) > len(
        fs.globStatus(output_glob) or ()
    ):
        raise ValueError(
            f"Refusing to replace {location}, which holds more than an earlier output"
        )
    return rows.write.mode("overwrite").option("path", location)


def write_table(rows: DataFrame, location: str) -> None:
    """Write ``rows`` as a Parquet directory, overwriting any previous output."""
    overwrite_writer(rows, location).format("parquet").save()


def write_and_reload(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` with ``write_table`` and read them back from ``location``."""
    write_table(rows, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
