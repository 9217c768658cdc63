"""Spark session setup and helpers for shared storage, checkpointing, caching and partitioning."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONF = "spark.checkpoint.dir"
# Keep the last value of a duplicate JSON key instead of rejecting the document.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_MIN_ROWS_PER_TASK = 12_000
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
}


def start_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="nudgeworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/nudgeworks/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory so downstream reads benefit from column pruning."""
    location = new_scratch_location(rows.sparkSession, prefix)
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return Spark's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def repartition_small_scan(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition a small scan by the SQL expressions ``keys`` to parallelize expensive per-row work.

    A scan with at least one partition per core is returned unchanged, so large inputs are never shuffled.
    If ``n_rows`` is given, the partition count is capped to avoid the overhead of tiny tasks.
    """
    n_partitions = get_parallelism(df.sparkSession)
    if n_rows is not None:
        n_partitions = min(n_partitions, n_rows // _MIN_ROWS_PER_TASK)
    if n_partitions <= 1 or df.rdd.getNumPartitions() >= n_partitions:
        return df
    return df.repartition(n_partitions, *map(expr, keys))


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model or a learning curve."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
