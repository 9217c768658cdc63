"""Materialize intermediate tables in shared scratch storage to truncate lineage and survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.session import new_scratch_location, setting

# Makes Spark delete a write's shuffle files as soon as the write finishes, since they are never read again.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Multi-megabyte rows need row groups that flush after a few rows, and do not benefit from dictionaries or statistics.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch location as Parquet and read it back, so it is computed only once."""
    spark = df.sparkSession
    location = new_scratch_location(spark, label)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


def materialize_bucketed(df: DataFrame, key_col: str, label: str) -> DataFrame:
    """Like ``materialize``, but tuned for large rows and bucketed so grouping or joining on ``key_col`` avoids a shuffle."""
    spark = df.sparkSession
    table_name = f"nudgeworks_{uuid.uuid4().hex}"
    writer = df.write.options(
        path=new_scratch_location(spark, label),
        compression="zstd",
        **_LARGE_ROW_OPTIONS,
    )
    n_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        writer.bucketBy(n_buckets, key_col).saveAsTable(table_name, format="parquet")
    table = spark.table(table_name)
    # The query plan retains the file locations and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return table
