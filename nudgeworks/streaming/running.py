"""Helpers for starting a streaming query and awaiting its termination."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

# Default bucket count for the large tables maintained by streaming jobs.
N_BUCKETS = 16

# No watermark evicts the state, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> None:
    """Process all available data and stop or, if ``every`` is set, trigger at that interval until stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_partition_path(table_path: str, batch_id: int) -> str:
    """Return a micro-batch's partition path. A replayed batch overwrites it, which makes appends idempotent."""
    return f"{table_path}/batch_id={batch_id}"
