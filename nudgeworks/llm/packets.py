"""Shuffle many small records as a few compressed rows.

One Spark row per record is too expensive for operators that produce a record for every word or byte of a corpus.
Instead, they store the corpus as *blocks* of whole documents and split the key space into *shards*. Each block or
shard is a logical *partition*, identified by ``PARTITION_ID``. All records sent from one partition to another are
encoded as a single *packet* of compressed columns, and Spark shuffles and groups the packets.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nudgeworks.llm.arrays import is_run_start
from nudgeworks.llm.columns import slice_by_size
from nudgeworks.llm.scratch import shuffle_partitions, materialize_bucketed

PARTITION_ID = "place"
PACKET_SCHEMA = f"{PARTITION_ID} bigint, sender bigint, payload binary"
# Column header: type code, delta-encoding flag and length.
_HEADER_FORMAT = "<c?I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SLICES_PER_BLOCK = 16
_BATCH_BYTES = 4 << 20


def pack(*columns: np.ndarray) -> bytes:
    """Compress numeric columns into a packet payload.

    Non-negative integer columns are delta-encoded if sorted, then downcast. Integers are stored by byte plane.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        is_delta = False
        if column.dtype.kind == "i" and column.min(initial=0) >= 0:
            is_delta = bool((column[1:] >= column[:-1]).all())
            column = np.diff(column, prepend=0) if is_delta else column
            column = column.astype(np.min_scalar_type(int(column.max(initial=0))))
        chunks.append(
            compressor.compress(
                struct.pack(
                    _HEADER_FORMAT, column.dtype.char.encode(), is_delta, len(column)
                )
            )
        )
        for plane in (
            np.ascontiguousarray(column)
            .view(np.uint8)
            .reshape(-1, _n_planes(column.dtype))
            .T
        ):
            chunks += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes, widen: bool = True) -> list[np.ndarray]:
    """Decode a payload into columns. Integers and booleans are upcast to int64 unless ``widen`` is False."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    columns, offset = [], 0
    while offset < len(data):
        type_code, is_delta, length = struct.unpack_from(_HEADER_FORMAT, data, offset)
        column = np.empty(length, type_code.decode())
        offset = offset + _HEADER_BYTES
        for plane in column.view(np.uint8).reshape(-1, _n_planes(column.dtype)).T:
            plane[:] = np.frombuffer(data, np.uint8, len(plane), offset)
            offset += len(plane)
        if is_delta or (widen and column.dtype.kind != "f"):
            column = column.astype(np.int64)
        columns.append(np.cumsum(column) if is_delta else column)
    return columns


def gather(packets: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unpack one or more packets of equal-length columns into per-record sender IDs and concatenated columns."""
    unpacked = [unpack(payload) for payload in packets["payload"].to_pylist()]
    senders = np.repeat(
        packets["sender"].to_numpy(), [len(columns[0]) for columns in unpacked]
    )
    return senders, [np.concatenate(chunks) for chunks in zip(*unpacked, strict=True)]


def batch_packets(packets: pa.Table) -> Iterator[pa.Table]:
    """Yield packets in batches of a few megabytes, for callers that can unpack them incrementally."""
    return (
        packets[chunk]
        for chunk in slice_by_size(
            pc.binary_length(packets["payload"]).to_numpy(), _BATCH_BYTES
        )
    )


def partition_slices(partition_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each partition ID and the slice of its records. Each partition's records must be contiguous."""
    boundaries = [
        *np.flatnonzero(is_run_start(partition_ids)).tolist(),
        len(partition_ids),
    ]
    return (
        (int(partition_ids[start]), slice(start, stop))
        for start, stop in pairwise(boundaries)
    )


def scatter(
    sender: int, partition_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield one packet per destination partition. Each partition's records must be contiguous."""
    return (
        (dest, sender, pack(*(column[chunk] for column in columns)))
        for dest, chunk in partition_slices(partition_ids)
    )


def choose_n_shards(spark: SparkSession, size: int, shard_size: int) -> int:
    """Return a shard count that keeps shards within ``shard_size``, with at least one per shuffle partition."""
    return max(shuffle_partitions(spark), math.ceil(size / shard_size))


def shards(spark: SparkSession, n_shards: int) -> DataFrame:
    """Return one row per shard, containing only its partition ID."""
    return spark.range(n_shards, numPartitions=1).toDF(PARTITION_ID)


def build_blocks(
    df: DataFrame, block_bytes: int, schema: str, build_row: Callable[[pa.Table], tuple]
) -> DataFrame:
    """Materialize one row, created by ``build_row``, per ``block_bytes`` of the binary ``text`` column.

    The assignment of documents to blocks depends on input row order. Materializing fixes that assignment, so a task
    retried later reads the same block under the same partition ID.
    """
    schema = f"{PARTITION_ID} bigint, {schema}"
    arrow_schema = _ddl_to_arrow_schema(schema)

    def generate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, table in enumerate(
            _rebatch_by_bytes(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield _batch([(block_id, *build_row(table))], arrow_schema)

    return materialize_bucketed(
        df.mapInArrow(generate_blocks, schema), PARTITION_ID, "blocks"
    )


def send(
    partitions: DataFrame, make_packets: Callable[[pa.StructScalar], Iterable[tuple]]
) -> DataFrame:
    """Apply ``make_packets`` to each row of ``partitions`` and return the resulting packets."""
    arrow_schema = _ddl_to_arrow_schema(PACKET_SCHEMA)

    def generate_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _batch(make_packets(row), arrow_schema)
            for batch in batches
            for row in batch.to_struct_array()
        )

    return partitions.mapInArrow(generate_packets, PACKET_SCHEMA)


def deliver(
    packets: DataFrame,
    partitions: DataFrame,
    handler: Callable[[pa.StructScalar, pa.Table], Iterable[tuple]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Cogroup each partition's single row with its packets, sorted by sender, and return the rows from ``handler``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(partition: pa.Table, incoming_packets: pa.Table) -> pa.Table:
        rows = handler(
            partition.to_struct_array()[0], incoming_packets.sort_by("sender")
        )
        return pa.Table.from_batches([_batch(rows, arrow_schema)])

    # Assign fresh attribute IDs so the same DataFrame can be used in several steps of one query plan.
    aliased_df = partitions.toDF(*partitions.columns)
    return (
        aliased_df.groupBy(PARTITION_ID)
        .cogroup(packets.groupBy(PARTITION_ID))
        .applyInArrow(process_group, schema)
    )


def deliver_lookups(
    requests: DataFrame,
    n_blocks: int,
    tables: DataFrame,
    n_shards: int,
    handler: Callable[[pa.StructScalar, pa.Table], Iterable[tuple]],
) -> DataFrame:
    """Run ``deliver`` for lookup requests to read-only shards.

    When a large corpus queries only a few shards, the shards are replicated and the requests are salted by sender,
    so that each replica serves at most about two blocks' worth of requests.
    """
    n_replicas = math.ceil(n_blocks / (2 * n_shards))
    if n_replicas <= 1:
        return deliver(requests, tables, handler)
    salted_df = requests.withColumn(
        PARTITION_ID,
        expr(f"{PARTITION_ID} + {n_shards} * pmod(xxhash64(sender), {n_replicas})"),
    )
    replicas_df = tables.withColumn(
        PARTITION_ID,
        expr(
            f"explode(sequence({PARTITION_ID}, {n_shards * n_replicas - 1}L, {n_shards}L))"
        ),
    )
    return deliver(salted_df, replicas_df, handler).withColumn(
        "sender", col("sender") % n_shards
    )


def _n_planes(dtype: np.dtype) -> int:
    return 1 if dtype.kind == "f" else dtype.itemsize


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)] or [[]] * len(schema),
        schema,
    )


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that a block of empty texts is also bounded.
        sizes = pc.binary_length(batch["text"]).to_numpy() + 32
        for chunk in slice_by_size(sizes, math.ceil(target_bytes / _SLICES_PER_BLOCK)):
            buffer.append(batch[chunk])
            buffered_bytes += int(sizes[chunk].sum())
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
