"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

For a Hamming radius r, each bit position is assigned a non-zero vector of r + 1 bits, and each non-zero vector v
defines a mask of the positions whose vector has an odd dot product with v. Any r vectors are all orthogonal to some v,
so that mask excludes every bit in which two near-duplicate fingerprints differ. They therefore share a bucket in at
least one hash table, and there are no false negatives.

Oversized buckets are split instead of compared pairwise. Near duplicates within a bucket still differ in at most r of
the excluded bits, so the same construction is applied recursively to those bits. Each round halves the number of
excluded bits, until the buckets are small enough.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    sequence,
    struct,
    transform,
)

from nudgeworks.llm.arrays import is_run_start
from nudgeworks.llm.columns import text_bytes, make_text_udf, temp_column_name
from nudgeworks.llm.components import component_roots, local_component_roots
from nudgeworks.llm.scratch import materialize

HASH_SEED = 42
MAX_RADIUS = 7


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return each text's SimHash as a signed 64-bit integer. A bit is set if over half the shingle hashes set it.

    ASCII letters are lowercased, words are joined by a single space, and repeated shingles count once per occurrence.
    A text shorter than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts), "<i8"
            )
        ]

    return make_text_udf("bits bigint", compute_fingerprints)(text_bytes(text_col))[
        "bits"
    ]


def covering_masks(mask: Column, radius: int) -> Column:
    """Return extensions of ``mask`` such that any ``radius`` bits it excludes are all excluded by at least one."""
    n_masks = (1 << radius + 1) - 1
    bits = transform(
        sequence(lit(0), lit(63)),
        lambda i: call_function("shiftleft", lit(1).cast("long"), i),
    )
    excluded_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(vector: Column) -> Column:
        selected_bits = F.filter(
            excluded_bits,
            lambda _, i: bit_count((i % n_masks + 1).bitwiseAND(vector)) % 2 == 1,
        )
        return aggregate(selected_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return array_distinct(transform(sequence(lit(1), lit(n_masks)), extend_mask))


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket_rows: int = 512
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``parent`` over the distinct values of ``bits``, with the same
    connected components as the graph of all pairs within the Hamming radius.

    Buckets larger than ``max_bucket_rows`` are split further, which affects performance but never the result. Each
    task reduces its verified pairs to a spanning forest before emitting them.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS}")

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(buckets, radius)
            for buckets in _iter_complete_buckets(batches)
        )

    spark = fingerprints.sparkSession
    initial_masks = spark.range(1).select(covering_masks(col("id"), radius)).first()[0]
    members = fingerprints.select(
        "bits", explode(lit(initial_masks).cast("array<bigint>")).alias("mask")
    )
    candidates = None
    while True:
        members = members.selectExpr("mask", "bits & mask AS bucket", "bits")
        # Do not split a bucket with fewer than 2**radius excluded bits: some mask would exclude them all again.
        is_oversized = (col("count") > max_bucket_rows) & (
            bit_count(bitwise_not("mask")) >= 1 << radius
        )
        oversized_buckets = materialize(
            members.groupBy("mask", "bucket")
            .count()
            .filter(is_oversized)
            .drop("count"),
            "crowded-buckets",
        )
        leaf_members = members.join(oversized_buckets, ["mask", "bucket"], "left_anti")
        candidates = (
            leaf_members if candidates is None else candidates.union(leaf_members)
        )
        if oversized_buckets.isEmpty():
            break
        refined_masks = oversized_buckets.withColumn(
            "masks", covering_masks(col("mask"), radius)
        )
        members_to_split = materialize(
            members.join(refined_masks, ["mask", "bucket"]).select("bits", "masks"),
            "crowded-members",
        )
        members = members_to_split.select("bits", explode("masks").alias("mask"))
    partitioned = candidates.repartition("mask", "bucket").sortWithinPartitions(
        "mask", "bucket"
    )
    return partitioned.mapInArrow(
        find_partition_edges, "node bigint, parent bigint"
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return the key, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``radius`` bits, and the component id is the minimum key in
    the connected component. Null and blank texts all have fingerprint 0 and so form one group. Rows with a null key
    are grouped like any other; the component id is null only if every key in the group is null.
    """
    fingerprints = materialize(
        docs.select(
            col(key_col).alias("key"),
            fingerprint(text_col, shingle_words).alias("bits"),
        ),
        "fingerprints",
    )
    return fingerprints.join(
        _group_representatives(fingerprints, radius), "bits"
    ).select(
        col("key").alias(key_col),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("leader_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row from each group of ``near_duplicate_groups``: a row with the minimum key."""
    bits_col = temp_column_name()
    rep_key_col = temp_column_name()
    rep_bits_col = temp_column_name()
    fingerprinted = materialize(
        docs.withColumn(bits_col, fingerprint(text_col, shingle_words)), "fingerprinted"
    )
    representatives = _group_representatives(
        fingerprinted.select(col(key_col).alias("key"), col(bits_col).alias("bits")),
        radius,
    )
    representatives = (
        representatives.filter("bits = leader_bits")
        .select("leader_key", "leader_bits")
        .toDF(rep_key_col, rep_bits_col)
    )
    is_representative = col(key_col).eqNullSafe(col(rep_key_col)) & (
        col(bits_col) == col(rep_bits_col)
    )
    return (
        fingerprinted.join(representatives, is_representative, "left_semi")
        .dropDuplicates([key_col, bits_col])
        .drop(bits_col)
    )


def _group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct ``bits`` to the key and bits of its group's minimum-key row. Equal fingerprints share a node."""
    nodes = materialize(
        fingerprints.groupBy("bits").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    roots = component_roots(
        find_near_duplicate_edges(nodes.select("bits"), radius)
    ).toDF("bits", "root")
    nodes_with_roots = materialize(
        nodes.join(roots, "bits", "left").withColumn("root", coalesce("root", "bits")),
        "roots",
    )
    representatives = nodes_with_roots.groupBy("root").agg(
        F.min(struct(isnull("key"), "key", "bits")).alias("leader")
    )
    groups = nodes_with_roots.join(materialize(representatives, "leaders"), "root")
    return groups.selectExpr(
        "bits", "leader.key AS leader_key", "leader.bits AS leader_bits"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).tobytes()


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted (mask, bucket, bits) records as 3 x N arrays, never splitting a bucket across arrays."""
    carryover = np.zeros((3, 0), np.int64)
    for batch in batches:
        records = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        last_bucket_start = np.flatnonzero(is_run_start(records[0], records[1])).max(
            initial=0
        )
        carryover = records[:, last_bucket_start:]
        yield records[:, :last_bucket_start]
    yield carryover


def _build_spanning_forest(buckets: np.ndarray, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one reachable through near-duplicate pairs within the buckets."""
    masks, keys, bits = buckets
    bucket_ids = np.append(np.cumsum(is_run_start(masks, keys)), -1)
    unique_bits, nodes = np.unique(bits, return_inverse=True)
    roots = np.arange(len(unique_bits))
    indices = np.arange(len(bits))
    offset = 1
    while len(indices := indices[bucket_ids[indices] == bucket_ids[indices + offset]]):
        matches = indices[
            np.bitwise_count((bits[indices] ^ bits[indices + offset]).view(np.uint64))
            <= radius
        ]
        left_roots = roots[nodes[matches]]
        right_roots = roots[nodes[matches + offset]]
        if (left_roots != right_roots).any():
            roots = local_component_roots(len(unique_bits), left_roots, right_roots)[
                roots
            ]
        offset += 1
    child_nodes = np.flatnonzero(roots != np.arange(len(unique_bits)))
    return pa.record_batch(
        {"node": unique_bits[child_nodes], "parent": unique_bits[roots[child_nodes]]}
    )
