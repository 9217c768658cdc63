"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

A suffix is a *duplicate* if its longest previous factor, among documents with a smaller key, reaches the minimum match
length. A single suffix array would be many times the size of the corpus, so suffixes are partitioned into many small
arrays such that matching suffixes always land in the same one:

1. A suffix's *anchor* is the minimum hash of the short substrings in its prefix (a minimiser). Matching suffixes have
   the same anchor, as do runs of adjacent suffixes, which are shuffled as a single text segment.
2. Anchors are counted across the corpus. An anchor found in only one document cannot be part of a match.
3. Each block sorts its candidate suffixes and deduplicates them locally, emitting only the first occurrence. Even a
   passage found in a third of all documents is therefore sent only once per block.
4. The remaining suffixes are sharded by anchor or, for skewed anchors, by a hash of the full prefix. Each shard sorts
   its suffixes and reports the duplicates back to their blocks.

Hashes are used only for partitioning. Matches are always verified by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nudgeworks.llm import packets
from nudgeworks.llm.arrays import (
    mix64,
    is_run_start,
    concat_ranges,
    find_consecutive_runs,
    sum_by_index,
)
from nudgeworks.llm.columns import slice_by_size, text_bytes
from nudgeworks.llm.packets import PARTITION_ID, pack, unpack
from nudgeworks.llm.suffix_order import longest_previous_factors

BLOCK_BYTES = 8 << 20
_HASHES_PER_STEP = 1 << 15
_SUFFIXES_PER_SORT = 1 << 15
_TAG_BITS = 32
_N_LANES = 256
# Sentinel sender id for the packet that returns a block's locally resolved matches to that block.
_LOCAL_MATCHES_SENDER = -1
_RESULT_SCHEMA = "key bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class _SearchConfig:
    """Settings shared by all tasks: the minimum match length, the shard count and the anchor skew threshold."""

    length: int
    n_shards: int
    crowded_from: int

    def address(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to an address with the shard id in the high bits and a per-shard tag in the low bits."""
        return (mix64(mix64(hashes)) % np.uint64(self.n_shards << _TAG_BITS)).view(
            np.int64
        )


@dataclass(frozen=True)
class _Block:
    """Documents sorted by key (ascending, nulls last), with their byte offsets."""

    keys: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> Self:
        keys = row["keys"].values.drop_null().to_numpy()
        offsets = np.append(0, np.cumsum(row["lengths"].values.to_numpy()))
        return cls(keys, offsets, np.frombuffer(row["data"].as_buffer(), np.uint8))

    def key_at(self, positions: np.ndarray) -> np.ndarray:
        return self.keys[np.searchsorted(self.offsets, positions, side="right") - 1]


@dataclass(frozen=True)
class _SuffixRuns:
    """Runs of suffixes that start at consecutive bytes of a block and have the same address."""

    addresses: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray, addresses: np.ndarray) -> Self:
        run_starts, sizes = find_consecutive_runs(positions, addresses)
        return cls(addresses[run_starts], positions[run_starts], sizes)

    @classmethod
    def by_address(cls, parts: list[Self]) -> Self:
        """Concatenate the runs in ``parts`` and stable-sort them by address."""
        columns = np.hstack(
            [
                np.zeros((3, 0), np.int64),
                *([part.addresses, part.starts, part.sizes] for part in parts),
            ]
        )
        return cls(*columns)[np.argsort(columns[0], kind="stable")]

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        return _SuffixRuns(self.addresses[index], self.starts[index], self.sizes[index])

    def portions(self) -> Iterator[Self]:
        """Yield address-sorted runs in batches of about ``_SUFFIXES_PER_SORT`` suffixes, never splitting an address."""
        group_starts = np.flatnonzero(is_run_start(self.addresses))
        boundaries = np.append(group_starts, len(self.addresses))
        for batch in slice_by_size(
            np.add.reduceat(self.sizes, group_starts), _SUFFIXES_PER_SORT
        ):
            yield self[boundaries[batch.start] : boundaries[batch.stop]]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    text_col: str = "text",
    key_col: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
    crowded_from: int = 4_096,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller key.

    Returns one row per row of ``docs``: its integer key, its UTF-8 length ``n_bytes``, the maximal ``removed`` byte
    ranges (``start``, exclusive ``end``) and the ``kept`` bytes, which may be invalid UTF-8 if a range splits a
    character. Matches never span documents and are found in the original input, not in the text left after removal.
    Null text is treated as empty. Rows with equal keys are not deduplicated against each other, and rows with a null
    key are excluded from matching and left intact.

    ``block_bytes`` and ``crowded_from`` (the run count at which an anchor is treated as skewed and split) affect only
    performance, not the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has at least one byte")
    spark = docs.sparkSession
    keyed_texts = docs.select(
        col(key_col).cast("long").alias("key"), text_bytes(text_col).alias("text")
    )
    schema = "keys array<bigint>, lengths array<bigint>, data binary, n_bytes bigint"
    blocks = packets.build_blocks(keyed_texts, block_bytes, schema, _build_sorted_block)
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    search = _SearchConfig(
        min_bytes, packets.choose_n_shards(spark, n_bytes, block_bytes), crowded_from
    )
    shards = packets.shards(spark, search.n_shards)

    anchors = packets.send(blocks, partial(_send_anchors, search=search))
    shared_anchors = packets.deliver(
        anchors, shards, partial(_find_shared_anchors, search=search)
    )
    suffixes = packets.deliver(
        shared_anchors, blocks, partial(_send_suffixes, search=search)
    )
    duplicates = packets.deliver(
        suffixes, shards, partial(_find_duplicate_suffixes, search=search)
    )
    return packets.deliver(
        duplicates,
        blocks,
        partial(_remove_duplicate_spans, search=search),
        _RESULT_SCHEMA,
    ).withColumnRenamed("key", key_col)


def _build_sorted_block(docs: pa.Table) -> tuple:
    docs = docs.sort_by("key")
    data = b"".join(docs["text"].to_pylist())
    return (
        docs["key"].to_pylist(),
        pc.binary_length(docs["text"]).to_pylist(),
        data,
        len(data),
    )


def _hash_substrings(
    data: np.ndarray, length: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the ``length``-byte substring at each start offset, reading up to eight bytes at a time."""
    width = min(8, 1 << length.bit_length() - 1)
    hashes = np.uint64(length)
    for offset in [*range(0, length - width, width), length - width]:
        words = np.ndarray(
            len(data) - length + 1, f"<u{width}", data, offset, strides=(1,)
        )
        hashes = mix64(hashes ^ words[starts].astype(np.uint64))
    return hashes


def _anchor_runs(block: _Block, search: _SearchConfig) -> _SuffixRuns:
    """Group suffixes into runs by anchor, skipping null-key documents and suffixes too short to match."""
    anchor_bytes = (search.length + 1) // 2
    window_size = search.length - anchor_bytes + 1
    lengths = np.diff(block.offsets)[: len(block.keys)]
    n_starts = np.maximum(lengths - search.length + 1, 0)
    is_start = np.repeat(
        np.tile([True, False], len(lengths)),
        np.stack([n_starts, lengths - n_starts], axis=1).ravel(),
    )

    parts = []
    for offset in range(0, len(is_start) - search.length + 1, _HASHES_PER_STEP):
        end = min(offset + _HASHES_PER_STEP + search.length - 1, len(is_start))
        min_hashes = _hash_substrings(block.data[offset:end], anchor_bytes)
        width = 1
        while step := min(width, window_size - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        starts = np.flatnonzero(
            is_run_start(min_hashes, is_start[offset : offset + len(min_hashes)])
        )
        runs = _SuffixRuns(
            search.address(min_hashes[starts]),
            offset + starts,
            np.diff(starts, append=len(min_hashes)),
        )
        parts.append(runs[is_start[runs.starts]])
    return _SuffixRuns.by_address(parts)


def _send_anchors(row: pa.StructScalar, search: _SearchConfig) -> Iterator[tuple]:
    """Emit each distinct anchor in a block, with its run count and whether it occurs in multiple documents there."""
    block = _Block.of(row)
    runs = _anchor_runs(block, search)
    group_starts = np.flatnonzero(is_run_start(runs.addresses))
    n_runs = np.diff(group_starts, append=len(runs.addresses))
    in_multiple_docs = block.key_at(runs.starts[group_starts]) != block.key_at(
        runs.starts[group_starts + n_runs - 1]
    )
    shards, tags = np.divmod(runs.addresses[group_starts], 1 << _TAG_BITS)
    return packets.scatter(
        row[PARTITION_ID].as_py(), shards, tags, n_runs, in_multiple_docs
    )


def _find_shared_anchors(
    shard: pa.StructScalar, arrived: pa.Table, search: _SearchConfig
) -> Iterator[tuple]:
    """Send each block its anchors that occur in multiple documents, flagging the skewed ones."""
    if not arrived.num_rows:
        return
    senders, (tags, n_runs, in_multiple_docs) = packets.gather(arrived)
    anchor_ids = np.unique(tags, return_inverse=True)[1]
    is_shared = (sum_by_index(anchor_ids, 1 + in_multiple_docs) > 1)[anchor_ids]
    is_skewed = (sum_by_index(anchor_ids, n_runs) >= search.crowded_from)[anchor_ids]
    yield from packets.scatter(
        shard[PARTITION_ID].as_py(),
        senders[is_shared],
        tags[is_shared],
        is_skewed[is_shared],
    )


def _send_suffixes(
    row: pa.StructScalar, arrived: pa.Table, search: _SearchConfig
) -> Iterator[tuple]:
    """Resolve matches within a block, and send its remaining suffixes with a shared anchor to their shards."""
    if not arrived.num_rows:
        return
    block_id = row[PARTITION_ID].as_py()
    block = _Block.of(row)
    shards, (tags, is_skewed) = packets.gather(arrived)
    shared_addresses = shards << _TAG_BITS | tags
    runs = _anchor_runs(block, search)
    indices = np.minimum(
        np.searchsorted(shared_addresses, runs.addresses), len(shared_addresses) - 1
    )
    unresolved_runs, local_matches = _resolve_local_matches(
        block, runs[shared_addresses[indices] == runs.addresses], search.length
    )

    needs_split = (
        is_skewed[np.searchsorted(shared_addresses, unresolved_runs.addresses)] > 0
    )
    skewed_starts = concat_ranges(
        unresolved_runs.starts[needs_split], unresolved_runs.sizes[needs_split]
    )
    rehashed_runs = _SuffixRuns(
        search.address(_hash_substrings(block.data, search.length, skewed_starts)),
        skewed_starts,
        np.ones_like(skewed_starts),
    )
    outgoing = _SuffixRuns.by_address([unresolved_runs[~needs_split], rehashed_runs])
    for shard, part in packets.partition_slices(outgoing.addresses >> _TAG_BITS):
        starts = outgoing.starts[part]
        sizes = outgoing.sizes[part]
        segments = block.data[concat_ranges(starts, sizes + search.length - 1)]
        yield shard, block_id, pack(
            outgoing.addresses[part] % _N_LANES,
            block.key_at(starts),
            starts,
            sizes,
            segments,
        )
    # Route the local matches back to this block through a shard, with the complemented block id as the sender.
    yield int(
        search.address(np.array([block_id]))[0] >> _TAG_BITS
    ), ~block_id, local_matches


def _resolve_local_matches(
    block: _Block, candidates: _SuffixRuns, length: int
) -> tuple[_SuffixRuns, bytes]:
    """Deduplicate suffixes within a block, returning the first occurrences and a payload of local matches.

    The payload holds the runs of duplicates and of *same-key repeats*: suffixes that only match an earlier suffix with
    the same key, and so are removed only if that suffix is.
    """
    is_group_start = is_run_start(candidates.addresses)
    is_singleton = is_group_start & np.append(is_group_start[1:], True)
    unresolved_runs = [candidates[is_singleton]]
    duplicate_parts = []
    repeat_parts = []
    for batch in candidates[~is_singleton].portions():
        positions = concat_ranges(batch.starts, batch.sizes)
        addresses = np.repeat(batch.addresses, batch.sizes)
        factors = longest_previous_factors(
            block.data,
            positions,
            np.repeat(block.key_at(batch.starts), batch.sizes),
            length,
        )
        is_duplicate = factors.lengths >= length
        distances = positions - positions[factors.first_equal]
        is_first = distances == 0
        is_same_key_repeat = (distances > 0) & ~is_duplicate
        unresolved_runs.append(_SuffixRuns.of(positions[is_first], addresses[is_first]))
        duplicate_parts.append(
            _SuffixRuns.of(
                positions[is_duplicate], np.zeros(is_duplicate.sum(), np.int64)
            )
        )
        repeat_parts.append(
            _SuffixRuns.of(positions[is_same_key_repeat], distances[is_same_key_repeat])
        )
    duplicates = _SuffixRuns.by_address(duplicate_parts)
    repeats = _SuffixRuns.by_address(repeat_parts)
    local_matches = pack(
        duplicates.starts,
        duplicates.sizes,
        repeats.starts,
        repeats.sizes,
        repeats.addresses,
    )
    return _SuffixRuns.by_address(unresolved_runs), local_matches


def _find_duplicate_suffixes(
    shard: pa.StructScalar, arrived: pa.Table, search: _SearchConfig
) -> Iterator[tuple]:
    """Sort a shard's suffixes in batches of lanes (address buckets), and send each block its runs of duplicates."""
    senders, payloads = [], []
    for sender, payload in zip(
        arrived["sender"].to_pylist(), arrived["payload"], strict=True
    ):
        if sender < 0:
            yield ~sender, _LOCAL_MATCHES_SENDER, payload.as_py()
        else:
            payloads.append(unpack(payload.as_py(), widen=False))
            senders.append(np.full(len(payloads[-1][0]), sender))
    if not payloads:
        return
    *columns, segments = zip(*payloads, strict=True)
    lanes, keys, starts, sizes = (
        np.concatenate(parts, dtype=np.int64, casting="unsafe") for parts in columns
    )
    data = np.concatenate(segments)
    senders = np.concatenate(senders)
    offsets = np.cumsum(sizes + search.length - 1) - (sizes + search.length - 1)

    duplicate_parts = []
    for batch in _SuffixRuns.by_address(
        [_SuffixRuns(lanes, np.arange(len(lanes)), sizes)]
    ).portions():
        positions = concat_ranges(offsets[batch.starts], batch.sizes)
        run_ids = np.repeat(batch.starts, batch.sizes)
        is_duplicate = (
            longest_previous_factors(
                data, positions, keys[run_ids], search.length
            ).lengths
            >= search.length
        )
        positions = positions[is_duplicate]
        run_ids = run_ids[is_duplicate]
        duplicate_parts.append(
            _SuffixRuns.of(
                positions - offsets[run_ids] + starts[run_ids], senders[run_ids]
            )
        )
    duplicates = _SuffixRuns.by_address(duplicate_parts)
    yield from packets.scatter(
        shard[PARTITION_ID].as_py(),
        duplicates.addresses,
        duplicates.starts,
        duplicates.sizes,
    )


def _ranges_to_mask(size: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within the given ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, starts + sizes, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _remove_duplicate_spans(
    row: pa.StructScalar, arrived: pa.Table, search: _SearchConfig
) -> Iterator[tuple]:
    """Yield each document in a block with its duplicate byte ranges removed."""
    block = _Block.of(row)
    is_removed = np.zeros(len(block.data), bool)
    if arrived.num_rows:
        payloads = [unpack(payload) for payload in arrived["payload"].to_pylist()]
        starts, sizes = (
            np.concatenate([columns[i] for columns in payloads]) for i in (0, 1)
        )
        is_duplicate = _ranges_to_mask(len(block.data), starts, sizes)
        repeat_starts, repeat_sizes, distances = payloads[0][2:]
        repeat_positions = concat_ranges(repeat_starts, repeat_sizes)
        is_duplicate[repeat_positions] = is_duplicate[
            repeat_positions - np.repeat(distances, repeat_sizes)
        ]
        starts, ends = _mask_to_ranges(is_duplicate)
        is_removed = _ranges_to_mask(
            len(block.data), starts, ends - starts + search.length - 1
        )
    for key, (start, end) in zip(
        row["keys"].as_py(), pairwise(block.offsets.tolist()), strict=True
    ):
        removed_mask = is_removed[start:end]
        spans = (
            list(
                zip(
                    *(bounds.tolist() for bounds in _mask_to_ranges(removed_mask)),
                    strict=True,
                )
            )
            if removed_mask.any()
            else []
        )
        yield key, end - start, spans, block.data[start:end][~removed_mask].tobytes()
