"""Encode a corpus as blocks of exact word ids for n-gram counting and scoring.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token. The vocabulary is sharded by
word hash. Words are deduplicated within each block, so even the most frequent word is sent to its shard only once per
block. Ids are assigned in descending order of frequency: frequent words get small ids, and a word's count can be
looked up from its id in a small table with one entry per *distinct* count.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from nudgeworks.llm import packets
from nudgeworks.llm.arrays import concat_ranges, sum_by_index
from nudgeworks.llm.columns import concat_bytes, text_bytes
from nudgeworks.llm.packets import PARTITION_ID, pack, unpack
from nudgeworks.llm.scratch import materialize_bucketed

BLOCK_BYTES = 8 << 20
# The id for out-of-vocabulary words and for the padding before a document.
UNKNOWN_ID = 0
# Words are never empty, so the empty string marks the end of a document. It is also the context for the first word.
_END_TOKEN = b""
_BLOCK_COLUMNS = (
    "keys array<bigint>, learns array<boolean>, tokens binary, words binary"
)
_SHARD_COLUMNS = f"{PARTITION_ID} bigint, words binary, runs array<struct<count: bigint, n_words: bigint>>"


@dataclass(frozen=True)
class WordCounts:
    """The distinct word counts in descending order, and the number of words with each. Ids follow this order.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, which bounds the size of this table.
    """

    counts: np.ndarray
    n_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The total number of tokens counted."""
        return int(self.counts @ self.n_words)

    @property
    def first_ids(self) -> np.ndarray:
        """The first word id for each distinct count."""
        return np.cumsum(self.n_words) - self.n_words + 1

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for ``UNKNOWN_ID``."""
        return np.append(0, self.counts)[
            np.searchsorted(self.first_ids, ids, side="right")
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary.

    Each row of ``shards`` holds packed ``words``, most frequent first, and their run-length encoded counts in ``runs``.
    """

    shards: DataFrame
    n_shards: int
    counts: WordCounts

    @classmethod
    def of(cls, shards: DataFrame) -> Self:
        """Build a vocabulary from a DataFrame of shards."""
        runs = (
            shards.select(inline("runs"))
            .groupBy("count")
            .sum("n_words")
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(
            shards,
            shards.count(),
            WordCounts(*(column.to_numpy() for column in runs.columns)),
        )


@dataclass(frozen=True)
class WordCorpus:
    """Blocks of encoded documents and the vocabulary used to encode them."""

    blocks: DataFrame
    n_blocks: int
    vocabulary: Vocabulary


@dataclass(frozen=True)
class TokenBlock:
    """A block flattened into one sequence of ``codes``, which index into its sorted ``ids``.

    Each document is prefixed with padding and an end token, used only as context. ``positions`` indexes all other
    tokens.
    """

    ids: np.ndarray
    codes: np.ndarray
    positions: np.ndarray
    n_tokens: np.ndarray
    learns: np.ndarray


def index_corpus(
    docs: DataFrame,
    learn_from: Column | None = None,
    vocabulary: Vocabulary | None = None,
    text_col: str = "text",
    key_col: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> WordCorpus:
    """Encode the full text of each document as word ids.

    Null text is treated as empty. ``key_col`` is an integer column that may contain nulls or duplicates.

    ``learn_from`` selects the training documents (default: all), and the vocabulary is built from all of their words.
    If a fitted model's ``vocabulary`` is passed instead, the corpus is encoded for scoring only.
    """
    is_training = lit(vocabulary is None) & (
        lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    )
    input_df = docs.select(
        col(key_col).cast("long").alias("key"),
        is_training.alias("learns"),
        text_bytes(text_col).alias("text"),
    )
    blocks = packets.build_blocks(
        input_df, block_bytes, _BLOCK_COLUMNS, _tokenise_block
    )
    n_blocks = blocks.count()
    n_shards = (
        vocabulary.n_shards
        if vocabulary
        else packets.choose_n_shards(docs.sparkSession, n_blocks, 1)
    )
    word_packets = packets.send(
        blocks.select(PARTITION_ID, "words"), partial(_send_words, n_shards=n_shards)
    )
    if vocabulary is None:
        counts_df = packets.deliver(
            word_packets,
            packets.shards(docs.sparkSession, n_shards),
            _count_words,
            _SHARD_COLUMNS,
        )
        vocabulary = Vocabulary.of(
            materialize_bucketed(counts_df, PARTITION_ID, "vocabulary")
        )

    lookup_ids = partial(_lookup_word_ids, counts=vocabulary.counts)
    responses = packets.deliver_lookups(
        word_packets, n_blocks, _with_offsets(vocabulary.shards), n_shards, lookup_ids
    )
    ids_df = responses.groupBy(PARTITION_ID).applyInArrow(
        _ids_by_code, f"{PARTITION_ID} bigint, ids binary"
    )
    indexed_df = blocks.drop("words").join(
        materialize_bucketed(ids_df, PARTITION_ID, "word-ids").hint("shuffle_hash"),
        PARTITION_ID,
    )
    return WordCorpus(indexed_df, n_blocks, vocabulary)


def build_token_block(block: pa.StructScalar, order: int) -> TokenBlock:
    """Flatten a block, padding it so that n-grams up to ``order`` never cross a document boundary."""
    n_words, tokens = unpack(block["tokens"].as_py())
    ids, code_map = np.unique(
        np.append(*unpack(block["ids"].as_py()), UNKNOWN_ID), return_inverse=True
    )
    doc_starts = np.cumsum(n_words + order + 1) - n_words - 1
    codes = np.zeros(doc_starts[-1] + n_words[-1] + 1, np.int32)
    codes[concat_ranges(doc_starts, n_words)] = code_map[tokens]
    codes[doc_starts - 1] = codes[doc_starts + n_words] = code_map[0]
    is_training = block["learns"].values.to_numpy(zero_copy_only=False)
    return TokenBlock(
        ids, codes, concat_ranges(doc_starts, n_words + 1), n_words + 1, is_training
    )


def _pack_words(words: pa.Array, *columns: np.ndarray) -> bytes:
    return pack(pc.binary_length(words).to_numpy(), concat_bytes(words), *columns)


def _unpack_words(*payloads: bytes) -> tuple[pa.Array, list[np.ndarray]]:
    """Deserialize and concatenate one or more ``_pack_words`` payloads into words and their associated columns."""
    lengths, data, *columns = zip(
        *(unpack(payload, widen=False) for payload in payloads), strict=True
    )
    offsets = np.append(0, np.cumsum(np.concatenate(lengths))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(data))]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return words, [
        np.concatenate(parts, dtype=np.int64, casting="unsafe") for parts in columns
    ]


def _tokenise_block(docs: pa.Table) -> tuple:
    """Tokenise and dictionary-encode a block. Its dictionary has the end token, then words by descending frequency."""
    # These two functions only inspect ASCII bytes, so the text need not be valid UTF-8.
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(docs["text"].combine_chunks().view(pa.string()))
    )
    encoded = pa.concat_arrays(
        [pa.array([_END_TOKEN]), token_lists.flatten().view(pa.binary())]
    ).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()[1:]
    # Drop the empty strings produced by leading or trailing whitespace.
    doc_indices = pc.list_parent_indices(token_lists).to_numpy()[dict_indices > 0]
    dict_indices = dict_indices[dict_indices > 0]
    frequency_order = np.append(
        0, 1 + np.argsort(-np.bincount(dict_indices)[1:], kind="stable")
    )
    codes = np.argsort(frequency_order).astype(np.int32)[dict_indices]

    is_training = docs["learns"].to_numpy()
    counts = np.bincount(
        codes[is_training[doc_indices]], minlength=len(frequency_order)
    )
    counts[0] = is_training.sum()
    tokens = pack(np.bincount(doc_indices, minlength=docs.num_rows), codes)
    return (
        docs["key"].to_pylist(),
        is_training,
        tokens,
        _pack_words(encoded.dictionary.take(frequency_order), counts),
    )


def _send_words(block: pa.StructScalar, n_shards: int) -> Iterator[tuple]:
    """Hash-partition a block's words into per-shard packets of words, counts and delta-encoded codes."""
    words, (counts,) = _unpack_words(block["words"].as_py())
    shards = (
        np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64)
        % n_shards
    )
    shards, codes = np.divmod(
        np.sort(shards * len(words) + np.arange(len(words))), len(words)
    )
    for shard, shard_slice in packets.partition_slices(shards):
        shard_codes = codes[shard_slice]
        yield shard, block[PARTITION_ID].as_py(), _pack_words(
            words.take(shard_codes),
            counts[shard_codes],
            np.diff(shard_codes, prepend=0),
        )


def _count_words(shard: pa.StructScalar, arrived: pa.Table) -> Iterator[tuple]:
    words = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    if arrived.num_rows:
        words, (counts, _) = _unpack_words(*arrived["payload"].to_pylist())
    encoded = words.filter(counts > 0).dictionary_encode()
    totals = sum_by_index(encoded.indices.to_numpy(), counts[counts > 0])
    runs = zip(
        *(column[::-1].tolist() for column in np.unique(totals, return_counts=True)),
        strict=True,
    )
    yield shard[PARTITION_ID].as_py(), _pack_words(
        encoded.dictionary.take(np.argsort(-totals, kind="stable"))
    ), list(runs)


def _with_offsets(shards: DataFrame) -> DataFrame:
    """Add ``offsets``: for each run in a shard, the number of words with the same count in preceding shards."""
    offset_expr = f"sum(n_words) OVER (PARTITION BY count ORDER BY {PARTITION_ID}) - n_words AS before"
    runs = shards.select(PARTITION_ID, inline("runs")).selectExpr("*", offset_expr)
    offsets = runs.groupBy(PARTITION_ID).agg(
        expr("sort_array(collect_list(struct(count, before)), false).before AS offsets")
    )
    return shards.join(offsets.hint("shuffle_hash"), PARTITION_ID, "left")


def _lookup_word_ids(
    shard: pa.StructScalar, arrived: pa.Table, counts: WordCounts
) -> Iterator[tuple]:
    if not arrived.num_rows:
        return
    shard_words, _ = _unpack_words(shard["words"].as_py())
    run_counts, n_words = (
        column.to_numpy() for column in shard["runs"].values.flatten()
    )
    first_ids = counts.first_ids[
        np.searchsorted(-counts.counts, -run_counts)
    ] + np.array(shard["offsets"].as_py() or [], np.int64)
    ids = np.append(concat_ranges(first_ids, n_words), UNKNOWN_ID)

    requests = [_unpack_words(payload) for payload in arrived["payload"].to_pylist()]
    indices = (
        pc.index_in(pa.concat_arrays([words for words, _ in requests]), shard_words)
        .fill_null(len(shard_words))
        .to_numpy()
    )
    responses = np.split(
        ids[indices], np.cumsum([len(words) for words, _ in requests])[:-1]
    )
    for sender, (_, (_, code_deltas)), word_ids in zip(
        arrived["sender"].to_pylist(), requests, responses, strict=True
    ):
        yield sender, shard[PARTITION_ID].as_py(), pack(code_deltas, word_ids)


def _ids_by_code(answers: pa.Table) -> pa.Table:
    code_deltas, word_ids = zip(
        *map(unpack, answers["payload"].to_pylist()), strict=True
    )
    codes = np.concatenate(list(map(np.cumsum, code_deltas)))
    ids = np.empty(len(codes), np.int64)
    ids[codes] = np.concatenate(word_ids)
    return pa.table({PARTITION_ID: answers[PARTITION_ID][:1], "ids": [pack(ids)]})
