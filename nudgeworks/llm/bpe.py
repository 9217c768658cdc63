"""Byte-level BPE: encode text to token ids and decode token ids to bytes.

A regex pre-tokenizes each text into *pieces*, which are encoded independently. Long texts are split into overlapping
chunks and scanned in parallel, assuming that each chunk starts on a piece boundary. A misaligned scan soon reaches a
true boundary and is correct from then on, so adjacent chunks are merged at a boundary found by both scans.
The resulting pieces are then encoded. A short text is a single chunk.
"""

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    when,
    xxhash64,
)

from nudgeworks.functions.arrow import from_ragged
from nudgeworks.llm.byte_merges import Vocabulary
from nudgeworks.llm.columns import (
    SLICE_BYTES,
    broadcast_model,
    slice_by_size,
    temp_column_name,
)
from nudgeworks.llm.pieces import piece_starts, scan_chunk, merge_chunk_starts
from nudgeworks.sources import storage

MAX_VOCABULARY_BYTES = 64 << 20
# Pieces are deduplicated within batches of this many bytes, so each distinct piece is encoded once per batch.
_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class ChunkConfig:
    """Chunking settings: a chunk starts every ``size`` characters and overlaps the next by ``overlap`` characters."""

    size: int = 16_384
    overlap: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.size:
            raise ValueError("The overlap must be positive and at most the chunk size")


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file of at most ``MAX_VOCABULARY_BYTES``, with one Base64-encoded token and its rank per line."""
    storage.require_exists(spark, path, "rank file")
    if storage.n_bytes(spark, path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"The rank file {path} is too large to send to every executor")
    lines = map(
        bytes.split, filter(bytes.strip, storage.read_bytes(spark, path).splitlines())
    )
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    key: str = "doc_id",
    chunking: ChunkConfig = ChunkConfig(),
) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text without special tokens. Null or empty text yields no tokens.

    Only texts longer than one chunk are shuffled. ``key`` acts as a salt that distributes duplicate long texts across
    tasks; it may be null or non-unique. Invalid UTF-8 bytes are read as the Unicode replacement character.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array, scans: pa.Array) -> pa.Array:
        batches = slice_by_size(pc.binary_length(texts).to_numpy(), _GROUP_BYTES)
        return pa.concat_arrays(
            [
                _encode_texts(texts[batch], scans[batch], broadcast_vocab.value)
                for batch in batches
            ]
        )

    clean_text = make_valid_utf8(coalesce(col(text), lit("")))
    is_long = length(clean_text) > chunking.size
    digest_col = temp_column_name()
    scans_col = temp_column_name()
    long_docs = docs.filter(is_long).withColumn(
        digest_col, concat_ws(":", sha2(clean_text, 256), xxhash64(key))
    )
    scans_df = _scan_chunk_boundaries(
        long_docs.select(col(digest_col).alias("digest"), clean_text.alias("text")),
        chunking,
    )
    all_docs = docs.filter(~is_long).unionByName(
        long_docs.join(
            scans_df.toDF(digest_col, scans_col).hint("merge"), digest_col
        ).drop(digest_col),
        allowMissingColumns=True,
    )
    return all_docs.withColumn("token_ids", encode_udf(clean_text, scans_col)).drop(
        scans_col
    )


def with_decoded_bytes(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated token bytes. It is null if the id array or any of its elements is null.

    The result is binary because a token may end in the middle of a character. Out-of-vocabulary ids raise an error.
    """
    broadcast_tokens = broadcast_model(df.sparkSession, vocabulary.tokens)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_batches = [
            pc.binary_join(
                from_ragged(
                    broadcast_tokens.value.take(id_lists[batch].flatten()),
                    lengths[batch],
                ),
                b"",
            )
            for batch in slice_by_size(lengths, SLICE_BYTES)
        ]
        return pa.concat_arrays(decoded_batches)

    return df.withColumn("decoded", when(col(ids).isNotNull(), decode_udf(ids)))


def _pretokenize(texts: pa.Array, scans: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of every piece and the piece count per text. ``scans`` is null for single-chunk texts."""
    strings = texts.to_pylist()
    offsets = np.cumsum([0, *map(len, strings)])
    if scans.null_count == len(scans):
        starts = piece_starts(strings)
    else:
        boundaries = (
            [scan.values.to_numpy() for scan in text_scans.values or ()]
            for text_scans in scans
        )
        starts = np.concatenate(
            [
                offset + merge_chunk_starts(*args)
                for offset, *args in zip(offsets, strings, boundaries)
            ]
        )
    data = np.frombuffer("".join(strings).encode() + b" ", np.uint8)
    # In UTF-8, every byte except a continuation byte starts a character.
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[np.append(starts, -1)].astype(
        np.int32
    )
    pieces = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    )
    return pieces, np.diff(np.searchsorted(starts, offsets))


def _encode_texts(texts: pa.Array, scans: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    batches = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES // 4)
    pieces, n_pieces = zip(
        *(_pretokenize(texts[batch], scans[batch]) for batch in batches), strict=True
    )
    dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
    ids = vocabulary.encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.cumsum(np.concatenate([[0], *n_pieces]))), ids.values
    )


def _scan_chunk_boundaries(texts: DataFrame, chunking: ChunkConfig) -> DataFrame:
    """Return one row per ``digest`` with the piece boundaries found in each chunk of its ``text``, in chunk order."""

    @arrow_udf("array<int>")
    def scan_udf(chunks: pa.Array, starts: pa.Array) -> pa.Array:
        scans = [
            scan_chunk(chunk.as_py(), start.as_py())
            for chunk, start in zip(chunks, starts, strict=True)
        ]
        return pa.array(scans, pa.list_(pa.int32()))

    # A regex splits the text in a single pass, whereas each ``substring`` call would rescan it from the start.
    # The possessive quantifier avoids stack growth, even when character widths alternate.
    split_expr = f"regexp_extract_all(text, '(?s).{{1,{chunking.size}}}+', 0)"
    overlap_expr = f"transform(parts, (part, at) -> concat_ws('', part, left(get(parts, at + 1), {chunking.overlap})))"
    return (
        texts.selectExpr(
            "digest",
            f"posexplode(transform(array({split_expr}), parts -> {overlap_expr})[0]) AS (at, chunk)",
        )
        .repartition("digest", "at")
        .dropDuplicates(["digest", "at"])
        .select("digest", scan_udf("chunk", col("at") * chunking.size).alias("scan"))
        .groupBy("digest")
        .agg(sort_array(collect_list("scan")))
    )
