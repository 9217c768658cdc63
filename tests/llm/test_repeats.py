"""Tests for substring deduplication against a brute-force reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from nudgeworks.llm import packets, queries, repeats
from nudgeworks.llm.suffix_order import longest_previous_factors, previous_smaller
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import load_table


def reference_repeat_removal(rows, length):
    """Yield the key, size in bytes, removed spans and remaining bytes for each row."""
    rows, min_key_by_substring = [
        (key, (text or "").encode()) for key, text in rows
    ], {}
    for key, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            min_key_by_substring.setdefault(data[offset : offset + length], key)
    for key, data in rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if key is not None else 0):
            if min_key_by_substring[data[offset : offset + length]] < key:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield key, len(data), spans, bytes(
            value for value, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_pack_unpack_round_trip():
    columns = [
        np.array([0, 255, 256]),
        np.array([-(2**63), 2**63 - 1]),
        np.array([2**40]),
        np.array([0.1]),
        np.zeros(0, int),
    ]
    np.testing.assert_equal(packets.unpack(packets.pack(*columns)), columns)


@pytest.mark.parametrize("size", [0, 1, 2, 37, 256])
def test_previous_smaller_returns_nearest_index(size):
    values = np.random.default_rng(size).integers(0, 9, size)
    expected = [
        max((j for j in range(i) if values[j] < values[i]), default=-1)
        for i in range(size)
    ]
    assert previous_smaller(values).tolist() == expected


def test_longest_previous_factors_match_brute_force():
    rng = np.random.default_rng(0)
    data = rng.choice(np.array([0, 1, 200], np.uint8), 310, p=[0.7, 0.2, 0.1])
    ranks = rng.integers(0, 6, 300)
    suffixes = [data[i : i + 10].tobytes() for i in range(300)]
    factors = longest_previous_factors(data, np.arange(300), ranks, 10)
    for i, suffix in enumerate(suffixes):
        earlier = (other for other, rank in zip(suffixes, ranks) if rank < ranks[i])
        assert factors.lengths[i] == max(
            (len(os.path.commonprefix([suffix, other])) for other in earlier), default=0
        )
        assert factors.first_equal[i] == suffixes.index(suffix)


def test_query_matches_reference_deduplication(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        *load_table(small_dir, "documents")["text"].to_pylist(),
    ]
    rows = sorted(
        queries.repeated_passages(
            spark, write_corpus(tmp_path, enumerate(texts))
        ).collect()
    )
    assert rows == [
        (
            key,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for key, size, spans, remaining in reference_repeat_removal(
            enumerate(texts), 50
        )
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowded_from"),
    [(50, 3_000, 4_096), (20, 1_500, 5), (9, 10**6, 3), (1, 900, 2)],
)
def test_result_is_independent_of_block_size_and_skew_threshold(
    spark, length, block_bytes, crowded_from
):
    rng = random.Random(length)
    passages = [generate_text(i, 4 + 3 * i) for i in range(8)] + [
        "ab" * 70,
        "é" * 60,
        "\x00" * 55,
    ]
    texts = [
        "".join(rng.choice(passages) + generate_text(i + j, 2) for j in range(i % 4))
        for i in range(120)
    ]
    rows = [
        (rng.choice([None, -(2**62), 2**62, *range(-5, 60)]), text)
        for text in [*texts, None]
    ]
    docs = make_documents_df(spark, rows + rows[:5], "key", "place", "kept")
    actual = repeats.remove_duplicate_substrings(
        docs, length, block_bytes=block_bytes, crowded_from=crowded_from
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_repeat_removal(rows + rows[:5], length), key=repr
    )
