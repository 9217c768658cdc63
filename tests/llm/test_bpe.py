"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
from itertools import accumulate, product

import pytest
import regex
import tiktoken

from nudgeworks.llm import bpe, corpus, pieces, queries
from nudgeworks.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, write_corpus

FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'l",
    "l",
    "e",
    " ",
    "  ",
    "\n",
    "a",
    "word",
    "7",
    "!",
    "é",
    "\N{GRINNING FACE}",
    "\x1f",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return corpus.load_byte_vocabulary(spark)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=pieces.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choice(FRAGMENTS) * rng.choice((1, 1, 1, 9)) for _ in range(30))
        for _ in range(count)
    ]


def find_match_starts(text):
    return [match.start() for match in regex.finditer(pieces.SPLIT_PATTERN, text)]


def test_batched_piece_starts_match_regex():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("' \nslre7!", repeat=size)
    ]
    texts += [
        f"a{chr(code_point)}1 {chr(code_point)}'d" for code_point in range(0x3100)
    ] + ["it't we've I'm"]
    offsets = accumulate(map(len, texts), initial=0)
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for start in find_match_starts(text)
    ]
    assert pieces.piece_starts(texts).tolist() == expected
    assert pieces.piece_starts(["", ""]).tolist() == []


@pytest.mark.parametrize(
    ("size", "overlap"), [(1, 1), (3, 2), (7, 7), (16, 9), (40, 20)]
)
def test_merged_chunk_starts_match_single_scan(size, overlap):
    for text in generate_edge_case_texts(300):
        scans = [
            pieces.scan_chunk(text[start : start + size + overlap], start)
            for start in range(0, len(text), size)
        ]
        assert pieces.merge_chunk_starts(text, scans).tolist() == find_match_starts(
            text
        )


def test_chunked_encoding_matches_tiktoken_with_duplicate_ids_and_column_collisions(
    spark, vocabulary, expected_ids
):
    texts = [*generate_edge_case_texts(40), *EDGE_CASE_TEXTS[:10], "<|endoftext|>"]
    docs = make_documents_df(
        spark,
        [(doc_id, text) for text in texts for doc_id in (None, 1, 1)],
        "token_ids",
        "digest",
        "scan",
    )
    encoded_df = bpe.with_token_ids(docs, vocabulary, chunking=bpe.ChunkConfig(24, 12))
    rows = bpe.with_decoded_bytes(encoded_df, vocabulary).collect()
    assert len(rows) == 3 * len(texts)
    for row in rows:
        assert (row.token_ids, row.decoded, row.digest) == (
            expected_ids(row.text),
            (row.text or "").encode(),
            "mine",
        )


def test_digests_match_sha256_of_token_ids_and_text(spark, tmp_path, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = queries.token_digests(
        spark, write_corpus(tmp_path, enumerate(EDGE_CASE_TEXTS))
    ).collect()
    for row, text in zip(sorted(rows), EDGE_CASE_TEXTS, strict=True):
        ids = expected_ids(text)
        assert row[1:] == (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text or ""),
        )


def test_decoding_returns_raw_bytes_and_propagates_nulls(spark, vocabulary):
    df = create_local_df(
        spark,
        "token_ids array<int>",
        [([vocabulary.ranks[b"\xc3"]],), ([],), (None,), ([1, None],)],
    )
    assert [
        row.decoded for row in bpe.with_decoded_bytes(df, vocabulary).collect()
    ] == [b"\xc3", b"", None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
