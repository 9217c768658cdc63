"""Tests for SimHash fingerprints, covering masks and connected components against an all-pairs reference."""

import random
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from nudgeworks.llm import queries, simhash
from nudgeworks.llm.components import component_roots
from nudgeworks.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    write_corpus,
)


def plain_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(values, radius=3):
    """Return the lowest index in each value's component, connecting pairs within Hamming distance ``radius``."""
    bits = np.array([value % (1 << 64) for value in values], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(bits))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(bits)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_masks_cover_every_three_bit_difference(spark):
    masks = np.array(
        spark.range(1).select(simhash.covering_masks(col("id"), 3)).first()[0]
    ).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert len(masks) == 15 and (differences[:, None] & masks == 0).any(axis=1).all()


def test_near_duplicate_clusters_match_reference_components(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        f"{generate_text(i % 3, 150)} {generate_text(i, i % 7)}" for i in range(60)
    ]
    rows = sorted(
        queries.near_duplicates(
            spark, write_corpus(tmp_path, enumerate(texts))
        ).collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_connected_components(
        fingerprints
    )
    assert len({row.component_id for row in rows}) < len(set(fingerprints))


@pytest.mark.parametrize(("radius", "bucket_rows"), [(3, 8), (1, 1)])
def test_splitting_skewed_buckets_preserves_components(spark, radius, bucket_rows):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(63) - (1 << 63)
    flip_masks = [1 << bit for bit in rng.sample(range(63), 30)]
    values = sorted(
        {
            reduce(xor, rng.sample(flip_masks, rng.randint(0, 6)), base_fingerprint)
            for _ in range(400)
        }
    )
    edges = simhash.find_near_duplicate_edges(
        create_local_df(spark, "bits bigint", [(value,) for value in values]),
        radius,
        bucket_rows,
    )
    roots = dict(component_roots(edges).collect())
    assert [roots.get(value, value) for value in values] == [
        values[i] for i in reference_connected_components(values, radius)
    ]


def test_long_path_forms_single_component(spark):
    edges = spark.range(1, 40).selectExpr("id AS node", "id - 1 AS parent")
    assert dict(component_roots(edges).collect()) == dict.fromkeys(range(1, 40), 0)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    null_id_text = generate_text(3, 300)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a + " more"),
        (5, text_b),
        (None, null_id_text),
        (None, null_id_text),
        (7, None),
        (8, ""),
    ]
    docs = make_documents_df(spark, rows, "bits", "key", "leader_key")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated.collect()), key=repr) == sorted(
        [(5, text_a), (5, text_b), (None, null_id_text), (7, None)], key=repr
    )
