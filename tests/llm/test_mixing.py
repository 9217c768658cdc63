"""Tests for source mixing: target sizes against an iterative reference, and row resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from nudgeworks.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
    write_corpus,
)


def reference_mix_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        uncapped, remaining = [name for name in names if name not in targets], sum(
            sizes.values()
        ) - sum(targets.values())
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def test_sampled_source_sizes_approximate_capped_targets(spark, tmp_path):
    n_docs = {
        "B": 2,
        "a": 3000,
        "b": 900,
        "é": 400,
        "\N{GRINNING FACE}": 150,
        "Ａ": 500,
        None: 700,
        "": 300,
    }
    texts = [
        (name, "w " * (1 + i % 9))
        for name, count in n_docs.items()
        for i in range(count)
    ]
    texts += [
        ("no words", None),
        ("no words", " "),
        *(("a", text) for text in EDGE_CASE_TEXTS[:11]),
    ]
    data_dir = write_corpus(
        tmp_path, [(i, text, None, name) for i, (name, text) in enumerate(texts)]
    )
    rows = sorted(queries.source_mix(spark, data_dir).collect())
    sizes = Counter()
    sampled_sizes = Counter()
    for row, (name, text) in zip(rows, texts, strict=True):
        assert row.size == len(split_words(text))
        sizes[name] += row.size
        sampled_sizes[name] += row.taken
    targets = reference_mix_targets(sizes)
    for row, (name, _) in zip(rows, texts):
        rate = targets[name] / (sizes[name] or 1)
        assert (row.source_size, row.target) == (
            sizes[name],
            pytest.approx(targets[name]),
        )
        assert math.floor(rate) <= row.n_copies <= math.ceil(rate) <= 3
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.12)


@pytest.mark.parametrize("broadcast_bytes", [0, mixing.MAX_BROADCAST_BYTES])
def test_mix_replicates_rows_independently_of_partitioning(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (i, "two words", None, "rare" if i < 40 else "common") for i in range(200)
    ] + [(None, "x", None, None)]
    docs = make_documents_df(spark, rows, "size", "rate", "row", "n_copies")
    size = mixing.word_count()
    targets = mixing.source_targets(
        docs, mixing.named_weights({"rare": 1, "common": 1}), size
    )
    mixed, repartitioned = (
        Counter(mixing.mix(df, targets, size).collect())
        for df in (docs, docs.repartition(7))
    )
    assert mixed == repartitioned and set(mixed) <= set(docs.collect())
    assert {(row.source, count) for row, count in mixed.items()} == {
        ("rare", 2),
        ("rare", 3),
        ("common", 1),
    }


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.source_targets(
            make_documents_df(spark, [(1, "x")]),
            mixing.round_robin_weights([-1]),
            lit(1),
        )
