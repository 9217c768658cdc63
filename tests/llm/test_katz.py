"""Tests for the Katz backoff model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from nudgeworks.llm import arrays, katz, queries, word_ids
from nudgeworks.llm.good_turing import MIN_DISCOUNT, Discounts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    hash_bucket,
    write_corpus,
)

START, END = ("start",), ("end",)


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][word] += 1
        count_frequencies_by_order = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            count_frequencies_by_order[len(context)].update(counts.values())
        self.discounts = [
            Discounts.estimate(frequencies, 5).by_count
            for frequencies in count_frequencies_by_order
        ]
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.weights = {}

    def steps(self, text):
        tokens = [START, *split_lowercase_words(text), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word):
        if context not in self.totals:
            return self.probability(context[1:], word)
        if count := self.followers[context][word]:
            return (count - self.discounts[len(context)][min(count, 6)]) / self.totals[
                context
            ]
        if context not in self.weights:
            leftover_mass, lower_order_mass = (
                1 - sum(self.probability(h, seen) for seen in self.followers[context])
                for h in (context, context[1:])
            )
            self.weights[context] = (
                leftover_mass / lower_order_mass if context else leftover_mass
            )
        return self.weights[context] * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))


def generate_zipf_texts(count):
    rng = random.Random(0)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 40)))
        for _ in range(count)
    ]


def test_good_turing_discounted_mass_equals_singleton_count():
    count_frequencies = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = Discounts.estimate(count_frequencies, 5).by_count
    assert sum(
        discounts[count] * count_frequencies[count] for count in range(1, 6)
    ) == pytest.approx(count_frequencies[1])
    assert set(Discounts.estimate({2: 9}, 5).by_count) == {0, MIN_DISCOUNT}


def test_query_matches_reference_counts_and_scores(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + generate_zipf_texts(300)
    rows = sorted(
        queries.language_model_scores(
            spark, write_corpus(tmp_path, enumerate(texts))
        ).collect()
    )
    reference = ReferenceKatz(
        [text for doc_id, text in enumerate(texts) if hash_bucket(doc_id, 10)], 3
    )
    counts = reference.followers[()]
    total = reference.totals[()]
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*split_lowercase_words(text), END]]
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[1:5] == (
            hash_bucket(row.doc_id, 10) == 0,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row[5:] == (
            pytest.approx(unigram_score, rel=1e-12),
            pytest.approx(reference.score(text), rel=1e-6),
        )


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_model_matches_reference_for_each_order(spark, order):
    texts = generate_zipf_texts(150)
    docs = make_documents_df(
        spark,
        [*enumerate(texts), (None, texts[0]), (149, texts[149])],
        "key",
        "learns",
        "place",
    )
    corpus = word_ids.index_corpus(
        docs, learn_from=col("doc_id") < 100, block_bytes=2_000
    )
    rows = katz.score_corpus(
        corpus, katz.fit_katz(corpus, order, shard_tokens=100)
    ).collect()
    reference = ReferenceKatz(texts[:100], order)
    assert len(rows) == 152
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(texts[row.key or 0]) for row in rows], rel=1e-6
    )
    for context in [(), (START,), ("w1",), ("w1", "w2"), ("w1", "w1", "w1")]:
        assert sum(
            reference.probability(context[: order - 1], word)
            for word in [*reference.followers[()], "new"]
        ) == pytest.approx(1)


def test_saved_model_scores_larger_corpus(spark, tmp_path):
    texts = generate_zipf_texts(150)
    katz.save_katz(
        katz.fit_katz(
            word_ids.index_corpus(make_documents_df(spark, enumerate(texts[:50])))
        ),
        str(tmp_path),
    )
    model = katz.load_katz(spark, str(tmp_path))
    reference = ReferenceKatz(texts[:50], 3)
    test_corpus = word_ids.index_corpus(
        make_documents_df(spark, enumerate(texts[50:])),
        vocabulary=model.vocabulary,
        block_bytes=200,
    )
    assert test_corpus.n_blocks > 4 * model.summary.n_shards
    scores = [
        row.score for row in sorted(katz.score_corpus(test_corpus, model).collect())
    ]
    assert scores == pytest.approx(list(map(reference.score, texts[50:])), rel=1e-6)


def test_empty_model_scores_zero(spark):
    corpus = word_ids.index_corpus(
        make_documents_df(spark, [(1, "two words"), (2, None)]), learn_from=lit(False)
    )
    assert sorted(katz.score_corpus(corpus, katz.fit_katz(corpus)).collect()) == [
        (1, False, 3, 0, 0, 0),
        (2, False, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("largest", [5, 1 << 40])
def test_lookup_handles_rows_that_fit_or_overflow_a_packed_key(largest):
    rows = np.random.default_rng(0).choice([0, 1, 3, largest], (300, 4))
    table, index = arrays.distinct_rows(list(rows[:100].T))
    expected_counts = Counter(map(tuple, rows[:100].tolist()))
    assert list(zip(*table)) == sorted(expected_counts)
    assert arrays.lookup_rows(table, np.bincount(index), list(rows.T)).tolist() == [
        expected_counts[tuple(row)] for row in rows.tolist()
    ]
