"""Tests for text statistics, the quadratic discriminant classifier and the decision list."""

import random
import re

import numpy as np
import pytest

from nudgeworks.llm import decision_list, discriminant, queries, queries_sql
from nudgeworks.llm.text_statistics import RATIOS, with_statistics
from nudgeworks.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    hash_bucket,
    write_corpus,
)
from tests.support import assert_same_rows, run_duckdb_query, load_table

STATISTICS_SCHEMA = (
    f"n_words bigint, {', '.join(f'{name} double' for name in RATIOS)}, quality int"
)


def load_quality_labels(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in load_table(data_dir, "labels").to_pylist()
    }


def test_base_checks_match_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    data_dir = write_corpus(tmp_path, enumerate(texts))
    expected = run_duckdb_query(data_dir, queries_sql.BASE_CHECKS)
    result = queries.rule_verdicts(spark, data_dir).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(row["kept"] != row["base_failed"] for row in result.to_pylist())


def test_statistics_overwrite_conflicting_columns_without_python_udfs_or_shuffle(
    spark, capsys
):
    docs = create_local_df(
        spark,
        "text string, n_words string, words string",
        [("Éa b 12, <b> b", "mine", "mine")],
    )
    result = decision_list.with_rule_results(with_statistics(docs), [])
    result.filter("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("Generate") == 1
    row = result.first()
    counts = (
        row.n_words,
        row.n_distinct_words,
        row.n_capitals,
        row.n_digits,
        row.n_punctuation,
        row.n_symbols,
    )
    assert counts == (5, 4, 1, 2, 3, 2) and row.words == "mine"


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 300)
    values = np.column_stack(
        [
            rng.integers(1, 500, 300),
            rng.random((300, len(RATIOS))) ** (1 + labels[:, None]),
        ]
    )
    rows = [
        (int(row[0]), *row[1:], label)
        for row, label in zip(values.tolist(), labels.tolist())
    ]
    examples = create_local_df(
        spark, STATISTICS_SCHEMA, [*rows, (*rows[0][:-1], None), (*rows[0][:-1], 7)]
    )
    model = discriminant.fit_quality_model(examples, pooling=0.25, shrinkage=0.1)

    features = np.column_stack([np.log1p(values[:, :2]), np.sqrt(values[:, 2:])])
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        blended_cov = 0.75 * class_covs[label] + 0.25 * np.average(
            class_covs, axis=0, weights=np.bincount(labels)
        )
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.diag(features.var(axis=0)) * np.mean(
            np.diag(blended_cov) / features.var(axis=0)
        )
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            (labels == label).mean()
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scored = discriminant.with_quality(examples, model).collect()[:300]
    np.testing.assert_allclose(
        [row.score for row in scored], densities[1] / sum(densities), atol=1e-4
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)


@pytest.mark.parametrize(
    ("labels", "scores"), [((), {0.5}), ((1,), {1.0}), ((0, 0), {0.0}), ((0, 1), {0.5})]
)
def test_scores_all_texts_with_degenerate_training_data(spark, labels, scores):
    examples = create_local_df(
        spark, STATISTICS_SCHEMA, [(3, *[0.5] * len(RATIOS), label) for label in labels]
    )
    docs = with_statistics(
        make_documents_df(
            spark, [(None, text) for text in EDGE_CASE_TEXTS[:9]], "score", "predicted"
        )
    )
    scored = discriminant.with_quality(
        docs, discriminant.fit_quality_model(examples)
    ).collect()
    assert len(scored) == 9 and {row.score for row in scored} == scores


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = load_quality_labels(medium_dir)
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(rows) == 1000 and all(
        row.held_out == (hash_bucket(row.doc_id, 5) == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.random((3, 3000))
    is_low_quality = (a > 0.8) | ((b < 0.3) & (c > 0.5))
    noisy_labels = is_low_quality ^ (rng.random(3000) < 0.02)
    rows = [
        *zip(a.tolist(), b.tolist(), c.tolist(), (1 - noisy_labels).tolist()),
        (None, 0.0, 0.0, 0),
        (0.0, 0.0, 0.0, None),
    ]
    examples = create_local_df(spark, "a double, b double, c double, quality int", rows)
    rules = decision_list.learn_rules(examples, statistics="abc")
    rejected = [
        row[0] is not None
        for row in examples.select(decision_list.first_match(rules)).collect()[:3000]
    ]
    assert {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    } == {
        frozenset("a"),
        frozenset("bc"),
    }
    assert len(rules) <= 5 and np.mean(rejected == is_low_quality) > 0.98


def test_learned_rules_separate_low_and_high_quality_documents(spark, medium_dir):
    labels = load_quality_labels(medium_dir)
    result = queries.rule_verdicts(spark, medium_dir).toArrow()
    expected = run_duckdb_query(medium_dir, queries_sql.BASE_CHECKS)
    assert_same_rows(result.select(expected.column_names), expected)
    passed_base_checks = [
        row
        for row in result.to_pylist()
        if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in passed_base_checks])
        > 0.98
    )
    assert any(row["failed_rule"] for row in passed_base_checks)
