"""Tests for the corpus pipeline stages, and for queries on empty, null and duplicate input."""

from collections import Counter

import pytest

import corpus_pipeline
from nudgeworks.llm import bpe, corpus, queries
from nudgeworks.llm.pii.patterns import find_pattern_spans
from nudgeworks.llm.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from tests.support import load_table

PER_DOCUMENT_QUERIES = [
    queries.languages,
    queries.quality_scores,
    queries.token_digests,
    queries.source_mix,
    queries.personal_data,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.rule_verdicts,
    queries.repeated_passages,
]


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    conflicting_columns = (
        "document",
        "score",
        "predicted",
        "quality",
        "n_words",
        "bits",
        "changed",
        "size",
        "rate",
        "digest",
    )
    docs = corpus.documents(spark, small_dir).selectExpr(
        "*", *(f"'mine' AS {name}" for name in conflicting_columns)
    )
    snapshots, columns = [docs.collect()], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == columns
        docs = materialize(stage(spark, docs, small_dir), name)
        snapshots.append(docs.collect())
    raw, filtered, deduplicated, redacted, mixed, encoded = snapshots

    retained_ids = {row.doc_id for row in filtered}
    label_matches = [
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in load_table(small_dir, "labels").to_pylist()
    ]
    assert set(filtered) < set(raw) and sum(label_matches) > 0.95 * len(label_matches)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert len(redacted) == len(deduplicated) and any(
        find_pattern_spans(row.text) for row in deduplicated
    )
    assert not any(
        find_pattern_spans(row.text) or row.n_chars != len(row.text) for row in redacted
    )
    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2, 3}
    assert Counter(row[: len(columns)] for row in encoded) == Counter(map(tuple, mixed))
    assert (
        bpe.with_decoded_bytes(docs, corpus.load_byte_vocabulary(spark))
        .filter("string(decoded) <> text")
        .isEmpty()
    )


def test_pipeline_handles_edge_case_rows_without_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id at all")]
    )
    texts = [row.text for row in corpus_pipeline.run(spark, data_dir).collect()]
    assert len(texts) == len(set(texts)) and {
        None,
        "x",
        "no id at all",
        EDGE_CASE_TEXTS[11],
    } <= set(texts)


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.nearest_vectors, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_preserves_null_and_duplicate_rows(spark, tmp_path, query):
    documents = [
        (None, None),
        (None, "no id", "en"),
        (1, "twice over", "en", "s", 10),
        (1, "twice over", "en", "s", 10),
    ]
    data_dir = write_corpus(
        tmp_path, documents, labels=[(None, 1), (1, None), (1, 1), (1, 1)]
    )
    assert Counter(row.doc_id for row in query(spark, data_dir).collect()) == {
        None: 2,
        1: 2,
    }
