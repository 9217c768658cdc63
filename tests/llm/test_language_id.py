"""Tests for language identification: parity with reference trigram profiles and accuracy on held-out documents."""

import numpy as np
import pytest

from nudgeworks.llm import language_id, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    hash_bucket,
)
from tests.support import load_table

SYLLABLES = {
    "north": ("sk", "va", "ør", "ik"),
    "south": ("lo", "ña", "mu", "che"),
    "east": ("да", "ни", "ко"),
}


def reference_profile(space, text):
    normalised_text = (
        " "
        + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
        + " "
    )
    vectors = space.letter_vectors([ord(c) for c in normalised_text]).astype(float)
    return sum(
        np.roll(a, 2) * np.roll(b, 1) * c
        for a, b, c in zip(vectors, vectors[1:], vectors[2:])
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(5)
    ]
    rows += [
        (7, generate_text(7, 500), None),
        (8, None, "north"),
        (9, "1234", "no letters"),
    ]
    return language_id.fit_profiles(make_documents_df(spark, rows, "language", "n"))


def test_scores_match_cosine_similarity_of_trigram_profiles(spark, profiles):
    rows = [
        (i, generate_text(99, 6, syllables).title() + ", 42!", lang)
        for i, (lang, syllables) in enumerate(SYLLABLES.items())
    ]
    assert profiles.languages == ("east", "north", "south")
    for row in language_id.with_language(
        make_documents_df(spark, rows), profiles
    ).collect():
        profile = reference_profile(profiles.space, row.text)
        assert row.lang_pred == row.lang
        assert row.score == pytest.approx(
            (profiles.prototypes @ profile).max() / np.linalg.norm(profile), abs=1e-8
        )


def test_preserves_columns_and_marks_texts_without_letters_undetermined(
    spark, profiles
):
    docs = make_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS], "score", "trigram"
    )
    rows = language_id.with_language(docs, profiles).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row.trigram == "mine"


def test_breaks_ties_alphabetically_and_returns_undetermined_without_profiles(spark):
    docs = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    for train_df, expected in ((docs, "a"), (docs.limit(0), "und")):
        predictions_df = language_id.with_language(
            docs, language_id.fit_profiles(train_df)
        )
        assert [row.lang_pred for row in predictions_df.collect()] == [expected] * 2


def test_accuracy_on_held_out_documents(spark, medium_dir):
    expected_langs = {
        doc["doc_id"]: doc["lang"]
        for doc in load_table(medium_dir, "documents").to_pylist()
    }
    rows = queries.languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: hash_bucket(doc_id, 4) == 2 for doc_id in expected_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
