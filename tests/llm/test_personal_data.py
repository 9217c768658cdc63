"""Tests for PII patterns, the skip-chain CRF and redaction. All personal data and credentials here are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from nudgeworks.llm import corpus, queries
from nudgeworks.llm.pii import detection, random_field
from nudgeworks.llm.pii.patterns import find_pattern_spans
from nudgeworks.llm.pii.practice import practice_example
from nudgeworks.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import load_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER_TEXT = generate_text(5, 300)


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def find_personal_data(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.find([text])[1][0]]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return detection.bootstrap_tagger(corpus.documents(spark, medium_dir))


def test_linear_time_search_matches_reference_regexes():
    rng, kinds = random.Random(0), set()
    for fragments in (
        ["a", "b.c", "@", "@x.y", ".", "-", "_", " ", "é", "+"],
        ["1", "025", "256", "4242", ".", ".7", " ", "-", "+", "("],
    ):
        for _ in range(15_000):
            text = "".join(rng.choices(fragments, k=rng.randint(0, 18)))
            assert find_pattern_spans(text) == list(reference_spans(text)), text
            kinds |= {span.kind for span in find_pattern_spans(text)}
    assert kinds == set(REFERENCE_PATTERNS)
    assert find_pattern_spans("a" * 500_000 + " " + "1" * 500_000 + ".1.1.1 @") == []


def test_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    potentials = random_field.Potentials(
        rng.normal(size=(5, 3)), rng.normal(scale=0.5, size=(2, 3, 3))
    )
    for skip_edges, tolerance in (([[1], [4]], 1e-3), ([[0, 1], [3, 4]], 0.03)):
        edge_sets = np.array([[0, 1, 3], [1, 2, 4]]), np.array(skip_edges)
        exact = np.zeros((5, 3))
        for labels in map(np.array, product(range(3), repeat=5)):
            pairwise_score = sum(
                table[*labels[edges]].sum()
                for table, edges in zip(potentials.pairwise, edge_sets)
            )
            exact[range(5), labels] += np.exp(
                potentials.unary[range(5), labels].sum() + pairwise_score
            )
        beliefs = random_field.marginals(
            random_field.Graph(np.arange(5)[:, None], np.zeros(5, int), edge_sets),
            potentials,
        )
        np.testing.assert_allclose(beliefs, exact / exact[0].sum(), atol=tolerance)


def test_skip_edges_propagate_label_to_distant_mention(tagger):
    suffix = f"{FILLER_TEXT} and then Quillon left"
    assert (
        find_personal_data(tagger, f"we met Mrs Quillon there {suffix}")
        == [("name", "Quillon")] * 2
    )
    assert find_personal_data(tagger, suffix) == []
    chain_only = replace(
        tagger.potentials, pairwise=tagger.potentials.pairwise * [[[1]], [[0]]]
    )
    assert (
        len(
            find_personal_data(
                replace(tagger, potentials=chain_only),
                f"we met Mrs Quillon there {suffix}",
            )
        )
        < 2
    )


def test_detects_repeated_phone_number_in_different_format(tagger):
    text = f"use +1 (415) 555-0134 today {FILLER_TEXT} or 415-555-0134 but never 415-777-9921 again"
    assert find_personal_data(tagger, text) == [
        ("phone", "+1 (415) 555-0134"),
        ("phone", "415-555-0134"),
    ]


def test_tagger_generalizes_to_unseen_synthetic_examples(tagger):
    examples = [
        practice_example(generate_text(seed, 300), seed)
        for seed in range(10_000, 10_150)
    ]
    expected, predicted = (
        {
            (i, offset)
            for i, spans in enumerate(span_lists)
            for _, start, end in spans
            for offset in range(start, end)
        }
        for span_lists in (
            [spans for _, spans in examples],
            tagger.find([text for text, _ in examples])[1],
        )
    )
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))


def test_redaction_changes_only_personal_data(spark, tagger):
    clean_texts = [*EDGE_CASE_TEXTS, "Echo and " * 500]
    redactions = {
        "\N{GRINNING FACE} write to ann.b@mail.example now": "\N{GRINNING FACE} write to [EMAIL] now",
        "from root@10.0.0.1 or 4111 1111 1111 1111.": "from [EMAIL] or [CARD].",
        'with token = "0f3a9c27d1e84b65a7c3e9f012d4b68a" set': 'with token = "[SECRET]" set',
    }
    docs = make_documents_df(
        spark, enumerate([*clean_texts, *redactions]), "changed", "spans"
    )
    rows = sorted(detection.redact(docs, tagger).collect())
    assert [row.text for row in rows] == [*clean_texts, *redactions.values()] and rows[
        0
    ].asDict().keys() == set(docs.columns)
    assert [
        len(row.spans)
        for row in sorted(detection.with_pii_spans(docs, tagger).collect())[-4:]
    ] == [0, 1, 3, 1]


def test_tagger_learns_from_labeled_spans(spark):
    names = [generate_text(seed, 1).title() for seed in range(60)]
    rows = [
        (f"agent {name} saw {other}", [("name", 6, 6 + len(name))])
        for name, other in zip(names, names[1:])
    ]
    fitted_tagger = detection.fit_tagger(
        create_local_df(
            spark,
            f"text string, spans {detection.SPANS_SCHEMA}",
            [*rows, (None, None), ("", None)],
        )
    )
    assert find_personal_data(fitted_tagger, "agent Orbek saw Paris") == [
        ("name", "Orbek")
    ]


def test_query_keeps_pattern_matches_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    docs = load_table(medium_dir, "documents").sort_by("doc_id").to_pylist()
    for row, doc in zip(
        sorted(queries.personal_data(spark, medium_dir).collect()), docs, strict=True
    ):
        base_spans = [":".join(map(str, span)) for span in reference_spans(doc["text"])]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc["text"])
