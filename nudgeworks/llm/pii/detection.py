"""Train the PII tagger and apply it to the full text of each document in a DataFrame.

Regex patterns detect email addresses, IP addresses, card numbers and international phone numbers. The tagger, a
skip-chain conditional random field (CRF), adds context-dependent PII: names, credentials and national phone numbers
that follow a cue, and other mentions of any detected entity, in any format and anywhere in the document.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, xxhash64

from nudgeworks.llm.columns import (
    broadcast_model,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from nudgeworks.llm.pii.patterns import KINDS, Span, find_pattern_spans
from nudgeworks.llm.pii.practice import practice_example
from nudgeworks.llm.pii.random_field import (
    Potentials,
    fit_potentials,
    predict_supported_labels,
)
from nudgeworks.llm.pii.token_graph import LABELS, build_token_graph

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_MIN_TEXTS_PER_FEATURE = 4


@dataclass(frozen=True)
class SampleConfig:
    """Training sample limits. Distinct texts are sampled by hash; those over ``max_chars`` are skipped."""

    n_texts: int = 600
    max_chars: int = 1_000
    seed: int = 42

    def of(self, df: DataFrame) -> list[Row]:
        """Collect a sample of rows with non-null ``text``. Only hashes are ranked, to avoid shuffling other texts."""
        hashed_df = df.filter(length("text") <= self.max_chars).withColumn(
            "draw", xxhash64("text", lit(self.seed))
        )
        max_hash = (
            hashed_df.select("draw")
            .distinct()
            .orderBy("draw")
            .limit(self.n_texts)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample_df = hashed_df.filter(col("draw") <= lit(max_hash)).dropDuplicates(
            ["draw"]
        )
        return sorted(sample_df.collect(), key=lambda row: row.draw)


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger: the feature-to-ID mapping and the CRF weights."""

    features: dict[str, int]
    potentials: Potentials

    def find(self, texts: Sequence[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return each text's pattern spans and its combined pattern and CRF spans, sorted by kind and start."""
        pattern_spans = [find_pattern_spans(text) for text in texts]
        tokens = build_token_graph(
            texts, pattern_spans, lambda feature: self.features.get(feature, 0)
        )
        labels = predict_supported_labels(tokens.graph, self.potentials) * (
            tokens.labels(pattern_spans) == 0
        )

        crf_spans = [[] for _ in texts]
        for node in np.flatnonzero(labels).tolist():
            doc_index, kind = int(tokens.graph.documents[node]), LABELS[labels[node]]
            start, end = (
                int(bounds[node] - tokens.offsets[doc_index])
                for bounds in (tokens.starts, tokens.ends)
            )
            spans = crf_spans[doc_index]
            if (
                spans
                and spans[-1].kind == kind
                and spans[-1].end == start - 1
                and texts[doc_index][start - 1] != "\n"
            ):
                start = spans.pop().start
            spans.append(Span(kind, start, end))
        combined = (
            matched + predicted
            for matched, predicted in zip(pattern_spans, crf_spans, strict=True)
        )
        return pattern_spans, [
            sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
            for spans in combined
        ]


def fit_tagger(examples: DataFrame, sample: SampleConfig = SampleConfig()) -> Tagger:
    """Fit the CRF on a bounded sample of rows, each with a ``text`` and all of its PII ``spans``."""
    return _fit_local_tagger(
        [
            (row.text, row.spans or [])
            for row in sample.of(examples.select("text", "spans"))
        ]
    )


def bootstrap_tagger(
    docs: DataFrame, text: str = "text", sample: SampleConfig = SampleConfig()
) -> Tagger:
    """Fit the CRF on synthetic examples generated from a bounded sample of an unlabelled corpus.

    Always generates ``sample.n_texts`` examples, reusing texts if there are too few, or the empty string if none.
    """
    base_texts = [
        row.text for row in sample.of(docs.select(col(text).alias("text")))
    ] or [""]
    seeds = range(sample.seed, sample.seed + sample.n_texts)
    return _fit_local_tagger(list(map(practice_example, cycle(base_texts), seeds)))


def with_pii_spans(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (regex matches plus CRF predictions). Does not shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Null or empty texts have no spans.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    detect_udf = make_text_udf(
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        lambda texts: broadcast_tagger.value.find(_decode_texts(texts)),
    )
    return with_struct_fields(docs, detect_udf(text_bytes(text)))


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace each PII span in the text column with a placeholder for its kind, such as [EMAIL]. Does not shuffle.

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are left unchanged.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def redact_batch(texts: list[bytes]) -> list[list[str | None]]:
        decoded = _decode_texts(texts)
        return [
            [
                _redact_spans(*pair)
                for pair in zip(
                    decoded, broadcast_tagger.value.find(decoded)[1], strict=True
                )
            ]
        ]

    redacted_text = make_text_udf("changed string", redact_batch)(text_bytes(text))[
        "changed"
    ]
    return docs.withColumn(text, coalesce(redacted_text, text))


def _fit_local_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
    texts = [text for text, _ in examples]
    features = {}
    pattern_spans = [find_pattern_spans(text) for text in texts]
    tokens = build_token_graph(
        texts,
        pattern_spans,
        lambda feature: features.setdefault(feature, len(features) + 1),
    )
    labels = tokens.labels([spans for _, spans in examples])
    if not labels.any():
        raise ValueError("The examples hold no personal data to learn from")

    # Drop features seen in very few texts: the CRF would memorise those texts instead of learning from context.
    graph = tokens.graph
    doc_feature_ids = np.unique(
        graph.features * len(texts) + graph.documents[:, None]
    ) // len(texts)
    is_common = (
        np.bincount(doc_feature_ids, minlength=len(features) + 1)
        >= _MIN_TEXTS_PER_FEATURE
    )
    new_ids = np.cumsum(is_common) * is_common
    common_features = {
        feature: int(new_ids[old_id])
        for feature, old_id in features.items()
        if is_common[old_id]
    }
    graph = replace(graph, features=new_ids[graph.features])
    return Tagger(
        common_features,
        fit_potentials(graph, labels, len(common_features) + 1, len(LABELS)),
    )


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _redact_spans(text: str, spans: list[Span]) -> str | None:
    """Return the text with its spans replaced by placeholders, or None if there are no spans."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if spans else None
