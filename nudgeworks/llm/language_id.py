"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram *binds* its letters: their vectors are rotated by
two, one and zero positions and multiplied element-wise. A profile *bundles* trigrams by summing their vectors. The
predicted language is the one whose prototype has the highest cosine similarity to the text's profile.

Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from nudgeworks.llm.arrays import is_run_start
from nudgeworks.llm.columns import (
    SLICE_BYTES,
    broadcast_model,
    classify_code_points,
    code_points,
    slice_by_size,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_SPACE = ord(" ")
_POINT_BITS = 21
_TEXTS_PER_PRODUCT = 256
_TRIGRAMS_PER_PRODUCT = 256


@dataclass(frozen=True)
class LetterEmbeddings:
    """Random letter vectors, derived from the seed so that no lookup table has to be stored or broadcast."""

    dimensions: int = 2048
    seed: int = 42

    def letter_vectors(self, points: np.ndarray) -> np.ndarray:
        """Return a vector of +1 and -1 for each code point."""
        digests = (
            hashlib.shake_128(f"{self.seed}:{point}".encode()).digest(self.dimensions)
            for point in points
        )
        return (
            np.frombuffer(b"".join(digests), np.int8).reshape(-1, self.dimensions) & 2
        ) - 1

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors for each row of ``weights``."""
        points = (trigrams >> _POINT_BITS * np.array([[2], [1], [0]])) & (
            1 << _POINT_BITS
        ) - 1
        alphabet, letter_indices = np.unique(points, return_inverse=True)
        vectors = self.letter_vectors(alphabet)
        rotated_once = np.roll(vectors, 1, axis=1)
        rotated_twice = np.roll(vectors, 2, axis=1)
        profiles = np.zeros((len(weights), self.dimensions), weights.dtype)
        for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
            chunk = slice(start, start + _TRIGRAMS_PER_PRODUCT)
            first, second, third = letter_indices[:, chunk]
            trigram_vectors = (
                rotated_twice[first] * rotated_once[second] * vectors[third]
            )
            active_rows = np.flatnonzero(weights[:, chunk].any(axis=1))
            profiles[active_rows] += weights[
                active_rows, chunk
            ] @ trigram_vectors.astype(weights.dtype)
        return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-norm prototype vector per language, sorted by language."""

    space: LetterEmbeddings
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the best-matching language and its cosine similarity for each text."""
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXTS_PER_PRODUCT):
            profiles = self.space.bundle(
                *_trigram_counts(texts[start : start + _TEXTS_PER_PRODUCT])
            ).astype(float)
            norms = np.linalg.norm(profiles, axis=1)
            nonzero_rows = np.flatnonzero(norms)
            similarities = (
                profiles[nonzero_rows] @ self.prototypes.T / norms[nonzero_rows, None]
            )
            best_indices[start + nonzero_rows] = similarities.argmax(axis=1)
            scores[start + nonzero_rows] = similarities.max(axis=1)
        labels = (*self.languages, UNDETERMINED)
        return [labels[index] for index in best_indices], scores.clip(0, 1).round(9)


def fit_profiles(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    space: LetterEmbeddings = LetterEmbeddings(),
) -> LanguageProfiles:
    """Fit one prototype per language from all rows with a non-null language.

    Trigrams are weighted by the square root of their count so that a few frequent ones do not dominate the
    discriminative ones. Counts are pre-aggregated within tasks and then grouped by language and trigram, which avoids
    skew from a large language. Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` languages.
    """

    def build_partial_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, rows in _group_by_language(batches):
            weights = np.rint(np.sqrt(rows["n"].to_numpy()))[None]
            partial_profile = space.bundle(rows["trigram"].to_numpy(), weights)[0]
            yield pa.record_batch({"language": [lang], "part": [partial_profile]})

    labelled_df = docs.select(
        col(language).cast("string").alias("language"), text_bytes(text).alias("text")
    )
    prototypes_df = (
        labelled_df.filter("language IS NOT NULL")
        .mapInArrow(
            _count_trigrams_by_language, "language string, trigram bigint, n bigint"
        )
        .groupBy("language", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(build_partial_profiles, "language string, part array<double>")
        .select("language", posexplode("part").alias("dimension", "part"))
        .groupBy("language", "dimension")
        .agg(F.sum("part").alias("total"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("dimension", "total")))["total"])
    )
    prototypes = dict(sorted(prototypes_df.orderBy("language").take(MAX_LANGUAGES + 1)))
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language} holds more than {MAX_LANGUAGES} languages"
        )
    vectors = np.array(list(prototypes.values())).reshape(
        len(prototypes), space.dimensions
    )
    return LanguageProfiles(
        space,
        tuple(prototypes),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def with_language(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full text, and ``score``, its cosine similarity in [0, 1].

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` has no languages.
    Ties go to the language that sorts first. Does not shuffle.
    """
    broadcast_profiles = broadcast_model(docs.sparkSession, profiles)
    identify_udf = make_text_udf(
        "lang_pred string, score double",
        lambda texts: broadcast_profiles.value.identify(texts),
    )
    return with_struct_fields(docs, identify_udf(text_bytes(text)))


def _extract_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return every trigram, as three code points packed into one integer, and the index of its source text."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    points = classify_code_points(
        code_points("".join(padded)),
        lambda c: ord(c) if c.isalpha() else _SPACE,
        np.int32,
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    keep_mask = (points != _SPACE) | is_run_start(points, text_ids)
    points = points[keep_mask].astype(np.int64)
    text_ids = text_ids[keep_mask]
    same_text = text_ids[:-2] == text_ids[2:]
    return ((points[:-2] << _POINT_BITS | points[1:-1]) << _POINT_BITS | points[2:])[
        same_text
    ], text_ids[2:][same_text]


def _trigram_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in a small batch of texts and a dense text-by-trigram count matrix."""
    trigrams, text_ids = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    n_distinct = len(encoded.dictionary)
    flat_indices = text_ids.astype(np.int64) * n_distinct + encoded.indices.to_numpy()
    counts = np.zeros(len(texts) * n_distinct, np.float32)
    np.add.at(counts, flat_indices, np.ones(len(flat_indices), np.float32))
    return encoded.dictionary.to_numpy(), counts.reshape(len(texts), n_distinct)


def _group_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["language"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["language"], lang))


def _count_trigrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for lang, rows in _group_by_language(batches):
        for chunk in slice_by_size(
            pc.binary_length(rows["text"]).to_numpy(), SLICE_BYTES
        ):
            trigrams, counts = (
                pa.array(_extract_trigrams(rows["text"][chunk].to_pylist())[0])
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(lang, len(counts)),
                    "trigram": trigrams,
                    "n": counts,
                }
            )
