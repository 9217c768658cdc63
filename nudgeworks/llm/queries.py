"""Predefined queries over a corpus directory. Each applies one operator to a full table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, size

from nudgeworks.llm import (
    bpe,
    corpus,
    decision_list,
    discriminant,
    katz,
    language_id,
    mixing,
    repeats,
    simhash,
    vector_search,
    word_ids,
)
from nudgeworks.llm.pii import detection
from nudgeworks.llm.pii.patterns import PATTERN_KINDS
from nudgeworks.llm.scratch import materialize
from nudgeworks.llm.text_statistics import with_statistics


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with 25% of the documents held out."""
    docs = corpus.documents(spark, data_dir).withColumn(
        "held_out", corpus.in_fold(2, 4)
    )
    profiles = language_id.fit_profiles(docs.filter("NOT held_out"))
    return language_id.with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, from a discriminant fitted with 20% of labels held out."""
    statistics = _compute_text_statistics(spark, data_dir)
    scored = discriminant.with_quality(
        statistics, corpus.train_quality_model(statistics, data_dir)
    )
    return scored.select(
        "doc_id", corpus.is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = corpus.load_byte_vocabulary(spark)
    encoded = bpe.with_token_ids(corpus.documents(spark, data_dir), vocabulary)
    return bpe.with_decoded_bytes(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    docs = corpus.documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes"
    )
    targets = mixing.source_targets(doc_sizes, corpus.SOURCE_WEIGHTS, col("size"))
    copy_counts = mixing.with_copy_counts(doc_sizes, targets, col("size"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by inner product, quantizing vectors to steps of 1/64."""
    vectors = vector_search.quantize_vectors(
        corpus.EMBEDDINGS.load(spark, data_dir), scale=64
    )
    return vector_search.top_k(
        vector_search.build_index(vectors), vectors.filter("id % 20 = 0"), k=20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return pattern match counts, a digest of those matches, and all spans."""

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"concat_ws(',', transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)))"
        )

    docs = corpus.documents(spark, data_dir)
    return detection.with_pii_spans(docs, detection.bootstrap_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted with 10% of the documents held out."""
    indexed = word_ids.index_corpus(
        corpus.documents(spark, data_dir), learn_from=~corpus.in_fold(0, 10)
    )
    model = katz.fit_katz(indexed)
    return katz.score_corpus(indexed, model).selectExpr(
        "key AS doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        f"{model.summary.words.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(corpus.documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base checks and the rules learned from labels, and which rule fails."""
    statistics = _compute_text_statistics(spark, data_dir)
    base_passed = statistics.filter(f"NOT ({decision_list.BASE_FAILURE_PREDICATE})")
    rule_results = decision_list.with_rule_results(
        statistics, decision_list.learn_rules(corpus.with_labels(base_passed, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rule_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents; return removal counts and a digest of the rest."""
    return repeats.remove_duplicate_substrings(
        corpus.documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _compute_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for all documents, materialized once for both training and scoring."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "text")
    return materialize(with_statistics(docs).drop("text"), "statistics")
