"""Corpus preprocessing pipeline: quality filtering, near-deduplication, PII redaction, source mixing and tokenization.

Each stage consumes the output of the previous one. Stage outputs are materialized as Parquet in the shared directory,
so losing an executor requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from nudgeworks.llm import bpe, corpus, discriminant, mixing, simhash
from nudgeworks.llm.pii import detection
from nudgeworks.llm.scratch import materialize
from nudgeworks.llm.text_statistics import with_statistics
from nudgeworks.session import start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labeled documents, then use it to filter out low-quality documents."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("document"))
    stats_df = materialize(with_statistics(nested_df).drop("text"), "statistics")
    scored_df = discriminant.with_quality(
        stats_df, corpus.train_quality_model(stats_df, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, Hamming distance of at most 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` for the documents that changed."""
    nested_df = docs.select("text", struct("*").alias("document"))
    redacted_df = detection.redact(nested_df, detection.bootstrap_tagger(nested_df))
    n_chars = when(col("text") != col("document.text"), length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(inline(array(document)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times. Copies keep the original ID."""
    word_count = mixing.word_count()
    return mixing.mix(
        docs, mixing.source_targets(docs, corpus.SOURCE_WEIGHTS, word_count), word_count
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, adding ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.with_token_ids(docs, corpus.load_byte_vocabulary(spark))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a corpus directory."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
