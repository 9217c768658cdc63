"""Table definitions for a corpus directory, and settings shared by the built-in queries and stages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from nudgeworks.llm import bpe, discriminant, mixing
from nudgeworks.session import get_parallelism
from nudgeworks.sources import storage
from nudgeworks.sources.tables import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = TableSpec("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = TableSpec("embeddings", "vec_id bigint, embedding array<float>, label int")

# Sources are sorted by name and assigned the weights 5, 2, 1 in round-robin order.
SOURCE_WEIGHTS = mixing.round_robin_weights((5, 2, 1))
RANK_FILE = "byte_bpe_50k.tiktoken"
_MIN_BYTES_PER_CORE = 4 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents, repartitioning by id if the table is too small to give each core a file split."""
    docs = DOCUMENTS.load(spark, data_dir)
    n_cores = get_parallelism(spark)
    is_small = (
        storage.n_bytes(spark, DOCUMENTS.within(data_dir))
        < n_cores * _MIN_BYTES_PER_CORE
    )
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Check whether a document is in the 20% held out from training the quality classifier."""
    return in_fold(0, 5)


def with_labels(df: DataFrame, data_dir: str) -> DataFrame:
    """Inner join the quality labels on ``doc_id``. Conflicting labels resolve to the lower quality."""
    labels = LABELS.load(df.sparkSession, data_dir).filter("quality IN (0, 1)")
    return df.drop("quality").join(
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id"
    )


def train_quality_model(
    stats_df: DataFrame, data_dir: str
) -> discriminant.QualityModel:
    """Train the quality classifier on the text statistics of labelled documents, excluding the holdout set."""
    return discriminant.fit_quality_model(
        with_labels(stats_df.filter(~is_quality_holdout()), data_dir)
    )


def load_byte_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir).resolve()}"
    )
    return bpe.read_vocabulary(spark, f"{uri}/{RANK_FILE}")
