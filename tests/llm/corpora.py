"""Small test corpora. All texts, personal data and credentials in them are synthetic."""

import random
import re
import zlib

import pyarrow as pa

from tests.support import write_table

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)


def generate_text(
    seed, n_words, syllables=("ta", "ne", "lo", "mi", "ru", "sen", "dor", "é")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def hash_bucket(doc_id, n_buckets):
    return zlib.crc32(str(doc_id).encode()) % n_buckets


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "123 456 !!!",
    "İstanbul ÄÖÜ ß \N{GRINNING FACE}\N{GRINNING FACE} 漢字 no\N{NO-BREAK SPACE}break\x1fhere \x00 nul\x85",
    "same line\nsame line\n\n \n \nsame line\r\nother",
    "a b c d e f a b c d e g " * 3,
    "a" * 40_000,
    " " * 20_000 + "late",
    generate_text(1, 30_000),
    generate_text(2, 60),
    generate_text(2, 60),
    generate_text(2, 60) + " more",
    "b\N{GRINNING FACE}" * 10_000,
]


def table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def write_corpus(output_dir, documents=(), labels=(), embeddings=()):
    write_table(table(DOCUMENTS_SCHEMA, documents), output_dir / "documents.parquet")
    write_table(table(LABELS_SCHEMA, labels), output_dir / "labels.parquet")
    write_table(table(EMBEDDINGS_SCHEMA, embeddings), output_dir / "embeddings.parquet")
    return str(output_dir)


def make_documents_df(spark, rows, *extra_columns):
    """Build a multi-partition documents DataFrame, with ``extra_columns`` set to "mine" to test name collisions."""
    docs = spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows)).repartition(3)
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))
