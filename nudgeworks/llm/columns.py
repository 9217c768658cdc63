"""Helpers for adding DataFrame columns computed from each row's full text."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct goes through ``explode`` so that predicate pushdown cannot inline its expression and evaluate it twice.
    """
    name = temp_column_name()
    df = df.select("*", explode(array(struct_col)).alias(name))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices, each totalling less than ``target_size`` excluding its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def make_text_udf(
    schema: str, batch_fn: Callable[[list[bytes]], Sequence]
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that returns a struct per text. ``batch_fn`` must return one sequence per field.

    To bound memory use, ``batch_fn`` receives about a megabyte of complete texts per call.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        batches = [
            pa.record_batch(list(batch_fn(texts[chunk].to_pylist())), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(batches).to_struct_array()

    return text_udf


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its class, so executors don't need to import it."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(model)))


class _PickledValue(bytes):
    """A wrapper around pickled bytes that deserializes directly to the original object."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate the values of a binary column into a single byte array."""
    return np.frombuffer(
        pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[
            0
        ].as_py(),
        np.uint8,
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(
    points: np.ndarray, classify: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Classify every code point, calling ``classify`` only once per distinct character."""
    lookup = np.zeros(int(points.max(initial=0)) + 1, dtype)
    distinct_points = np.union1d(
        np.arange(min(128, len(lookup))), points[points >= 128]
    )
    lookup[distinct_points] = [
        classify(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup.take(points)
