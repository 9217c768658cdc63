"""Mix corpus sources to target weights by upsampling and downsampling documents.

Document sizes are summed per source, and each source is assigned a target size. Its sampling *rate* is the target
divided by the source size. A document is emitted floor(rate) times, plus once more if its pseudo-random value is
below the fractional part of the rate.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    create_map,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from nudgeworks.llm.columns import WORD_PATTERN, temp_column_name
from nudgeworks.llm.scratch import materialize
from nudgeworks.operators.ranking import with_group_position

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size`` with one row per source.
Weighting = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_SOURCE = 96


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
        return sources_df.withColumn(
            "weight", coalesce(weight, lit(float(default_weight)))
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.selectExpr(
            "*", "0 AS corpus", "source IS NULL AS is_unnamed"
        )
        weight = lit([float(weight) for weight in weights])[
            (col("place") % len(weights)).cast("int")
        ]
        ranked_df = with_group_position(keyed_df, ["corpus"], ["is_unnamed", "source"])
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def source_targets(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    source: str = "source",
    budget: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return ``source``, ``source_size``, ``weight``, ``target`` and ``rate`` for each source, including null.

    A total of ``budget`` times the corpus size is allocated in proportion to weight. Each target is capped at
    ``max_rate`` times its source size, and the excess is redistributed among the uncapped sources. A source with zero
    size or weight has rate 0.
    """
    sizes_df = docs.groupBy(col(source).alias("source")).agg(
        F.sum(coalesce(size, lit(0))).alias("source_size")
    )
    sources_df = materialize(
        weighting(materialize(sizes_df, "source-sizes")), "source-weights"
    )
    max_target = col("source_size") * float(max_rate)
    target = least(
        col("weight") * _size_per_weight(sources_df, budget, max_rate), max_target
    )
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources_df.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``n_copies``, the number of times each document appears in the mix.

    Sampling hashes the key, size and seed, so it is deterministic and duplicate rows get the same count. Sources
    missing from ``targets`` get zero copies. The targets are broadcast if their estimated size is at most
    ``MAX_BROADCAST_BYTES``; otherwise a regular join is used, and adaptive query execution splits skewed sources.
    """
    join_key = temp_column_name()
    target_col = temp_column_name()
    lookup_df = targets.select(
        col("source").alias(join_key),
        struct("source_size", "target", "rate").alias(target_col),
    )
    n_bytes = targets.selectExpr(
        f"sum(coalesce(octet_length(string(source)), 0) + {_BYTES_PER_SOURCE})"
    ).first()[0]
    lookup_df = (
        broadcast(lookup_df) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else lookup_df
    )

    rate = coalesce(col(target_col)["rate"], lit(0.0))
    random_value = shiftrightunsigned(xxhash64(key, size, lit(seed)), 11) / float(
        1 << 53
    )
    new_cols = {
        "source_size": col(target_col)["source_size"],
        "target": col(target_col)["target"],
        "n_copies": floor(rate) + (random_value < rate - floor(rate)).cast("long"),
    }
    return (
        docs.join(lookup_df, col(source).eqNullSafe(col(join_key)), "left")
        .withColumns(new_cols)
        .drop(join_key, target_col)
    )


def mix(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated ``n_copies`` times (see ``with_copy_counts``)."""
    rows_df = docs.select(
        struct("*").alias("row"),
        col(source).alias("source"),
        col(key).alias("key"),
        size.alias("size"),
    )
    counts_df = with_copy_counts(rows_df, targets, col("size"), key="key", seed=seed)
    return counts_df.select(inline(array_repeat("row", col("n_copies").cast("int"))))


def _size_per_weight(sources_df: DataFrame, budget: float, max_rate: float) -> float:
    """Compute the target size per unit of weight for uncapped sources. Each iteration can only cap more sources."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > col("source_size") * float(max_rate)
        total_size, capped_size, uncapped_weight, min_weight = sources_df.select(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            F.min("weight"),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("A source's weight must not be negative")
        next_scale = (
            (budget * total_size - max_rate * capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale
