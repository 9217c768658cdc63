"""Aggregation and join helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nudgeworks.session import checkpoint_to_shared_dir


def aggregate_by(rows: DataFrame, keys: Sequence[str], /, **totals: str) -> DataFrame:
    """Group by ``keys`` and compute each SQL aggregate in ``totals``, aliased to its keyword name."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{agg_expr} AS `{name}`") for name, agg_expr in totals.items())
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregated ``lookup`` table with one row per join key.

    Adaptive query execution splits skewed partitions only if both sides of the join come directly from a shuffle,
    which is not the case for a side aggregated on the join key. Checkpointing the lookup meets that requirement,
    and Spark can still switch to a broadcast join if the lookup is small.
    """
    return rows.join(checkpoint_to_shared_dir(lookup), join_key, how)
