"""Point-in-time lookups over an unbounded number of possibly overlapping periods.

A *period* is the interval ``[since, until)``, open-ended if ``until`` is null. A range join of timestamps to periods
would compare all pairs. Instead, each period is split into aligned buckets with power-of-two sizes (dyadic intervals),
at most two per size. A timestamp falls in exactly one bucket of each size, so the lookup becomes an equi-join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from nudgeworks.functions import sql
from nudgeworks.functions.arrow import to_vector
from nudgeworks.operators.relational import join_skewed_lookup, aggregate_by

# A history with at most this many changes (16 MB) is shipped to every task.
MAX_SENT_CHANGES = 1_000_000
_LEVELS = "explode(sequence(0, 62)) AS level"
_MAX_TICK = f"{1 << 62}L"


def find_max_value_changes(periods: DataFrame, group: str, value: str) -> DataFrame:
    """Return the time (``since``) and new value of each change in the maximum ``value`` of a group's active periods."""
    boundaries = periods.selectExpr(
        group, "explode(array_compact(array(since, until))) AS since"
    ).distinct()
    timestamps = boundaries.selectExpr("*", "explode(array(0, 1)) AS lag").selectExpr(
        "*", f"{sql.to_epoch_micros('since')} - lag AS tick"
    )
    boundary_values = aggregate_by(
        _active_values_at(timestamps, periods, group, value),
        [group, "since"],
        before=f"max(IF(lag = 1, {value}, NULL))",
        after=f"max(IF(lag = 0, {value}, NULL))",
    )
    return boundary_values.filter("NOT before <=> after").selectExpr(
        group, "since", f"after AS {value}"
    )


def with_value_as_of(
    rows: DataFrame, time_col: str, changes: DataFrame, value: str
) -> DataFrame:
    """Add ``value`` from the latest change with ``since`` at or before ``time_col`` (as-of join); null if none.

    A small history is binary-searched in each task, with no shuffle. A large one is joined to the distinct timestamps.
    """
    history = (
        changes.selectExpr(f"{sql.to_epoch_micros('since')} AS tick", value)
        .limit(MAX_SENT_CHANGES + 1)
        .toArrow()
    )
    if history.num_rows > MAX_SENT_CHANGES:
        periods = changes.selectExpr(
            "0 AS one",
            "since",
            "CAST(NULL AS timestamp_ntz) AS until",
            f"struct(since, {value}) AS change",
        )
        timestamps = (
            rows.select(time_col)
            .distinct()
            .selectExpr("*", "0 AS one", f"{sql.to_epoch_micros(time_col)} AS tick")
        )
        latest = aggregate_by(
            _active_values_at(timestamps, periods, "one", "change"),
            [time_col],
            **{value: f"max(change).{value}"},
        )
        return join_skewed_lookup(rows, latest, time_col)

    history = history.sort_by("tick")
    ticks = to_vector(history["tick"])
    values = history[value].combine_chunks()

    @arrow_udf(changes.schema[value].dataType)
    def lookup_value(timestamps: pa.Array) -> pa.Array:
        indices = (
            np.searchsorted(
                ticks,
                to_vector(timestamps.fill_null(np.iinfo(np.int64).min)),
                side="right",
            )
            - 1
        )
        return values.take(pa.array(indices, mask=indices < 0))

    return rows.withColumn(value, lookup_value(expr(sql.to_epoch_micros(time_col))))


def _active_values_at(
    timestamps: DataFrame, periods: DataFrame, group: str, value: str
) -> DataFrame:
    """Join each timestamp (``tick``, in epoch microseconds) to the maximum value of every bucket containing it."""
    first_bucket = f"-shiftright(-{sql.to_epoch_micros('since')}, level) AS first"
    last_bucket = f"shiftright(coalesce({sql.to_epoch_micros('until')}, {_MAX_TICK}), level) - 1 AS last"
    bounds = (
        periods.selectExpr("*", _LEVELS)
        .selectExpr(group, value, "level", first_bucket, last_bucket)
        .filter("first <= last")
    )
    period_buckets = bounds.selectExpr(
        "*", "explode(array(first, last)) AS number"
    ).selectExpr(f"struct({group}, level, number) AS stretch", value)
    timestamp_buckets = timestamps.selectExpr("*", _LEVELS).selectExpr(
        *timestamps.columns,
        f"struct({group}, level, shiftright(tick, level) AS number) AS stretch",
    )
    return join_skewed_lookup(
        timestamp_buckets,
        aggregate_by(period_buckets, ["stretch"], **{value: f"max({value})"}),
        "stretch",
        "inner",
    )
