"""Skew-resistant row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit, sort_array
from pyspark.sql.types import ArrayType

from nudgeworks.session import get_parallelism

LEAST_RANGE_ROWS = 4_000
_ROWS_PER_RANGE = 500_000
_RANGES_PER_CORE = 8
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 10


def with_group_position(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    similar: DataFrame | None = None,
) -> DataFrame:
    """Add ``place``, the zero-based row number within each group. ``order`` must be unique within a group.

    A window partitioned by group would process each group in a single task. Instead, sampled boundaries split
    the sorted rows into ranges of similar size. Rows are numbered within their group and range, then offset by
    the group's row count in earlier ranges. Only groups that span a boundary need an offset, so there are at
    most two offsets per range regardless of the number of groups. The sample only balances the tasks and never
    affects the result, so it may be drawn from a ``similar`` DataFrame that is cheaper to compute.
    """
    keys = (rows if similar is None else similar).select(*group, *order)
    n_rows = keys.count() if n_rows is None else n_rows
    n_parallel_ranges = min(
        _RANGES_PER_CORE * get_parallelism(rows.sparkSession),
        n_rows // LEAST_RANGE_ROWS,
    )
    n_ranges = min(max(n_parallel_ranges, n_rows // _ROWS_PER_RANGE), _MAX_RANGES)
    group_sql = ", ".join(group)
    order_sql = ", ".join(order)
    if n_ranges <= 1:
        return rows.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group_sql} ORDER BY {order_sql}) - 1L AS place",
        )

    bucketed = rows.withColumn(
        "cuts", _range_boundaries(keys, n_rows, n_ranges)
    ).selectExpr("*", "0 AS range_no")
    # Binary search for the number of boundaries at or below the row's key, using one projection per step.
    for stride in (1 << bit for bit in reversed(range((n_ranges - 1).bit_length()))):
        reaches_boundary = (
            f"get(cuts, range_no + {stride - 1}) <= struct({group_sql}, {order_sql})"
        )
        bucketed = bucketed.withColumn(
            "range_no", expr(f"range_no + IF({reaches_boundary}, {stride}, 0)")
        )

    is_boundary_group = " OR ".join(
        " AND ".join(f"get(cuts, {index}).{name} <=> {name}" for name in group)
        for index in ("range_no", "range_no - 1")
    )
    offsets = (
        bucketed.selectExpr(
            *group,
            f"explode(IF({is_boundary_group}, array(range_no), NULL)) AS range_no",
        )
        .groupBy(*group, "range_no")
        .count()
        .selectExpr(
            f"struct({group_sql}, range_no) AS part",
            f"sum(count) OVER (PARTITION BY {group_sql} ORDER BY range_no) - count AS rows_before",
        )
    )
    range_row_number = (
        f"row_number() OVER (PARTITION BY {group_sql}, range_no ORDER BY {order_sql})"
    )
    return (
        bucketed.selectExpr(*rows.columns, "range_no", f"{range_row_number} AS place")
        .join(broadcast(offsets), expr(f"part = struct({group_sql}, range_no)"), "left")
        .selectExpr(*rows.columns, "coalesce(rows_before, 0) + place - 1 AS place")
    )


def _range_boundaries(keys: DataFrame, n_rows: int, n_ranges: int) -> Column:
    """Sample fewer than ``n_ranges`` evenly spaced boundary keys and return them as a constant sorted array."""
    sample = keys.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1)), seed=0
    )
    boundary_keys = (
        f"filter(sorted, (key, at) -> (at + 1) % (1 + size(sorted) DIV {n_ranges}) = 0)"
    )
    boundaries = sample.selectExpr(
        "sort_array(collect_list(struct(*))) AS sorted"
    ).selectExpr(f"to_json({boundary_keys})")
    return sort_array(from_json(lit(boundaries.first()[0]), ArrayType(keys.schema)))
