"""Train a separate linear classifier per group, for very many groups with heavily skewed sizes.

Small groups are bucketed and solved within tasks, thousands of class pairs at a time. A group too large
for one task is split into blocks and fitted in distributed passes, like a standalone table. Both paths use
the same solver and converge to the same tolerance.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nudgeworks.domain import N_CODES
from nudgeworks.functions.arrow import from_matrix
from nudgeworks.operators.losses import PAIR_OBJECTIVES_SCHEMA
from nudgeworks.operators.relational import aggregate_by
from nudgeworks.session import (
    checkpoint_to_shared_dir,
    get_parallelism,
    new_scratch_location,
)
from nudgeworks.training.blocks import ROWS_PER_BLOCK, ROWS_PER_TASK
from nudgeworks.training.hinge import (
    Measure,
    Problem,
    hinge_sums,
    minimise_hinge,
    n_sums,
)
from nudgeworks.training.linear_svm import (
    NO_FOLD,
    ClassRows,
    fit_problems,
    rows_by_class,
)

GROUP_PAIRS_SCHEMA = f"group bigint, {PAIR_OBJECTIVES_SCHEMA}"
_LEAST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 250_000
_ROWS_PER_BUCKET = 4_000
_BUCKETS_PER_TASK = 250
_PADDED_ROWS_PER_STACK = 1024
_PARTS_PER_TASK = 8
_GROUPS_PER_WAVE = 256
_MAX_BROADCAST_GROUPS = 1_000_000


def fit_groups(
    rows: DataFrame, width: int, c: float = 1.0, task_rows: int | None = None
) -> DataFrame:
    """Fit each group's classifier and return one ``GROUP_PAIRS_SCHEMA`` row per group and pair of its codes.

    ``rows`` must have a non-null ``group``, ``code``, ``features`` and a random ``draw``. ``task_rows`` is the
    maximum group size solved in a single task. It defaults to the rows per core, clipped to fixed bounds.
    """
    rows = rows.selectExpr("group", "code", "features", "draw", "0 AS fold")
    group_sizes_df = checkpoint_to_shared_dir(
        aggregate_by(rows, ["group"], n_rows="count(*)")
    )
    n_rows = group_sizes_df.selectExpr("sum(n_rows)").first()[0] or 0
    if task_rows is None:
        task_rows = int(
            np.clip(
                n_rows // get_parallelism(rows.sparkSession),
                _LEAST_TASK_ROWS,
                _MOST_TASK_ROWS,
            )
        )

    large_groups_df = group_sizes_df.filter(f"n_rows > {task_rows}")
    n_large_groups, n_large_rows = large_groups_df.selectExpr(
        "count(*)", "sum(n_rows)"
    ).first()
    if not n_large_groups:
        return _fit_small_groups(rows, n_rows, width, c)
    if n_large_groups <= _MAX_BROADCAST_GROUPS:
        large_groups_df = broadcast(large_groups_df)
    small_pairs_df = _fit_small_groups(
        rows.join(large_groups_df, "group", "left_anti"),
        n_rows - n_large_rows,
        width,
        c,
    )
    return small_pairs_df.union(
        _fit_large_groups(
            rows.join(large_groups_df, "group"), n_large_groups, n_large_rows, width, c
        )
    )


def _build_pair_problems(counts: dict[tuple[int, int], int], c: float) -> list[Problem]:
    """Build a one-vs-one problem for each pair of codes in each group, given row counts by (group, code)."""
    return [
        Problem(group, a, b, NO_FOLD, c, counts[group, a] + counts[group, b])
        for group, keys in groupby(sorted(counts), lambda key: key[0])
        for (_, a), (_, b) in combinations(keys, 2)
    ]


def _build_pair_table(
    problems: list[Problem], coefficients: np.ndarray, objectives: np.ndarray
) -> pa.Table:
    types = {
        "group": pa.int64(),
        "class_a": pa.int32(),
        "class_b": pa.int32(),
        "n_rows": pa.int64(),
    }
    key_columns = {
        name: pa.array([getattr(problem, name) for problem in problems], dtype)
        for name, dtype in types.items()
    }
    model_columns = {
        "weights": from_matrix(coefficients[:, :-1]),
        "intercept": coefficients[:, -1],
        "objective": objectives,
    }
    return pa.table(key_columns | model_columns)


def _fit_small_groups(rows: DataFrame, n_rows: int, width: int, c: float) -> DataFrame:
    """Hash the groups into buckets of a few thousand rows, and solve all class pairs in a bucket together."""

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        classes = rows_by_class(bucket.sort_by("draw"), width)
        problems = _build_pair_problems(
            {key[:2]: rows.shape[1] for key, rows in classes.items()}, c
        )
        return _build_pair_table(
            problems,
            *minimise_hinge(
                _make_local_evaluator(classes, problems, width), problems, width
            ),
        )

    n_buckets = max(1, n_rows // _ROWS_PER_BUCKET)
    n_tasks = min(
        n_buckets,
        max(2 * get_parallelism(rows.sparkSession), n_buckets // _BUCKETS_PER_TASK),
    )
    bucketed_df = rows.selectExpr(
        "*",
        f"pmod(xxhash64(group), {n_buckets}) AS bundle",
        f"int(bundle % {n_tasks}) AS task",
    )
    return (
        bucketed_df.repartitionById(n_tasks, "task")
        .groupBy("task", "bundle")
        .applyInArrow(fit_bucket, GROUP_PAIRS_SCHEMA)
    )


class _PaddedClassStack(NamedTuple):
    """Zero-padded rows of similarly sized classes, with each class's problem indices and its side in each pair."""

    rows: np.ndarray
    problems: np.ndarray
    sides: np.ndarray


def _iter_class_stacks(
    classes: ClassRows, problems: list[Problem], width: int
) -> Iterator[_PaddedClassStack]:
    """Stack a bucket's classes for vectorized evaluation. A problem index of -1 marks padding."""
    problems_by_class = defaultdict(list)
    for problem_index, problem in enumerate(problems):
        for side, code in enumerate((problem.class_a, problem.class_b)):
            problems_by_class[problem.group, code, 0].append((problem_index, side))

    def get_padded_size(key: tuple[int, int, int]) -> int:
        return max(4, 1 << (classes[key].shape[1] - 1).bit_length())

    for size, same_size_keys in groupby(
        sorted(problems_by_class, key=get_padded_size), get_padded_size
    ):
        while keys := list(
            islice(same_size_keys, max(1, _PADDED_ROWS_PER_STACK // max(size, N_CODES)))
        ):
            rows = np.zeros(
                (len(keys), width + 1, max(classes[key].shape[1] for key in keys))
            )
            assignments = np.full(
                (len(keys), max(len(problems_by_class[key]) for key in keys), 2),
                (-1, 0),
            )
            for i, key in enumerate(keys):
                rows[i, :, : classes[key].shape[1]] = classes[key]
                assignments[i, : len(problems_by_class[key])] = problems_by_class[key]
            yield _PaddedClassStack(rows, assignments[..., 0], assignments[..., 1])


def _make_local_evaluator(
    classes: ClassRows, problems: list[Problem], width: int
) -> Measure:
    stacks = list(_iter_class_stacks(classes, problems, width))

    def evaluate(
        active_indices: np.ndarray, coefficients: np.ndarray, smoothing: np.ndarray
    ) -> np.ndarray:
        # Finished problems and padding map to position -1, a scratch row at the end of the sums.
        position_by_problem = np.full(len(problems) + 1, -1)
        position_by_problem[active_indices] = np.arange(len(active_indices))
        sums = np.empty((len(active_indices) + 1, 2, n_sums(width)))
        for stack in stacks:
            active_mask = (position_by_problem[stack.problems] >= 0).any(axis=1)
            if active_mask.any():
                positions = position_by_problem[stack.problems[active_mask]]
                sides = stack.sides[active_mask]
                sums[positions, sides] = hinge_sums(
                    stack.rows[active_mask],
                    sides,
                    coefficients[positions],
                    smoothing[positions],
                )
        return sums[:-1]

    return evaluate


def _fit_large_groups(
    rows: DataFrame, n_groups: int, n_rows: int, width: int, c: float
) -> DataFrame:
    """Fit the large groups in waves, limiting the coefficients and sums of each pass to a few dozen megabytes."""
    spark = rows.sparkSession
    scratch_path = new_scratch_location(spark, "large-groups")
    n_waves = math.ceil(n_groups / _GROUPS_PER_WAVE)
    rows = rows.selectExpr("*", f"int(pmod(xxhash64(group), {n_waves})) AS wave")
    if n_waves > 1:
        rows.write.partitionBy("wave").parquet(f"{scratch_path}/rows")
        rows = spark.read.schema(rows.schema).parquet(f"{scratch_path}/rows")

    # Salt the group key to balance load across tasks while keeping few groups in each block.
    wave_rows = n_rows // n_waves
    n_tasks = max(get_parallelism(spark), wave_rows // ROWS_PER_TASK)
    rows_per_salt = max(
        1, min(ROWS_PER_BLOCK, wave_rows // (_PARTS_PER_TASK * n_tasks))
    )
    for wave in range(n_waves):
        wave_df = rows.filter(f"wave = {wave}")
        counts = {
            (group, code): n
            for group, code, n in wave_df.groupBy("group", "code").count().collect()
        }
        problems = _build_pair_problems(counts, c)
        salted_df = wave_df.repartition(
            n_tasks, "group", expr(f"pmod(draw, 1 + n_rows DIV {rows_per_salt})")
        )
        pair_table = _build_pair_table(
            problems,
            *fit_problems(
                salted_df.sortWithinPartitions("group", "draw"), problems, width
            ),
        )
        spark.createDataFrame(pair_table).write.mode("append").parquet(
            f"{scratch_path}/pairs"
        )
    return spark.read.schema(GROUP_PAIRS_SCHEMA).parquet(f"{scratch_path}/pairs")
