"""Block caching and partitioning for iterative trainers that make repeated passes over a table."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import Any, Self

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData

from nudgeworks.functions.arrow import rebatch
from nudgeworks.session import get_parallelism

ROWS_PER_BLOCK = 65_536
ROWS_PER_TASK = 16 * ROWS_PER_BLOCK
_RESULTS_PER_MERGE = 32
_MAX_COLLECT_BYTES = 2 << 20
_GATHERING_TASKS_PER_CORE = 3


def add(left: Any, right: Any) -> Any:
    """Add numbers or arrays, or tuples and dictionaries of them."""
    if isinstance(left, dict):
        return left | {
            key: add(left[key], value) if key in left else value
            for key, value in right.items()
        }
    if isinstance(left, tuple):
        return tuple(map(add, left, right))
    return left + right


class CachedBlocks:
    """A table packed into NumPy blocks of bounded size, cached on the executors within a ``with`` block.

    This is the only place that uses an RDD. A trainer makes up to hundreds of passes, and an RDD keeps the
    packed arrays cached between them, avoids query planning on each pass, and allows tree aggregation. The
    lineage never grows, and blocks lost to an executor failure are recomputed from the table.

    Grouped input produces one block per group, so the caller must keep group sizes bounded.
    """

    def __init__(
        self,
        rows: DataFrame | GroupedData,
        pack_fn: Callable[[pa.Table], Any],
        block_rows: int = ROWS_PER_BLOCK,
    ):
        def serialize_block(table: pa.Table) -> pa.Table:
            return pa.table(
                {"block": pa.array([pickle.dumps(pack_fn(table))], pa.binary())}
            )

        def serialize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch(batches, block_rows):
                yield from serialize_block(table).to_batches()

        if isinstance(rows, GroupedData):
            serialized_df = rows.applyInArrow(serialize_block, "block binary")
        else:
            serialized_df = rows.mapInArrow(serialize_partition, "block binary")
        blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.block))
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._result_bytes: dict[Callable, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def total(
        self,
        map_fn: Callable[..., Any],
        *args: Any,
        merge: Callable[[Any, Any], Any] = add,
    ) -> Any:
        """Apply ``map_fn(block, *args)`` to every block in one pass and merge the results. The table must not be empty.

        Executors tree-reduce the results in partition order until only one remains, or a few that are known to be
        small. The amount of data collected to the driver therefore does not grow with the table.
        """

        def merge_partition(
            partition_id: int, results: Iterator
        ) -> Iterator[tuple[int, Any]]:
            for first in results:
                yield partition_id, reduce(merge, results, first)

        def merge_in_order(
            partition_id: int, results: Iterable[tuple[int, Any]]
        ) -> Iterator[tuple[int, Any]]:
            return merge_partition(
                partition_id,
                (result for _, result in sorted(results, key=itemgetter(0))),
            )

        results = self._blocks.map(
            lambda block: map_fn(block, *args)
        ).mapPartitionsWithIndex(merge_partition)
        max_collect_results = _MAX_COLLECT_BYTES // self._result_bytes.get(
            map_fn, _MAX_COLLECT_BYTES
        )
        n_results = results.getNumPartitions()
        while n_results > max(1, min(max_collect_results, _RESULTS_PER_MERGE)):
            n_results = math.ceil(n_results / _RESULTS_PER_MERGE)
            groups = results.partitionBy(
                n_results, lambda partition_id: partition_id // _RESULTS_PER_MERGE
            )
            results = groups.mapPartitionsWithIndex(merge_in_order)
        total = reduce(merge, (result for _, result in results.collect()))
        self._result_bytes[map_fn] = len(pickle.dumps(total))
        return total

    def gathered(
        self,
        map_fn: Callable[[Iterable], Iterable],
        reduce_fn: Callable[[Any, list], Any],
        keys: Sequence[Hashable],
    ) -> dict:
        """Apply ``map_fn`` to each partition's blocks, group its output by key, and collect ``reduce_fn(key, values)``.

        This takes one pass and one shuffle. All values for a key must fit in one task. The ``keys`` are assigned to
        tasks round-robin, so list expensive ones first.
        """
        key_to_index = {key: index for index, key in enumerate(keys)}
        n_tasks = min(
            len(keys),
            _GATHERING_TASKS_PER_CORE * self._blocks.context.defaultParallelism,
        )
        groups = self._blocks.mapPartitions(map_fn).groupByKey(
            n_tasks, key_to_index.get
        )
        results = dict(
            groups.map(
                lambda group: (group[0], reduce_fn(group[0], list(group[1])))
            ).collect()
        )
        groups.cleanShuffleDependencies()
        return results


def repartition_evenly(
    rows: DataFrame, n_rows: int, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition so that every core gets the same number of equally sized partitions.

    A pass waits for its slowest task, so the shuffle is worthwhile when passes are expensive.
    """
    n_cores = get_parallelism(rows.sparkSession)
    return rows.repartition(n_cores * math.ceil(n_rows / (n_cores * task_rows)))


def group_into_random_shards(
    rows: DataFrame, n_rows: int, shard_rows: int, task_multiple: int = 1
) -> GroupedData:
    """Group rows by their random ``draw`` into shards of about ``shard_rows``, for trainers that average local updates.

    Neither the shards nor the order in which their results are summed depend on the cluster or the input partitioning.
    If there are enough shards, the number of tasks is a multiple of ``task_multiple``.
    """
    if shard_rows < 1:
        raise ValueError("A share needs at least one row")
    n_shards = max(1, round(n_rows / shard_rows))
    min_tasks = max(_RESULTS_PER_MERGE, math.ceil(n_rows / ROWS_PER_BLOCK))
    n_tasks = min(n_shards, task_multiple * math.ceil(min_tasks / task_multiple))
    sharded_df = rows.selectExpr(
        "*", f"pmod(draw, {n_shards}) AS share", f"int(share % {n_tasks}) AS task"
    )
    return sharded_df.repartitionById(n_tasks, "task").groupBy("task", "share")
