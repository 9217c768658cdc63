"""Test that jobs handle large tables, data skew and executors being added or lost."""

import re
from itertools import product
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark import RDD
from pyspark.sql import GroupedData
from pyspark.sql.functions import spark_partition_id

from nudgeworks.functions.arrow import to_vector
from nudgeworks.jobs import networks
from nudgeworks.operators import profiling
from nudgeworks.operators.ranking import with_group_position
from nudgeworks.operators.relational import join_skewed_lookup, aggregate_by
from nudgeworks.plans import evaluation, exports, preparation, scoring
from nudgeworks.sources.csv_lines import read_lines
from nudgeworks.sources.tables import ACTIVITY_STEPS
from nudgeworks.streaming.learners import _track_recent_steps, latest_steps_per_learner
from nudgeworks.training.blocks import CachedBlocks, group_into_random_shards
from tests.awkward_tables import make_timestamp, write_data_dir
from tests.support import assert_same_rows, write_files


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def settings(spark):
    """Set session options for one test."""
    changed_keys = []

    def apply(options):
        for name, value in options.items():
            changed_keys.append(name)
            spark.conf.set(name, value)

    yield apply
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "query",
    [
        preparation.sample_exact_split,
        preparation.stable_hash_split,
        preparation.encode_intervention_codes,
        preparation.poly_feature_map,
        preparation.sequence_summary_features,
        scoring.predict_housing_values,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, capsys, query
):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(query(spark, small_dir), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        exports.infer_csv_types,
        exports.load_channel_last_4,
        scoring.parse_score_requests,
    ],
)
def test_csv_text_is_parsed_in_jvm(spark, small_dir, capsys, query):
    assert not re.search(
        "Python|Arrow", get_query_plan(query(spark, small_dir), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_indicator_rows,
        scoring.class_probabilities,
        scoring.score_kernel_models,
        evaluation.confusion_matrix,
        evaluation.classification_report,
        evaluation.evaluate_by_course,
        evaluation.version_leaderboard,
    ],
)
def test_table_is_scanned_and_scored_once(spark, small_dir, capsys, query):
    plan = get_query_plan(query(spark, small_dir), capsys)
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
    )


def make_mixed_type_csv() -> str:
    """Return a CSV with seven columns and 16,384 rows, each with a unique combination of cell types."""
    return "\n".join(
        map(",".join, ["abcdefg", *product(["1", "1.5", "NA", "word"], repeat=7)])
    )


@pytest.mark.parametrize("source", ["tree", "export_files.parquet"])
def test_type_inference_parses_once_and_aggregates_before_shuffle(
    spark, small_dir, tmp_path, capsys, source
):
    file_contents = {"long.csv": make_mixed_type_csv(), "short.csv": "a,b\n1,2\n"}
    write_files(tmp_path / "tree", file_contents)
    write_data_dir(
        tmp_path,
        small_dir,
        export_files=[
            (path, make_timestamp(0), text) for path, text in file_contents.items()
        ],
    )
    types_df = profiling.infer_column_types(read_lines(spark, str(tmp_path / source)))
    assert [row[3:] for row in sorted(types_df.collect())] == [
        ("string", 4096, 4096)
    ] * 7 + [("bigint", 0, 0)] * 2
    plan = get_query_plan(types_df, capsys).partition("Initial Plan")[0]
    assert plan.index("posexplode(header") < plan.index("Exchange")
    assert plan.count("partial_count") == 1


def test_type_inference_on_small_files_uses_all_shuffle_partitions(
    spark, small_dir, settings
):
    settings({"spark.sql.shuffle.partitions": "5"})
    assert exports.infer_csv_types(spark, small_dir).rdd.getNumPartitions() == 5


def test_type_patterns_after_leading_lines_are_pre_aggregated(spark):
    patterns_df = spark.range(1, 50_001).selectExpr(
        "'long.csv' AS file_path",
        "array('a') AS header",
        "'i' AS kinds",
        "1L AS n",
        "id AS first_row",
    )
    partitioned_df = profiling._explode_and_partition_patterns(patterns_df, "file_path")
    assert partitioned_df.selectExpr("count(*)", "sum(n)").first() == (
        profiling._LEADING_LINES + 1,
        50_000,
    )


def test_old_steps_are_dropped_before_shuffle_by_learner():
    ticks = [*range(1000), *range(1000), 5]
    latest_steps = latest_steps_per_learner(
        pa.record_batch(
            {"learner_id": [1] * 2000 + [2], "tick": ticks, "step_id": ticks}
        ),
        12,
    )
    assert latest_steps["step_id"].to_pylist() == [*range(988, 1000), 5]


def test_learner_state_update_avoids_per_column_overhead(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        GroupedData, "applyInPandasWithState", lambda _, func, *args: func
    )
    update_state = _track_recent_steps(ACTIVITY_STEPS.load(spark, small_dir), 2)
    readings = list(np.arange(12, dtype=np.float32).reshape(3, 4))
    steps = pd.DataFrame(
        {
            "learner_id": 7,
            "tick": [30, 10, 20],
            "step_id": [1, 2, 3],
            "readings": readings,
        }
    )
    monkeypatch.setattr(
        pd.DataFrame,
        "__getitem__",
        lambda _, name: pytest.fail(f"Made a series of {name}"),
    )
    (first,), (second,) = (
        update_state((7,), [steps], Mock(exists=False)) for _ in range(2)
    )
    assert first.to_numpy().tolist() == [[7, 2, 1, [[8, 9, 10, 11], [0, 1, 2, 3]]]]
    assert first.columns is second.columns and set(first.dtypes) == {np.dtype(object)}


def test_row_numbering_distributes_skewed_group_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300_000).selectExpr("IF(id % 10 = 0, id, -1) AS owner", "id")
    ranked_df = with_group_position(df, ["owner"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    task_stats = aggregate_by(
        ranked_df, ["task"], n_rows="count(*)", last="max(place)"
    ).collect()
    assert max(task.last for task in task_stats) == 269_999
    assert max(task.n_rows for task in task_stats) < 300_000 / 4


def test_lookup_join_splits_skewed_key(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).selectExpr("IF(id % 10 = 0, id, -1) AS owner", "id")
    joined_df = join_skewed_lookup(
        df, aggregate_by(df, ["owner"], highest="max(id)"), "owner"
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_blocks_are_bounded_tree_reduced_and_recomputed_after_eviction(spark):
    def count_and_sum_by_size(block):
        return {len(block): np.array([1, block.sum()])}

    with CachedBlocks(
        spark.range(0, 4000, 1, 40), lambda table: to_vector(table["id"]), block_rows=60
    ) as blocks:
        initial_totals = blocks.total(count_and_sum_by_size)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        np.testing.assert_equal(blocks.total(count_and_sum_by_size), initial_totals)
    assert set(initial_totals) == {60, 40} and sum(
        initial_totals.values()
    ).tolist() == [80, sum(range(4000))]


@pytest.mark.parametrize(
    ("train", "name"),
    [
        (networks.train_housing, "housing_blocks"),
        (networks.train_lstm, "sequence_samples"),
    ],
)
def test_mini_batch_training_is_independent_of_core_count(
    spark, small_dir, tmp_path, monkeypatch, train, name
):
    table_path = f"{small_dir}/{name}.parquet"
    results = []
    for n_cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        results.append(
            train(
                spark,
                table_path,
                table_path,
                str(tmp_path / str(n_cores)),
                epochs=2,
                batch_size=1,
                share_rows=30,
            ).toArrow()
        )
    assert_same_rows(*results, tolerance=1e-12)


@pytest.mark.parametrize("n_tasks", [6, 40])
def test_large_partial_results_are_merged_on_executors(spark, n_tasks):
    driver_merge_sizes = []

    def record_and_concat(left, right):
        driver_merge_sizes.append(len(right))
        return np.concatenate([left, right])

    with CachedBlocks(
        spark.range(0, 30, 1, n_tasks), lambda table: to_vector(table["id"])
    ) as blocks:
        for _ in range(2):
            np.testing.assert_array_equal(
                blocks.total(np.repeat, 9_000, merge=record_and_concat),
                np.arange(30).repeat(9_000),
            )
    assert not driver_merge_sizes


def test_shards_are_evenly_distributed_with_task_multiple(spark):
    shards = group_into_random_shards(
        spark.range(960).selectExpr("id AS draw"), 960, 10, task_multiple=24
    )
    with CachedBlocks(shards, len) as blocks:
        sizes_by_task = blocks.total(
            lambda n_rows: {TaskContext.get().partitionId(): [n_rows]}
        )
    assert sizes_by_task == {task: [10, 10] for task in range(48)}


def test_tree_reduce_terminates_with_empty_partitions(spark, monkeypatch):
    original_partition_by = RDD.partitionBy
    requested_counts = []

    def add_empty_partitions(rdd, n_partitions, partition_func):
        requested_counts.append(n_partitions)
        assert len(requested_counts) <= 2, "The merging does not end"
        return original_partition_by(rdd, n_partitions + 3, partition_func)

    monkeypatch.setattr(RDD, "partitionBy", add_empty_partitions)
    with CachedBlocks(
        spark.range(40, numPartitions=40), lambda table: table["id"].to_pylist()
    ) as blocks:
        assert blocks.total(list) == list(range(40))
    assert requested_counts == [2, 1]
