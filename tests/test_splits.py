"""Tests for splits, folds, batches and the underlying row numbering."""

import numpy as np
import pytest

from nudgeworks.operators import ranking
from nudgeworks.operators.ranking import with_group_position
from nudgeworks.plans import preparation, preparation_sql, release, release_sql
from tests.support import assert_same_rows, run_duckdb_query, load_table


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    """Lower the minimum range size so small test tables are range-partitioned like large ones."""
    monkeypatch.setattr(ranking, "LEAST_RANGE_ROWS", 2)


def collect_train_ids(split):
    return {row.id for row in split.train.collect()}


def test_exact_split_is_uniform_across_courses(spark, medium_dir):
    rows = load_table(medium_dir, "indicator_rows").to_pandas()
    assignments = rows.merge(
        preparation.sample_exact_split(spark, medium_dir).toPandas(), validate="1:1"
    )
    course_counts = (
        (assignments.split == "train")
        .groupby(assignments.course_id)
        .agg(["sum", "size"])
    )
    assert (assignments.split == "train").sum() == round(0.8 * len(rows))
    assert (
        abs(course_counts["sum"] - 0.8 * course_counts["size"])
        <= 2 * np.sqrt(course_counts["size"])
    ).all()


@pytest.mark.parametrize("hot", ["'hot'", "string(NULL)", "'é\"\\\\'"])
def test_group_position_matches_row_number_with_skewed_key(spark, hot):
    timestamp_expr = (
        "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 3 / 1e6)"
    )
    df = spark.range(9000).selectExpr(
        f"IF(id % 2 = 0, {hot}, string(id % 501)) AS owner",
        f"{timestamp_expr} AS at",
        "-id AS key",
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY owner ORDER BY at, key) - 1L AS place"
    )
    assert_same_rows(
        with_group_position(df, ["owner"], ["at", "key"]).toArrow(),
        expected_df.toArrow(),
    )


def test_epochs_reshuffle_train_samples_and_keep_test_samples_in_order(
    spark, medium_dir
):
    batches = preparation.epoch_shuffle_batches(spark, medium_dir).toPandas()
    assert (batches.batch_no == batches.place // 32).all()
    train, test = (
        batches[batches.channel == channel]
        .pivot(index="sample_id", columns="epoch", values="place")
        .to_numpy()
        .T
        for channel in ("train", "test")
    )
    assert len(train) == 10 and (np.sort(train) == np.arange(train.shape[1])).all()
    assert (test == np.arange(test.shape[1])).all()
    correlations = np.corrcoef(np.vstack([train, np.arange(train.shape[1])])) - np.eye(
        11
    )
    assert np.abs(correlations).max() < 5 / np.sqrt(train.shape[1])


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (preparation.stratified_folds, preparation_sql.STRATIFIED_FOLDS),
        (preparation.build_sequence_tensors, preparation_sql.LEARNER_SEQUENCES),
        (release.register_models_job, release_sql.MERGED_REGISTRY),
    ],
    ids=["folds", "sequences", "registry"],
)
def test_results_are_unchanged_when_groups_are_range_partitioned(
    spark, awkward_dir, query, statement
):
    assert_same_rows(
        query(spark, awkward_dir).toArrow(), run_duckdb_query(awkward_dir, statement)
    )
