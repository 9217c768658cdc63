"""Check that streaming results are unaffected by late data, incremental input and micro-batch replay on restart."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from nudgeworks.jobs import release
from nudgeworks.operators import timelines
from nudgeworks.operators.hooks import Hooks
from nudgeworks.plans import preparation_sql, streams, streams_sql
from nudgeworks.session import setting, create_local_df
from nudgeworks.sources.classifier_store import load_classifier
from nudgeworks.streaming import approvals, ingest, learners, monitoring, serving
from tests import brute_force
from tests.awkward_tables import (
    HEADER,
    INDICATOR_ROW,
    make_timestamp,
    make_table_like,
    write_data_dir,
)
from tests.support import (
    assert_same_rows,
    column_to_numpy,
    run_duckdb_query,
    load_table,
    write_table,
)


def split_into_random_thirds(data_dir, name):
    table = load_table(data_dir, name)
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), 3
        )
    ]


def run_batches_with_replay(base_dir, batches, job):
    """Restart ``job`` for each batch, deleting the second batch's commit to simulate a crash and force a replay."""
    for batch_id, table in enumerate(batches):
        write_table(table, base_dir / "source" / f"{batch_id}.parquet")
        result = job(
            **{
                name: str(base_dir / name)
                for name in ("source", "output", "checkpoint")
            }
        )
        if batch_id == 1:
            for name in ("1", ".1.crc"):
                (base_dir / "checkpoint/commits" / name).unlink()
    return result


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (serving.serve_requests, "score_requests", streams_sql.REQUEST_RESPONSES),
        (
            monitoring.count_recommendations,
            "score_requests",
            streams_sql.DAILY_ENDPOINT_STATS,
        ),
        (monitoring.watch_accuracy, "indicator_rows", streams_sql.DAILY_ACCURACY),
    ],
    ids=["serving", "recommendations", "accuracy"],
)
def test_scoring_streams_process_rows_exactly_once(
    spark, awkward_dir, tmp_path, job, name, statement
):
    model_path = f"{awkward_dir}/svm_pairs.parquet"
    expected = run_duckdb_query(awkward_dir, statement)
    batches = split_into_random_thirds(awkward_dir, name)
    result = run_batches_with_replay(
        tmp_path,
        batches,
        lambda **paths: job(spark, model=model_path, version=8, **paths),
    )
    assert_same_rows(result.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (ingest.ingest_exports, "export_files", streams_sql.INGESTED_EXAMPLES),
        (approvals.follow_approvals, "registry_log", streams_sql.APPROVED_VERSIONS),
    ],
    ids=["ingest", "approvals"],
)
def test_table_streams_process_rows_exactly_once(
    spark, small_dir, tmp_path, job, name, statement
):
    result = run_batches_with_replay(
        tmp_path,
        split_into_random_thirds(small_dir, name),
        lambda **paths: job(spark, **paths),
    )
    assert_same_rows(result.toArrow(), run_duckdb_query(small_dir, statement))


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("nudgeworks.sources.tables._BATCH_BYTES_PER_CORE", 1)
    for i, table in enumerate(split_into_random_thirds(small_dir, "export_files")):
        write_table(table, tmp_path / "source" / f"{i}.parquet")
    result = ingest.ingest_exports(
        spark, *(str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    )
    assert len(list(tmp_path.glob("output/examples/batch_id=*"))) == 3
    assert_same_rows(
        result.toArrow(), run_duckdb_query(small_dir, streams_sql.INGESTED_EXAMPLES)
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, small_dir, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    with ThreadPoolExecutor() as pool:
        paths = (str(source), str(tmp_path / "output"), str(tmp_path / "checkpoint"))
        future = pool.submit(
            approvals.follow_approvals, spark, *paths, every="200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            Path(
                write_table(
                    load_table(small_dir, "registry_log"), tmp_path / "log.parquet"
                )
            ).rename(source / "0.parquet")
            while query.isActive and not any(
                progress.numInputRows for progress in query.recentProgress
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert_same_rows(
        future.result().toArrow(),
        run_duckdb_query(small_dir, streams_sql.APPROVED_VERSIONS),
    )


def test_serving_stream_uses_inference_hooks(spark, awkward_dir, tmp_path):
    hooks = Hooks(
        load=str,
        predict=lambda rows, model: rows[:, 0],
        respond=lambda results: str(len(results)),
    )
    source = f"{awkward_dir}/score_requests.parquet"
    responses_df = serving.serve_requests(
        spark,
        source,
        "/unused",
        str(tmp_path / "out"),
        str(tmp_path / "state"),
        hooks=hooks,
    )
    expected = run_duckdb_query(awkward_dir, streams_sql.REQUEST_RESPONSES).select(
        ["request_id", "status"]
    )
    assert_same_rows(responses_df.select(expected.column_names).toArrow(), expected)
    assert {row.response_json for row in responses_df.collect()} == {None, "1", "3"}


def assert_learners_are_classified(result, data_dir):
    layers = brute_force.load_layers(data_dir, "sequence")
    steps_by_learner = {}
    for sequence in (
        run_duckdb_query(data_dir, preparation_sql.LEARNER_SEQUENCES)
        .sort_by("sequence_no")
        .to_pylist()
    ):
        steps_by_learner.setdefault(sequence["learner_id"], []).extend(sequence["x"])
    readings = {
        step["step_id"]: step["readings"]
        for step in load_table(data_dir, "activity_steps").to_pylist()
    }
    rows = result.collect()
    assert sorted(row.learner_id for row in rows) == sorted(steps_by_learner)
    for row in rows:
        latest = steps_by_learner[row.learner_id][-12:]
        logits = brute_force.compute_sequence_logits(layers, latest)
        assert (row.n_steps, readings[row.last_step_id], row.predicted) == (
            len(latest),
            latest[-1],
            logits.argmax(),
        )
        assert row.logits == pytest.approx(logits, abs=1e-9)


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_learners_are_classified_from_their_latest_steps(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_learners_are_classified(
        streams.stream_classify_learners(spark, data_dir), data_dir
    )


def test_learner_state_persists_across_restarts(spark, awkward_dir, tmp_path):
    model_path = f"{awkward_dir}/net_layers.parquet"
    batches = split_into_random_thirds(awkward_dir, "activity_steps")
    result = run_batches_with_replay(
        tmp_path,
        batches,
        lambda **paths: learners.classify_learners(spark, model=model_path, **paths),
    )
    assert_learners_are_classified(result, awkward_dir)
    reasons = {
        row.problem
        for row in spark.read.parquet(str(tmp_path / "output/quarantine")).collect()
    }
    assert reasons == {"no_learner", "no_time", "bad_readings"}


def test_learner_stream_preserves_id_precision_with_duplicates_ties_late_steps_and_nulls(
    spark, small_dir, tmp_path
):
    # Synthetic data: consecutive IDs that collide when cast to double, plus invalid steps.
    max_id = 2**63 - 1
    steps = [
        (
            max_id - i,
            max_id - i % 20,
            make_timestamp(-(i % 3)),
            [i / 400, 0.1, -0.2, 0.3],
        )
        for i in range(300)
    ]
    invalid_steps = [
        (1, None, make_timestamp(9), [0.0] * 4),
        (2, max_id, None, [0.0] * 4),
        (3, max_id, make_timestamp(9), None),
        (4, 7, make_timestamp(9), []),
    ]
    data_dir = write_data_dir(
        tmp_path / "data",
        small_dir,
        activity_steps=steps + steps[::4] + invalid_steps * 2,
    )
    model_path = f"{data_dir}/net_layers.parquet"
    batches = split_into_random_thirds(data_dir, "activity_steps")
    # This limit splits both a learner's input steps and a task's output across multiple Arrow batches.
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        result = run_batches_with_replay(
            tmp_path,
            batches,
            lambda **paths: learners.classify_learners(
                spark, model=model_path, **paths
            ),
        )
    assert_learners_are_classified(result, data_dir)
    quarantined_rows = spark.read.parquet(str(tmp_path / "output/quarantine")).collect()
    assert sorted(row.step_id for row in quarantined_rows) == [1, 1, 2, 2, 3, 3, 4, 4]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_latest_model_is_near_optimal_for_all_exports(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples = run_duckdb_query(data_dir, streams_sql.INGESTED_EXAMPLES)
    pairs = streams.stream_retrain_on_arrival(spark, data_dir).toArrow().to_pylist()
    brute_force.assert_near_optimal(
        pairs, column_to_numpy(examples, "features"), column_to_numpy(examples, "code")
    )


def test_each_trainable_batch_creates_exactly_one_model_version(
    spark, small_dir, tmp_path
):
    lines = [
        f"{INDICATOR_ROW},0,0,0,0",
        f"5,{INDICATOR_ROW[6:]},0,0,0,1",
        "junk",
        f"9,{INDICATOR_ROW[6:]},1,0,0,0",
    ]
    batches = [
        make_table_like(
            small_dir,
            "export_files",
            [(f"{i}.csv", make_timestamp(-i), f"{HEADER}\n{line}")],
        )
        for i, line in enumerate(lines)
    ]
    model_path = run_batches_with_replay(
        tmp_path, batches, lambda **paths: ingest.retrain_on_arrival(spark, **paths)
    )
    assert sorted(
        version_dir.name for version_dir in (tmp_path / "output/models").iterdir()
    ) == ["1", "2"]
    assert load_classifier(spark, model_path, 2).pairs.tolist() == [
        [0, 1],
        [0, 8],
        [1, 8],
    ]
    assert ingest.read_ingested_examples(spark, str(tmp_path / "output")).count() == 3
    assert [
        row.line
        for row in spark.read.parquet(str(tmp_path / "output/quarantine")).collect()
    ] == ["junk"]


def test_promotions_and_rollbacks_only_affect_later_responses(
    spark, small_dir, tmp_path
):
    runs = [
        (
            1,
            "interventions",
            make_timestamp(0),
            '{"regression_metrics": {"accuracy": {"value": 0.9}}}',
            None,
        )
    ]
    transitions = [
        (2, "Approved", 1),
        (1, "Approved", 1),
        (9, "Approved", 4),
        (9, "Rejected", 4),
        (2, "Rejected", 6),
    ]
    log = [
        (i, "interventions", version, 1, status, make_timestamp(offset))
        for i, (version, status, offset) in enumerate(transitions)
    ]
    narrow_csv = f"{HEADER.partition(',Peer')[0]}\n{INDICATOR_ROW}"
    wide_csv = narrow_csv.replace("\n", ",i12,i13\n1,2,")
    request_batches = [
        [(0, narrow_csv), (2, narrow_csv)],
        [(5, narrow_csv), (2, narrow_csv)],
        [(7, wide_csv), (8, narrow_csv)],
    ]
    batches = [
        make_table_like(
            small_dir,
            "score_requests",
            [(i, make_timestamp(i), "e", "text/csv", body) for i, body in requests],
        )
        for requests in request_batches
    ]
    change_counts = iter((2, 3, 5))
    history_path = str(tmp_path / "serving")

    def deploy_and_serve(**paths):
        n_changes = next(change_counts)
        data_dir = write_data_dir(
            tmp_path / str(n_changes),
            small_dir,
            training_runs=runs,
            registry_log=log[:n_changes],
        )
        release.record_deployments(
            spark,
            f"{data_dir}/training_runs.parquet",
            f"{data_dir}/registry_log.parquet",
            history_path,
        )
        return serving.serve_deployed(
            spark, serving=history_path, model=f"{small_dir}/svm_pairs.parquet", **paths
        )

    responses = sorted(
        run_batches_with_replay(tmp_path, batches, deploy_and_serve).collect()
    )
    assert [row[:3] for row in responses] == [
        (0, None, "no_model"),
        (2, 2, "ok"),
        (5, 9, "ok"),
        (7, 1, "ok"),
        (8, 1, "bad_body"),
    ]
    changes = sorted(release.serving_history(spark, history_path).read().collect())
    assert [row[1:] for row in changes] == [
        (make_timestamp(1), 2),
        (make_timestamp(6), 1),
    ]


@pytest.mark.parametrize("max_sent", [2, timelines.MAX_SENT_CHANGES])
def test_as_of_join_returns_max_value_of_overlapping_intervals(
    spark, monkeypatch, max_sent
):
    monkeypatch.setattr(timelines, "MAX_SENT_CHANGES", max_sent)
    intervals = [
        (value, start, start + length)
        for value, start, length in np.random.default_rng(0)
        .integers(0, (9, 60, 6), (25, 3))
        .tolist()
    ]
    rows = [
        ("g", value, make_timestamp(start), make_timestamp(end))
        for value, start, end in intervals
    ] + [("g", 3, make_timestamp(70), None)]
    intervals_df = create_local_df(
        spark,
        "name string, value bigint, since timestamp_ntz, until timestamp_ntz",
        rows,
    )
    timestamps_df = create_local_df(
        spark,
        "number int, time timestamp_ntz",
        [(-9, None), *((i, make_timestamp(i)) for i in range(-1, 75))],
    )
    result = timelines.with_value_as_of(
        timestamps_df,
        "time",
        timelines.find_max_value_changes(intervals_df, "name", "value"),
        "value",
    ).collect()
    assert len(result) == 77
    for row in result:
        assert row.value == max(
            (
                value
                for value, start, end in [*intervals, (3, 70, 99)]
                if start <= row.number < end
            ),
            default=None,
        )
