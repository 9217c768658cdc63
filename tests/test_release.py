"""Tests for reruns, restarts and options of the quality gate, registry, deployment and end-to-end jobs."""

from contextlib import ExitStack

import pytest

from nudgeworks.jobs import end_to_end, release
from nudgeworks.operators import reports
from nudgeworks.plans import release_sql, streams_sql, training
from nudgeworks.session import ALLOW_DUPLICATE_KEYS_CONF, setting
from nudgeworks.sources import storage
from tests.awkward_tables import HEADER, INDICATOR_ROW, make_timestamp, write_data_dir
from tests.support import assert_same_rows, run_duckdb_query, write_files


def get_table_paths(data_dir):
    return f"{data_dir}/training_runs.parquet", f"{data_dir}/registry_log.parquet"


def make_training_run(run_id, model_group, finish_offset, accuracy):
    report = f'{{"regression_metrics": {{"accuracy": {{"value": {accuracy}}}}}}}'
    return (
        run_id,
        model_group,
        make_timestamp(finish_offset),
        report,
        [{"file_path": "model.tar.gz", "members": ["m.joblib"]}],
    )


def test_duplicate_report_key_keeps_last_value_and_preserves_other_metrics(
    spark, small_dir, tmp_path
):
    report = '{"f": {"m": {"value": 1}, "m": {"value": 2}, "n": {"value": 3}}}'
    runs = [
        (1, "g", None, report, None),
        (2, "g", None, report[:-1], None),
        (3, "g", None, None, None),
    ]
    runs_path, _ = get_table_paths(
        write_data_dir(tmp_path / "data", small_dir, training_runs=runs)
    )
    for _ in range(2):
        metrics_df = release.collect_metrics(
            spark, runs_path, str(tmp_path / "metrics"), str(tmp_path / "quarantine")
        )
        assert sorted(metrics_df.collect()) == [
            (1, "f", "m", 2, None),
            (1, "f", "n", 3, None),
        ]
    assert [
        row.run_id for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ] == [2]


def test_gate_accepts_custom_metric_and_keeps_one_decision_per_run(
    spark, awkward_dir, tmp_path
):
    runs_path, _ = get_table_paths(awkward_dir)
    for threshold, n_passed in ((-3, 0), (-2.5, 3)):
        decisions_df = release.gate_runs(
            spark, runs_path, str(tmp_path), "['a.b']['c.d'].value", "<", threshold
        )
        assert decisions_df.filter("passed").count() == n_passed
        assert (
            decisions_df.count()
            == spark.read.parquet(runs_path).select("run_id").distinct().count()
        )
    with pytest.raises(ValueError, match="Unknown comparison"):
        release.gate_runs(spark, runs_path, str(tmp_path), "a.b", "OR")


def test_register_runs_is_idempotent(spark, awkward_dir, tmp_path):
    expected = run_duckdb_query(awkward_dir, release_sql.MERGED_REGISTRY)
    for _ in range(2):
        registry_df = release.register_runs(
            spark, *get_table_paths(awkward_dir), str(tmp_path)
        )
        assert_same_rows(registry_df.select(expected.column_names).toArrow(), expected)


def test_late_arriving_run_gets_new_version_without_renumbering_existing_versions(
    spark, small_dir, tmp_path
):
    runs = [make_training_run(1, "g", 5, 0.8), make_training_run(2, "g", 1, 0.9)]
    registry_log = [(1, "g", 4, 77, "Rejected", make_timestamp(0))]
    for n_runs, status in ((1, "PendingManualApproval"), (2, "Approved")):
        data_dir = write_data_dir(
            tmp_path / status,
            small_dir,
            training_runs=runs[:n_runs],
            registry_log=registry_log,
        )
        registry_df = release.register_runs(
            spark, *get_table_paths(data_dir), str(tmp_path / "registry"), status
        )
    existing_entry, first_entry, late_entry = registry_df.orderBy(
        "model_version"
    ).collect()
    assert [entry[1:4] for entry in (existing_entry, first_entry, late_entry)] == [
        (4, 77, "Rejected"),
        (5, 1, "PendingManualApproval"),
        (6, 2, "Approved"),
    ]
    assert late_entry[6:] == (
        runs[1][3],
        [("model.tar.gz", ["m.joblib"])],
        "text/csv",
        "application/json",
    )
    serving_df = release.deploy_registered(
        spark, str(tmp_path / "registry"), str(tmp_path / "serving")
    )
    assert serving_df.collect() == [("g", 6, 2, 0.9)]


def test_deployment_respects_pinned_versions_and_revoked_approvals(
    spark, small_dir, tmp_path
):
    runs = [
        make_training_run(1, "a", 0, 0.8),
        make_training_run(2, "a", 0, 0.9),
        make_training_run(3, "b", 0, 0.75),
    ]
    registry_log = [
        (1, "a", 1, 1, "Approved", make_timestamp(0)),
        (2, "a", 2, 2, "Approved", make_timestamp(0)),
        (3, "b", 1, 3, "Approved", make_timestamp(0)),
    ]
    paths_before = get_table_paths(
        write_data_dir(
            tmp_path / "before",
            small_dir,
            training_runs=runs,
            registry_log=registry_log,
        )
    )
    registry_log.append((4, "b", 1, 3, "Rejected", make_timestamp(1)))
    paths_after = get_table_paths(
        write_data_dir(
            tmp_path / "after", small_dir, training_runs=runs, registry_log=registry_log
        )
    )

    def deploy_and_collect_versions(table_paths, **options):
        return sorted(
            row[:2]
            for row in release.deploy_approved(
                spark, *table_paths, str(tmp_path / "serving"), **options
            ).collect()
        )

    assert (
        deploy_and_collect_versions(paths_before)
        == deploy_and_collect_versions(paths_before)
        == [("a", 2), ("b", 1)]
    )
    assert len(list((tmp_path / "serving").iterdir())) == 1
    assert deploy_and_collect_versions(paths_before, pins={"a": 1}) == [
        ("a", 1),
        ("b", 1),
    ]
    assert deploy_and_collect_versions(paths_after) == [("a", 2)]


def test_end_to_end_job_trains_and_deploys_model_from_exports(spark, medium_dir):
    result = training.end_to_end_run_job(spark, medium_dir).first()
    n_usable = run_duckdb_query(medium_dir, streams_sql.INGESTED_EXAMPLES).num_rows
    max_version = run_duckdb_query(
        medium_dir,
        "SELECT max(model_version) FROM registry_log WHERE model_group = 'interventions'",
    )
    assert (result.n_train, result.n_train + result.n_test) == (
        round(0.8 * n_usable),
        n_usable,
    )
    assert result.accuracy == result.n_correct / result.n_test > 0.8
    assert result[5:] == (max_version[0][0].as_py() + 1, "Approved", True)


def write_separable_exports(directory, label):
    lines = [
        f"{value},{INDICATOR_ROW[6:]},{int(value > 0)},0,0,{label}"
        for value in (-9, 9) * 10
    ]
    return write_files(directory, {"a.csv": "\n".join([HEADER, *lines, "junk"])})


def test_resumed_run_skips_completed_stages_and_registers_once(
    spark, tmp_path, monkeypatch
):
    source_dir = write_separable_exports(tmp_path / "in", 1)
    output_dir = str(tmp_path / "out")
    original_write_bytes = storage.write_bytes

    def fail_on_registration_marker(session, path, *args):
        if path.endswith("register.done"):
            raise InterruptedError
        original_write_bytes(session, path, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_bytes", fail_on_registration_marker)
        end_to_end.run_end_to_end(spark, source_dir, output_dir)
    with monkeypatch.context() as patch:
        patch.delattr(end_to_end, "classifiers")
        assert end_to_end.run_end_to_end(spark, source_dir, output_dir).first() == (
            16,
            4,
            1,
            4,
            1.0,
            1,
            "Approved",
            True,
        )

    assert end_to_end.run_end_to_end(
        spark, source_dir, output_dir, run_id=2, threshold=1.1
    ).first()[5:] == (2, "Approved", False)
    assert release.registry_table(spark, f"{output_dir}/registry").read().count() == 2
    assert [
        row.model_version
        for row in release.serving_table(spark, f"{output_dir}/serving")
        .read()
        .collect()
    ] == [1]


def test_end_to_end_job_fails_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable CSV lines"):
        training.end_to_end_run_job(spark, empty_dir)


def test_gate_compares_accuracy_when_metric_path_is_omitted(spark, small_dir, tmp_path):
    runs_path, _ = get_table_paths(
        write_data_dir(
            tmp_path / "data",
            small_dir,
            training_runs=[
                make_training_run(1, "g", 0, 0.9),
                make_training_run(2, "g", 0, 0.1),
            ],
        )
    )
    decisions_df = release.gate_runs(
        spark, runs_path, str(tmp_path / "decisions"), comparison="<="
    )
    assert [row.run_id for row in decisions_df.filter("passed").collect()] == [2]
    with pytest.raises(ValueError, match="Unknown comparison"):
        release.gate_runs(
            spark, runs_path, str(tmp_path / "decisions"), comparison="nonsense"
        )


def test_jobs_preserve_external_session_config(spark, awkward_dir, tmp_path):
    runs_path, _ = get_table_paths(awkward_dir)
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "false"):
        assert_same_rows(
            release.gate_runs(spark, runs_path, str(tmp_path)).toArrow(),
            run_duckdb_query(awkward_dir, release_sql.GATE_DECISIONS),
        )
        with pytest.raises(ValueError, match=ALLOW_DUPLICATE_KEYS_CONF):
            reports.with_parsed_report(spark.read.parquet(runs_path))


def test_run_later_rejected_in_registry_log_is_not_duplicated_or_deployed(
    spark, small_dir, tmp_path
):
    runs = [make_training_run(1, "g", 5, 0.8)]
    registry_log = [
        (1, "g", 4, 77, "Rejected", make_timestamp(0)),
        (2, "g", 7, 1, "Rejected", make_timestamp(6)),
    ]
    for n_changes, expected in ((1, (5, 1, "Approved")), (2, (7, 1, "Rejected"))):
        data_dir = write_data_dir(
            tmp_path / str(n_changes),
            small_dir,
            training_runs=runs,
            registry_log=registry_log[:n_changes],
        )
        registry_df = release.register_runs(
            spark, *get_table_paths(data_dir), str(tmp_path / "registry")
        )
        assert [entry[1:4] for entry in registry_df.filter("run_id = 1").collect()] == [
            expected
        ]
    assert (
        release.deploy_registered(
            spark, str(tmp_path / "registry"), str(tmp_path / "serving")
        ).collect()
        == []
    )


def test_responses_use_serving_table_and_changed_input_creates_new_run(
    spark, small_dir, tmp_path
):
    body = f"{HEADER.partition(',Peer')[0]}\n9,{INDICATOR_ROW[6:]}"
    request_rows = [
        (1, make_timestamp(0), "e", "text/csv", body),
        (1, make_timestamp(0), "e", "text/csv", body),
        (2, make_timestamp(0), "e", "text/xml", body),
    ]
    data_dir = write_data_dir(tmp_path / "data", small_dir, score_requests=request_rows)
    output_dir = str(tmp_path / "out")

    def release_and_collect_responses(label, **options):
        source_dir = write_separable_exports(tmp_path / "in", label)
        requests_path = f"{data_dir}/score_requests.parquet"
        return sorted(
            end_to_end.release_and_serve(
                spark,
                source_dir,
                requests_path,
                output_dir,
                f"{data_dir}/svm_pairs.parquet",
                8,
                **options,
            ).collect()
        )

    assert (
        release_and_collect_responses(
            1, approval_status="PendingManualApproval", probability=False
        )[0].model_version
        == 8
    )
    accepted, rejected = release_and_collect_responses(1)
    assert (accepted.model_version, accepted.codes, accepted.accuracy) == (2, [9], 1.0)
    assert accepted.confidences[0] > 0.8
    assert (rejected.status, rejected.codes, rejected.rejected.content_type) == (
        "unsupported_type",
        None,
        "text/xml",
    )
    response_files = sorted(tmp_path.glob("out/responses/*/part-*"))
    assert (
        release_and_collect_responses(1) == [accepted, rejected]
        and sorted(tmp_path.glob("out/responses/*/part-*")) == response_files
    )
    retrained_response, _ = release_and_collect_responses(0)
    assert (retrained_response.model_version, retrained_response.codes) == (3, [8])

    existing_run_id = int(next((tmp_path / "out/runs").iterdir()).name)
    with pytest.raises(ValueError, match="another .*threshold"):
        end_to_end.run_end_to_end(
            spark,
            str(tmp_path / "in"),
            output_dir,
            run_id=existing_run_id,
            threshold=0.99,
        )
    with pytest.raises(ValueError, match="no file or folder"):
        end_to_end.run_end_to_end(spark, str(tmp_path / "absent"), output_dir)


def test_run_passes_gate_in_external_session(spark, tmp_path):
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "false"):
        source_dir = write_separable_exports(tmp_path / "in", 1)
        result = end_to_end.run_end_to_end(
            spark, source_dir, str(tmp_path / "out"), probability=False
        ).first()
        assert (result.accuracy, result.deployed) == (1.0, True)
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_release_serves_requests_in_external_session(spark, small_dir, tmp_path):
    request_rows = [
        (
            1,
            make_timestamp(0),
            "e",
            "text/csv",
            f"{HEADER.partition(',Peer')[0]}\n9,{INDICATOR_ROW[6:]}",
        )
    ]
    requests_path = f"{write_data_dir(tmp_path / 'data', small_dir, score_requests=request_rows)}/score_requests.parquet"
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "false"):
        source_dir = write_separable_exports(tmp_path / "in", 1)
        (response,) = end_to_end.release_and_serve(
            spark, source_dir, requests_path, str(tmp_path / "out")
        ).collect()
    assert (response.model_version, response.codes) == (1, [9])


def test_failed_gate_falls_back_to_base_model_in_external_session(
    spark, small_dir, tmp_path
):
    source_dir = write_separable_exports(tmp_path / "in", 1)
    output_dir = str(tmp_path / "out")
    requests_path, base_model_path = (
        f"{small_dir}/{name}.parquet" for name in ("score_requests", "svm_pairs")
    )
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "false"):
        responses = end_to_end.release_and_serve(
            spark,
            source_dir,
            requests_path,
            output_dir,
            base_model_path,
            8,
            threshold=1.1,
        ).collect()
    assert {response.model_version for response in responses} == {8} and any(
        response.codes for response in responses
    )


def test_release_passes_gate_when_concurrent_job_exits_report_parsing_context(
    spark, small_dir, tmp_path, monkeypatch
):
    request_rows = [
        (
            1,
            make_timestamp(0),
            "e",
            "text/csv",
            f"{HEADER.partition(',Peer')[0]}\n9,{INDICATOR_ROW[6:]}",
        )
    ]
    requests_path = f"{write_data_dir(tmp_path / 'data', small_dir, score_requests=request_rows)}/score_requests.parquet"
    source_dir = write_separable_exports(tmp_path / "in", 1)
    original_gate = reports.gate

    def gate_after_concurrent_job_exits(*args, **options):
        concurrent_job_stack.close()
        return original_gate(*args, **options)

    monkeypatch.setattr(reports, "gate", gate_after_concurrent_job_exits)
    with setting(
        spark, ALLOW_DUPLICATE_KEYS_CONF, "false"
    ), ExitStack() as concurrent_job_stack:
        concurrent_job_stack.enter_context(reports.report_parsing_context(spark))
        (response,) = end_to_end.release_and_serve(
            spark, source_dir, requests_path, str(tmp_path / "out")
        ).collect()
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
    assert (response.model_version, response.codes, response.accuracy) == (1, [9], 1.0)


def test_run_never_sets_allow_duplicate_keys_conf(spark, tmp_path, monkeypatch):
    source_dir = write_separable_exports(tmp_path / "in", 1)
    original_conf_set = spark.conf.set
    changed_keys = []

    def record_conf_set(key, value):
        changed_keys.append(key)
        original_conf_set(key, value)

    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "false"):
        monkeypatch.setattr(type(spark.conf), "set", staticmethod(record_conf_set))
        result = end_to_end.run_end_to_end(
            spark, source_dir, str(tmp_path / "out"), probability=False
        ).first()
        assert ALLOW_DUPLICATE_KEYS_CONF not in changed_keys
    assert (result.accuracy, result.deployed) == (1.0, True)
