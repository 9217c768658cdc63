"""Test scoring and evaluation not covered by the reference SQL: probabilities, estimates, reports and hooks."""

import json

import numpy as np
import pytest
from pyspark.errors import PythonException

from nudgeworks.jobs import evaluate, score
from nudgeworks.operators import requests
from nudgeworks.operators.examples import select_finite_features, select_valid_examples
from nudgeworks.operators.hooks import Hooks
from nudgeworks.operators.scoring import predict_per_classifier
from nudgeworks.plans import evaluation, scoring, scoring_sql, shared_sql, streams_sql
from nudgeworks.sources.classifier_store import (
    load_classifier,
    filter_versions_by_width,
    read_pairs,
    map_classifiers,
)
from nudgeworks.sources.tables import DEPLOYMENTS, INDICATOR_ROWS, SCORE_REQUESTS
from tests import brute_force
from tests.awkward_tables import make_timestamp, write_data_dir
from tests.support import (
    assert_same_rows,
    column_to_numpy,
    run_duckdb_query,
    load_table,
)

SERVED_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (actual = predicted) AS hits FROM {shared_sql.SERVED_PREDICTIONS}"""


def test_class_probabilities_match_pairwise_coupling_solution(spark, awkward_dir):
    result = scoring.class_probabilities(spark, awkward_dir).orderBy("row_id").collect()
    pairs = brute_force.load_svm_pairs(awkward_dir)
    features = column_to_numpy(
        run_duckdb_query(awkward_dir, f"FROM {shared_sql.FINITE_ROWS} ORDER BY row_id"),
        "x",
    )
    for row, x in zip(result, features, strict=True):
        terms = np.zeros((len(pairs), 16))
        for term, pair in zip(terms, pairs):
            prob = brute_force.sigmoid(
                -(
                    pair["prob_a"] * (x @ pair["weights"] + pair["intercept"])
                    + pair["prob_b"]
                )
            )
            prob = np.clip(prob, 1e-7, 1 - 1e-7)
            term[[pair["class_a"], pair["class_b"]]] = 1 - prob, -prob
        kkt_matrix = np.block(
            [[terms.T @ terms, np.ones((16, 1))], [np.ones((1, 16)), np.zeros((1, 1))]]
        )
        expected = np.linalg.solve(kkt_matrix, np.eye(17)[-1])[:16]
        assert (
            row.probabilities == pytest.approx(expected, abs=1e-8)
            and row.top_code == expected.argmax()
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_evaluation_reports_exact_match_accuracy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    n_rows, n_correct = (
        run_duckdb_query(data_dir, SERVED_ACCURACY_SQL).to_pylist()[0].values()
    )
    accuracy = n_correct / n_rows if n_rows else None
    row = evaluation.evaluate_model_job(spark, data_dir).first()
    assert row[:4] == (
        n_rows,
        load_table(data_dir, "indicator_rows").num_rows - n_rows,
        n_correct,
        accuracy,
    )
    assert json.loads(row.report_json) == {
        "regression_metrics": {
            "accuracy": {"value": accuracy, "standard_deviation": "NaN"}
        }
    }


def test_evaluation_overwrites_existing_report(spark, small_dir, tmp_path):
    model_path = f"{small_dir}/svm_pairs.parquet"
    test_path = f"{small_dir}/indicator_rows.parquet"
    report_dir = tmp_path / "new/folder"
    for version in (2, 8):
        row = evaluate.evaluate_classifier(
            spark, model_path, test_path, str(report_dir), version
        ).first()
        assert (report_dir / "evaluation.json").read_text() == row.report_json


def test_evaluation_error_includes_empty_directory_path(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match=f"no file to read in {tmp_path}"):
        evaluate.evaluate_classifier(
            spark,
            f"{small_dir}/svm_pairs.parquet",
            str(tmp_path),
            str(tmp_path / "report"),
            8,
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_accuracy_estimate_is_exact_for_small_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = f"""
        SELECT model_name, count(actual) AS n_rows, n_rows AS n_scored, avg((actual = predicted)::INT) AS accuracy
        FROM ({scoring_sql.KERNEL_PREDICTIONS}) JOIN {shared_sql.VALID_ROWS} USING (row_id)
        RIGHT JOIN (SELECT DISTINCT model_name FROM kernel_pairs) USING (model_name) GROUP BY model_name"""
    assert_same_rows(
        evaluation.estimate_kernel_accuracy(spark, data_dir).toArrow(),
        run_duckdb_query(data_dir, reference_sql),
    )


def test_models_exceeding_combined_size_limit_are_applied_in_batches(spark, small_dir):
    requests_df = requests.deduplicate_requests(SCORE_REQUESTS.load(spark, small_dir))
    versioned_df = requests.with_deployed_version(
        requests_df, DEPLOYMENTS.load(spark, small_dir)
    )
    batch_filters = []

    def replay(classifiers, batch_filter):
        batch_filters.append(batch_filter)
        return requests.replayed_requests(
            versioned_df.filter(batch_filter), classifiers
        )

    pairs_df = filter_versions_by_width(
        read_pairs(spark, f"{small_dir}/svm_pairs.parquet")
    )
    result_df = map_classifiers(pairs_df, "model_version", replay, max_values=4000)
    assert len(batch_filters) == 3
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(small_dir, scoring_sql.REPLAYED_RESPONSES)
    )


def test_kernel_model_exceeding_size_limit_is_applied_in_slices(spark, awkward_dir):
    features_df = select_finite_features(
        INDICATOR_ROWS.load(spark, awkward_dir), "row_id"
    )
    n_slices = []

    def predict(classifiers, batch_filter):
        n_slices.extend(classifier.n_slices for classifier in classifiers.values())
        return predict_per_classifier(features_df, classifiers, "model_name", "string")

    pairs_df = read_pairs(spark, f"{awkward_dir}/kernel_pairs.parquet")
    result_df = map_classifiers(pairs_df, "model_name", predict, max_values=12_000)
    assert n_slices == [3, 3, 3]
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_query(awkward_dir, scoring_sql.KERNEL_PREDICTIONS),
    )


def test_promotion_writes_only_changed_rows_and_is_idempotent(
    spark, small_dir, tmp_path
):
    input_paths = [
        f"{small_dir}/{name}.parquet"
        for name in ("indicator_rows", "registry_log", "svm_pairs")
    ]
    expected = run_duckdb_query(small_dir, scoring_sql.PROMOTED_RECOMMENDATIONS)
    for _ in range(2):
        assert_same_rows(
            score.refresh_recommendations(spark, *input_paths, str(tmp_path)).toArrow(),
            expected,
        )
    n_changed = (
        column_to_numpy(expected, "code") != column_to_numpy(expected, "old_code")
    ).sum()
    assert spark.read.parquet(f"{tmp_path}/*-changes").count() == n_changed > 0


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_default_hooks_match_endpoint_responses(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    responses = scoring.score_with_user_hooks(spark, data_dir).toArrow()
    assert_same_rows(
        responses.drop_columns("error"),
        run_duckdb_query(data_dir, streams_sql.REQUEST_RESPONSES),
    )
    assert all(
        (row["error"] is None) == (row["status"] == "ok")
        for row in responses.to_pylist()
    )


def test_custom_hooks_override_every_inference_step(spark, awkward_dir):
    def parse(body, content_type):
        if body is None:
            raise ValueError("no body")
        return [len(body)]

    requests_path = f"{awkward_dir}/score_requests.parquet"
    hooks = Hooks(
        lambda uri: uri.rpartition("/")[2],
        parse,
        lambda sizes, model: [(model, size) for size in sizes.tolist()],
        repr,
    )
    responses = {
        row.request_id: row[1:]
        for row in score.answer_requests(
            spark, requests_path, "/models/mine", hooks=hooks
        ).collect()
    }
    for request_row in load_table(awkward_dir, "score_requests").to_pylist():
        body = request_row["request_body"]
        expected = (
            ("bad_body", None, "no body")
            if body is None
            else ("ok", repr([("mine", len(body))]), None)
        )
        assert responses[request_row["request_id"]] == expected


def test_unexpected_hook_exception_propagates(spark, awkward_dir):
    hooks = Hooks(load=str, predict=lambda features, model: 1 / 0)
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        score.answer_requests(
            spark, f"{awkward_dir}/score_requests.parquet", "/models/mine", hooks=hooks
        ).collect()


def test_predict_hook_receives_full_batch_of_jvm_parsed_rows(spark, small_dir):
    hooks = Hooks(load=str, predict=lambda rows, model: [len(rows)] * len(rows))
    responses_df = score.answer_requests(
        spark, f"{small_dir}/score_requests.parquet", "/unused", hooks=hooks
    )
    batch_sizes = [
        size
        for row in responses_df.filter("status = 'ok'").collect()
        for size in json.loads(row.response_json)
    ]
    assert set(batch_sizes) == {len(batch_sizes)}


def test_second_promotion_writes_only_rows_changed_since_first(
    spark, small_dir, tmp_path
):
    input_path = f"{small_dir}/indicator_rows.parquet"
    model_path = f"{small_dir}/svm_pairs.parquet"
    codes = []
    for version in (9, 10):
        data_dir = write_data_dir(
            tmp_path / str(version),
            small_dir,
            registry_log=[
                (1, "interventions", version, 1, "Approved", make_timestamp(0))
            ],
        )
        recommendations_df = score.refresh_recommendations(
            spark,
            input_path,
            f"{data_dir}/registry_log.parquet",
            model_path,
            str(tmp_path / "advice"),
        )
        codes.append(
            column_to_numpy(recommendations_df.toArrow().sort_by("row_id"), "code")
        )
    x = column_to_numpy(
        run_duckdb_query(small_dir, f"FROM {shared_sql.FINITE_ROWS} ORDER BY row_id"),
        "x",
    )
    np.testing.assert_array_equal(
        codes[1], load_classifier(spark, model_path, 10).predict(x)
    )
    assert (
        spark.read.parquet(str(max(tmp_path.glob("advice/*-changes")))).count()
        == (codes[0] != codes[1]).sum()
    )
