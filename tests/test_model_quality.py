"""Test model quality on datasets large enough to give meaningful metrics."""

import numpy as np
import pytest

from nudgeworks.jobs import score
from nudgeworks.plans import training
from tests import brute_force
from tests.support import column_to_numpy, load_valid_rows


def fast_radial_kernel(gamma):
    return lambda x, z: np.exp(
        gamma * (2 * x @ z.T - (x**2).sum(axis=1)[:, None] - (z**2).sum(axis=1))
    )


@pytest.mark.parametrize(
    ("query", "kernel"),
    [
        (training.train_poly_svm, brute_force.cubic_kernel),
        (training.train_rbf_svm, fast_radial_kernel),
    ],
)
def test_kernel_svms_are_accurate_and_agree_with_exact_solution(
    spark, medium_dir, query, kernel
):
    result = query(spark, medium_dir).toArrow().sort_by("row_id")
    x = column_to_numpy(load_valid_rows(medium_dir), "x")
    is_train = column_to_numpy(result, "split") == "train"
    actual = column_to_numpy(result, "actual")
    predicted = column_to_numpy(result, "predicted")
    expected = brute_force.predict_exact(
        kernel(1 / (11 * x[is_train].var())),
        x[is_train],
        actual[is_train],
        x[~is_train],
    )
    assert (
        len(x) > 10_000
        and (actual == predicted)[~is_train].mean() > 0.78
        and (expected == predicted[~is_train]).mean() > 0.92
    )


def test_cross_validated_predictions_are_accurate(spark, medium_dir):
    assert (
        training.cross_validate_linear_svm(spark, medium_dir)
        .selectExpr("avg(int(actual = predicted))")
        .first()[0]
        > 0.82
    )


def test_grid_search_worst_and_best_f1_meet_thresholds(spark, medium_dir):
    scores = [
        row.mean_f1 for row in training.grid_search_svm_job(spark, medium_dir).collect()
    ]
    assert len(scores) == 72 and min(scores) > 0.5 and max(scores) > 0.82


def test_housing_mse_decreases_to_fraction_of_target_variance(spark, medium_dir):
    first, *_, last = curve = sorted(
        training.housing_training_curve(spark, medium_dir).collect()
    )
    variance = (
        spark.read.parquet(f"{medium_dir}/housing_blocks.parquet")
        .selectExpr("var_pop(nanvl(median_house_value, NULL))")
        .first()[0]
    )
    assert (
        len(curve) == 100 and last.n_train > 2_000 and last.train_mse < first.train_mse
    )
    assert all(0.1 < mse / variance < 0.3 for mse in (last.train_mse, last.test_mse))


def test_lstm_is_accurate_after_ten_epochs_on_large_dataset(spark, large_dir):
    first, *_, last = sorted(
        training.sequence_training_curve(spark, large_dir).collect()
    )
    assert (
        last.epoch == 10
        and last.n_train > 10_000
        and last.train_loss < first.train_loss
        and last.test_accuracy > 82
    )


def test_model_tuned_on_wide_exports_only_scores_requests_with_matching_feature_count(
    spark, medium_dir
):
    responses_df = training.tune_and_serve_wide_job(spark, medium_dir)
    requests_df = spark.read.parquet(f"{medium_dir}/score_requests.parquet").distinct()
    rows = responses_df.join(requests_df, "request_id").collect()
    assert len(rows) == requests_df.count() and len({row[1:6] for row in rows}) == 1
    assert {"i13" in row.request_body for row in rows if row.codes} == {True}
