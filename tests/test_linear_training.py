"""Test linear SVM training against exact solutions: single model, cross-validation, per course and calibrated."""

import json

import numpy as np
import pytest

from nudgeworks.jobs import evaluate
from nudgeworks.operators.examples import select_valid_examples
from nudgeworks.plans import training
from nudgeworks.session import create_local_df
from nudgeworks.training import group_svm
from tests import brute_force
from tests.awkward_tables import HEADER, INDICATOR_ROW, write_data_dir
from tests.support import column_to_numpy, load_valid_rows, write_files


def write_indicator_data_dir(output_dir, source_dir, x, codes):
    rows = [
        (row_id, 1, None, *row, *map(int, f"{code:04b}"))
        for row_id, (row, code) in enumerate(zip(x.tolist(), codes))
    ]
    return write_data_dir(output_dir, source_dir, indicator_rows=rows)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_pairwise_classifiers_are_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = load_valid_rows(data_dir)
    pairs = training.train_linear_svm_job(spark, data_dir).toArrow().to_pylist()
    brute_force.assert_near_optimal(
        pairs, column_to_numpy(rows, "x"), column_to_numpy(rows, "actual")
    )


def test_training_rejects_features_that_overflow_when_squared(
    spark, small_dir, tmp_path
):
    data_dir = write_indicator_data_dir(
        tmp_path, small_dir, 1e300 * np.eye(11)[:2], [0, 1]
    )
    with pytest.raises(ValueError, match="too large to train on"):
        training.train_linear_svm_job(spark, data_dir)


@pytest.mark.parametrize(
    "codes", [[], [5] * 6, [0, 9, 9, 9, 9, 9, 9], [0, 4, 4, 4, 4, 4, 7, 7, 7, 7, 7]]
)
def test_class_only_in_held_out_fold_is_never_predicted(
    spark, small_dir, tmp_path, codes
):
    x = np.outer(codes, np.ones(11))
    result = training.cross_validate_linear_svm(
        spark, write_indicator_data_dir(tmp_path, small_dir, x, codes)
    ).collect()
    assert len(result) == len(codes)
    assert all((row.predicted == row.actual) == (row.actual != 0) for row in result)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_per_course_classifiers_are_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = load_valid_rows(data_dir)
    pairs = training.train_svm_per_course(spark, data_dir).toArrow().to_pylist()
    courses = column_to_numpy(rows, "course_id")
    assert {pair["course_id"] for pair in pairs} <= set(courses) - {None}
    for course in set(courses) - {None}:
        course_rows = rows.filter(courses == course)
        brute_force.assert_near_optimal(
            [p for p in pairs if p["course_id"] == course],
            column_to_numpy(course_rows, "x"),
            column_to_numpy(course_rows, "actual"),
        )


@pytest.mark.parametrize("groups_per_wave", [256, 1])
def test_groups_exceeding_task_row_limit_get_near_optimal_models(
    spark, monkeypatch, groups_per_wave
):
    monkeypatch.setattr(group_svm, "_GROUPS_PER_WAVE", groups_per_wave)
    rng = np.random.default_rng(0)
    groups = np.repeat([-(2**63), 2**63 - 1, 3, 4], [600, 150, 120, 20])
    codes = np.where(groups == 3, 1, rng.choice([0, 2, 15], len(groups)))
    x = rng.normal(size=(len(groups), 3)) + 0.2 * codes[:, None]
    rows = zip(
        groups.tolist(),
        codes.tolist(),
        x.tolist(),
        rng.integers(-(2**62), 2**62, len(groups)).tolist(),
    )
    examples_df = create_local_df(
        spark, "group bigint, code int, features array<double>, draw bigint", rows
    )
    pairs = (
        group_svm.fit_groups(examples_df, width=3, task_rows=100).toArrow().to_pylist()
    )
    for group in np.unique(groups):
        group_mask = groups == group
        brute_force.assert_near_optimal(
            [pair for pair in pairs if pair["group"] == group],
            x[group_mask],
            codes[group_mask],
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_pair_sigmoids_minimise_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = load_valid_rows(data_dir)
    x = column_to_numpy(rows, "x").reshape(-1, 11)
    codes = column_to_numpy(rows, "actual")
    fits = {
        (fit.class_a, fit.class_b): fit
        for fit in training.fit_pair_sigmoids(spark, data_dir).collect()
    }
    for pair in brute_force.load_svm_pairs(data_dir):
        mask_a = codes == pair["class_a"]
        mask_b = codes == pair["class_b"]
        margins = (x[mask_a | mask_b] * pair["weights"]).sum(axis=1) + pair["intercept"]
        if mask_a.any() and mask_b.any() and np.ptp(margins) > 0:
            fit = fits.pop((pair["class_a"], pair["class_b"]))
            targets = np.where(
                mask_a[mask_a | mask_b],
                (mask_a.sum() + 1) / (mask_a.sum() + 2),
                1 / (mask_b.sum() + 2),
            )
            exponents = fit.prob_a * margins + fit.prob_b
            probs = brute_force.sigmoid(-exponents)
            complement_probs = brute_force.sigmoid(exponents)
            assert (fit.n_a, fit.n_b) == (mask_a.sum(), mask_b.sum())
            assert (
                abs((probs - targets).mean()) < 1e-9
                and abs(((probs - targets) * margins).mean()) < 1e-9
            )
            assert fit.log_loss == pytest.approx(
                -(
                    targets * np.log(probs) + (1 - targets) * np.log(complement_probs)
                ).mean()
            )
    assert not fits


def test_calibrated_probabilities_generalise_to_test_split(spark, medium_dir):
    result = (
        training.train_calibrated_svm(spark, medium_dir)
        .filter("split = 'test'")
        .toArrow()
    )
    actual = column_to_numpy(result, "actual")
    probs = column_to_numpy(result, "probabilities")
    assert (actual == column_to_numpy(result, "predicted")).mean() > 0.85
    assert -np.log(probs[np.arange(len(actual)), actual]).mean() < 0.45


def test_classes_absent_from_training_have_zero_probability(spark, awkward_dir):
    result = training.train_calibrated_svm(spark, awkward_dir).toArrow()
    probs = column_to_numpy(result, "probabilities")
    train_codes = column_to_numpy(result, "actual")[
        column_to_numpy(result, "split") == "train"
    ]
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert probs.min() >= 0 and set(np.flatnonzero(probs.any(axis=0))) == set(
        train_codes
    ) != set(range(16))


def test_file_with_five_label_columns_is_invalid_regardless_of_values(
    spark, small_dir, tmp_path
):
    file_contents = {
        "four.csv": f"{HEADER}\n{INDICATOR_ROW},0,0,0,1",
        "five.csv": f"{HEADER},More\n{INDICATOR_ROW},0,0,0,0,1\n{INDICATOR_ROW},1,0,0,0,1",
    }
    test_dir = write_files(tmp_path / "test", file_contents)
    model_path = f"{small_dir}/svm_pairs.parquet"
    assert evaluate.evaluate_classifier(
        spark, model_path, test_dir, str(tmp_path / "report"), 8
    ).first()[:2] == (1, 2)
