"""Tests for kernel classifiers and grid search against exact solutions."""

import json

import numpy as np
import pytest
from nudgeworks.models.kernels import Kernel
from nudgeworks.models.pairwise import KernelExpansion
from nudgeworks.plans import preparation_sql, training
from tests import brute_force
from tests.support import column_to_numpy, run_duckdb_query, load_valid_rows

KERNELS = [("poly", brute_force.cubic_kernel), ("rbf", brute_force.radial_kernel)]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "kernel"),
    [
        (training.train_poly_svm, brute_force.cubic_kernel),
        (training.train_rbf_svm, brute_force.radial_kernel),
    ],
)
def test_predictions_agree_with_exact_solution(spark, request, tables, query, kernel):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir).toArrow().sort_by("row_id")
    x = column_to_numpy(load_valid_rows(data_dir), "x")
    train_mask = column_to_numpy(result, "split") == "train"
    expected = brute_force.predict_exact(
        kernel(1 / (11 * x[train_mask].var())),
        x[train_mask],
        column_to_numpy(result, "actual")[train_mask],
        x,
    )
    assert train_mask.sum() == round(0.8 * len(x))
    assert (expected == column_to_numpy(result, "predicted")).mean() > 0.95


def make_blobs(sizes, width=3):
    labels = np.repeat([0, 1, 2], sizes)
    centres = np.resize(np.array([[1, 0, 1], [-1, 1, 1], [0, -3, 1]]).T, (width, 3)).T
    return (
        centres[labels]
        + 0.8 * np.random.default_rng(0).normal(size=(len(labels), width)),
        labels,
    )


def test_grid_scores_match_exact_cross_validation(spark, small_dir):
    grid = {
        row[:4]: row for row in training.grid_search_svm_job(spark, small_dir).collect()
    }
    rows = load_valid_rows(small_dir)
    x = column_to_numpy(rows, "x")
    labels = column_to_numpy(rows, "actual")
    val_mask = (
        column_to_numpy(
            run_duckdb_query(small_dir, preparation_sql.STRATIFIED_FOLDS).sort_by(
                "row_id"
            ),
            "fold",
        )
        == 2
    )
    for params, kernel in [
        ((0.1, 2, "auto", "linear"), brute_force.linear_kernel),
        ((100, 4, "auto", "rbf"), brute_force.radial_kernel(1 / 11)),
        (
            (1, 2, "scale", "rbf"),
            brute_force.radial_kernel(1 / (11 * x[~val_mask].var())),
        ),
        (
            (10, 3, "scale", "poly"),
            brute_force.cubic_kernel(1 / (11 * x[~val_mask].var())),
        ),
    ]:
        expected = brute_force.predict_exact(
            kernel, x[~val_mask], labels[~val_mask], x[val_mask], params[0]
        )
        assert grid[params].fold_f1[2] == pytest.approx(
            brute_force.weighted_f1(labels[val_mask], expected), abs=0.02
        )

    (best,) = [row for row in grid.values() if row.is_best]
    assert len(grid) == 72 and best == max(grid.values(), key=lambda row: row.mean_f1)
    assert grid[1, 2, "scale", "linear"].fold_f1 == grid[1, 4, "auto", "linear"].fold_f1
    assert grid[1, 2, "scale", "rbf"].fold_f1 == grid[1, 3, "scale", "rbf"].fold_f1


@pytest.mark.parametrize("n_rows", [0, 1, 2500])
def test_scoring_skips_zero_weight_landmarks_per_class_pair(n_rows):
    rng = np.random.default_rng(0)
    kernel = Kernel("rbf", 0.2)
    vectors = rng.normal(size=(400, 3))
    x = rng.normal(size=(n_rows, 3))
    weights = rng.normal(size=(4, 400)) * (np.arange(400) % 4 == np.arange(4)[:, None])
    expansion = KernelExpansion(kernel, np.arange(4), vectors, weights)
    np.testing.assert_allclose(
        expansion.sums(x), kernel.between(x, vectors) @ weights.T, atol=1e-12
    )
    assert sum(block_weights.size for *_, block_weights in expansion._blocks) == 400
