"""Tests for training and evaluating the housing models."""

import json

import numpy as np
import pytest

from nudgeworks.domain import HOUSING_COLUMNS
from nudgeworks.jobs import evaluate, networks
from nudgeworks.jobs.inputs import HOUSING_HEADER
from nudgeworks.plans import training
from nudgeworks.training.blocks import CachedBlocks
from tests import brute_force
from tests.awkward_tables import write_data_dir
from tests.support import assert_same_rows, column_to_numpy, load_table, write_files


def load_channel_rows(data_dir, channel):
    blocks = load_table(data_dir, "housing_blocks").to_pandas()
    rows = blocks[blocks.channel == channel][list(HOUSING_COLUMNS)].to_numpy()
    return rows[np.isfinite(rows).all(axis=1)]


def mse(layers, rows):
    return (
        (brute_force.predict_house_value(layers, rows[:, :-1]) - rows[:, -1]) ** 2
    ).mean()


def take_gradient_step(layers, rows):
    """Apply one gradient descent step to ``layers`` in place, using complex-step differentiation."""
    complex_layers = {
        name: tuple(param.astype(complex) for param in layer)
        for name, layer in layers.items()
    }
    for name, layer in complex_layers.items():
        for complex_param, param in zip(layer, layers[name]):
            for index in np.ndindex(complex_param.shape):
                complex_param[index] += 1e-30j
                param[index] -= 0.1 * mse(complex_layers, rows).imag / 1e-30
                complex_param[index] -= 1e-30j


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_full_batch_gradient_descent_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    curve = (
        training.housing_net_gradient_descent(spark, data_dir)
        .orderBy("epoch")
        .collect()
    )
    raw = load_channel_rows(data_dir, "train")
    layers = brute_force.load_layers(data_dir, "housing_init")
    stddevs = np.where(raw.std(axis=0) > 0, raw.std(axis=0), 1)
    train, test = (
        (rows - raw.mean(axis=0)) / stddevs
        for rows in (raw, load_channel_rows(data_dir, "test"))
    )
    assert len(curve) == 101
    for epoch, point in enumerate(curve):
        assert tuple(point) == pytest.approx(
            (epoch, mse(layers, train), mse(layers, test)), rel=1e-9
        )
        take_gradient_step(layers, train)


def test_gradient_descent_resumes_from_last_checkpoint(
    spark, small_dir, awkward_dir, tmp_path, monkeypatch
):
    def run_training(data_dir, name, epochs):
        table_paths = (
            f"{data_dir}/housing_blocks.parquet",
            f"{data_dir}/net_layers.parquet",
        )
        return networks.descend_housing(
            spark, *table_paths, str(tmp_path / name), epochs=epochs, save_every=2
        ).toArrow()

    uninterrupted = run_training(small_dir, "unbroken", 7)
    run_training(small_dir, "stopped", 4)
    passes, original_total = [], CachedBlocks.total
    monkeypatch.setattr(
        CachedBlocks, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    assert_same_rows(
        run_training(small_dir, "stopped", 7), uninterrupted, tolerance=1e-12
    )
    assert len(passes) == 4
    run_training(awkward_dir, "stopped", 7)
    assert len(passes) == 4 + 8


def test_mini_batch_training_beats_linear_baseline_and_saved_model_reproduces_mse(
    spark, medium_dir, tmp_path
):
    blocks_path = f"{medium_dir}/housing_blocks.parquet"
    model_dir = tmp_path / "1"
    result = networks.train_housing(
        spark, blocks_path, blocks_path, str(tmp_path)
    ).toArrow()
    test_mse = (
        (column_to_numpy(result, "actual") - column_to_numpy(result, "predicted")) ** 2
    ).mean()
    assert (
        test_mse < training.housing_linear_baseline(spark, medium_dir).first().test_mse
    )

    curve = (
        spark.read.parquet(str(model_dir / "curve.parquet")).orderBy("epoch").collect()
    )
    assert len(curve) == 100 and curve[-1].test_mse == pytest.approx(test_mse)
    assert json.loads((model_dir / "summary.json").read_text())["test_shape"] == [
        len(load_channel_rows(medium_dir, "test")),
        8,
    ]
    evaluate.evaluate_housing(
        spark, str(model_dir), blocks_path, str(tmp_path / "report")
    )
    report = json.loads((tmp_path / "report/evaluation.json").read_text())
    assert report["regression_metrics"]["mse"]["value"] == pytest.approx(test_mse)


def test_held_out_rows_do_not_leak_into_training(spark, small_dir, tmp_path):
    rows = [
        tuple(row.values())
        for row in load_table(small_dir, "housing_blocks").to_pylist()
    ]
    outlier_dir = write_data_dir(
        tmp_path, small_dir, housing_blocks=[*rows, (1, "test", *[1e9] * 9)]
    )
    expected = training.train_housing_net_job(spark, small_dir).toArrow()
    assert_same_rows(
        training.train_housing_net_job(spark, outlier_dir)
        .where("block_id > 1")
        .toArrow(),
        expected,
    )


def test_csv_columns_are_selected_by_name_and_each_run_creates_new_version(
    spark, small_dir, tmp_path
):
    def build_csv(channel):
        lines = (
            ",".join(["x", *map(str, row[::-1])])
            for row in load_channel_rows(small_dir, channel).tolist()
        )
        return "\n".join(
            [",".join(["extra", *HOUSING_HEADER[::-1]]), *lines, "x,NA,1,1,1,1,1,1,1,1"]
        )

    input_dir = write_files(
        tmp_path / "in",
        {"train.csv": build_csv("train"), "test.csv": build_csv("test")},
    )
    for version in ("1", "2"):
        result = networks.train_housing(
            spark,
            f"{input_dir}/train.csv",
            f"{input_dir}/test.csv",
            str(tmp_path / "model"),
            epochs=2,
        )
        quarantined_df = spark.read.parquet(
            str(tmp_path / "model" / version / "quarantine/test")
        )
        assert [row.problem for row in quarantined_df.collect()] == ["bad_target"]
    assert [
        row.actual for row in result.orderBy("row_no").collect()
    ] == load_channel_rows(small_dir, "test")[:, -1].tolist()


@pytest.mark.parametrize("shape", ["as given", "collinear", "constant", "few rows"])
def test_linear_baseline_matches_least_squares_fit(spark, small_dir, tmp_path, shape):
    rows = load_channel_rows(small_dir, "train")[: 4 if shape == "few rows" else None]
    rows[:, 4] = {"collinear": 0.1 * rows[:, 3] - rows[:, 0], "constant": 0.1}.get(
        shape, rows[:, 4]
    )
    blocks = [(i, "train", *row) for i, row in enumerate(rows.tolist())]
    fit = training.housing_linear_baseline(
        spark, write_data_dir(tmp_path, small_dir, housing_blocks=blocks)
    ).first()
    design_matrix = np.column_stack([rows[:, :-1], np.ones(len(rows))])
    expected_mse = (
        (design_matrix @ np.linalg.lstsq(design_matrix, rows[:, -1])[0] - rows[:, -1])
        ** 2
    ).mean()
    actual_mse = (
        (design_matrix @ [*fit.weights, fit.intercept] - rows[:, -1]) ** 2
    ).mean()
    assert (fit.n_train, fit.n_test, fit.test_mse) == (len(rows), 0, None)
    assert [fit.train_mse, actual_mse] == pytest.approx(
        [expected_mse, expected_mse], rel=1e-9, abs=1e-6
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_housing_net_job,
        training.housing_net_gradient_descent,
        training.housing_linear_baseline,
    ],
)
def test_training_fails_without_train_rows(spark, empty_dir, query):
    with pytest.raises(ValueError, match=f"no usable train row in {empty_dir}"):
        query(spark, empty_dir)
