"""Tests for class label encoding and kernel feature maps."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from nudgeworks.jobs.prepare import map_radial_features
from nudgeworks.operators import examples
from nudgeworks.plans import preparation, shared_sql
from tests.awkward_tables import write_data_dir
from tests.brute_force import radial_kernel
from tests.support import column_to_numpy, run_duckdb_query, load_table, write_table


def test_strict_encoding_fails_on_invalid_label(spark, awkward_dir):
    df = spark.read.parquet(f"{awkward_dir}/indicator_rows.parquet")
    assert examples.encode_labels(df.filter("reflection = 0"), strict=True).count() > 0
    with pytest.raises(SparkRuntimeException, match="invalid label: not_binary"):
        examples.encode_labels(df.filter("reflection = 9"), strict=True).count()


@pytest.mark.parametrize("code", [-1, 16])
def test_decoding_fails_on_out_of_range_code(spark, code):
    with pytest.raises(SparkRuntimeException, match=f"Class code {code} does not fit"):
        examples.decode_codes(
            spark.range(code, code + 1).selectExpr("int(id) AS code")
        ).collect()


def test_gamma_is_one_when_feature_variance_is_zero(spark, small_dir, tmp_path):
    rows = [(i, 1, None, *[0.1] * 11, 0, 0, 0, int(i < 3)) for i in range(50)]
    grid = preparation.resolve_param_grid(
        spark, write_data_dir(tmp_path, small_dir, indicator_rows=rows)
    )
    assert {row.gamma_value for row in grid.collect()} == {None, 1 / 11, 1}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_rbf_features_approximate_kernel(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    x = column_to_numpy(
        run_duckdb_query(data_dir, f"FROM {shared_sql.FINITE_ROWS} ORDER BY row_id"),
        "x",
    )
    features = column_to_numpy(
        preparation.rbf_feature_map(spark, data_dir).toArrow().sort_by("row_id"),
        "features",
    )
    assert np.abs(features @ features.T - radial_kernel(1 / 11)(x, x)).mean() < 0.015


def test_saved_rbf_mapping_reproduces_features(spark, small_dir, tmp_path):
    mapping_path = str(tmp_path / "mapping")
    expected = dict(
        map_radial_features(
            spark, f"{small_dir}/indicator_rows.parquet", mapping_path
        ).collect()
    )
    subset_path = write_table(
        load_table(small_dir, "indicator_rows").slice(100, 13),
        tmp_path / "later.parquet",
    )
    actual = dict(map_radial_features(spark, subset_path, mapping_path).collect())
    assert actual and all(
        expected[row_id] == features for row_id, features in actual.items()
    )


def test_rbf_feature_map_handles_empty_input(spark, empty_dir):
    assert preparation.rbf_feature_map(spark, empty_dir).collect() == []
