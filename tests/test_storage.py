"""Tests for keyed tables, model persistence and the shared directory."""

from itertools import combinations
from math import nan
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from nudgeworks.jobs import evaluate, networks
from nudgeworks.models import lstm
from nudgeworks.models.kernels import Kernel
from nudgeworks.models.pairwise import PairwiseClassifier, build_kernel_expansions
from nudgeworks.session import new_scratch_location, get_shared_dir, create_local_df
from nudgeworks.sources import classifier_store
from nudgeworks.sources.classifier_store import (
    ModelError,
    load_classifier,
    save_classifier,
)
from nudgeworks.sources.keyed_table import KeyedTable
from nudgeworks.sources.network_store import (
    load_housing_network,
    load_sequence_classifier,
    save_networks,
)
from tests import brute_force
from tests.support import load_table, write_table

SCHEMA = "key int, value string"


def make_modified_table(data_dir, name, output_dir, filters, **changes):
    """Write a copy of a table with ``changes`` applied to the first row that matches all ``filters``."""
    table = load_table(data_dir, name)
    rows = table.to_pylist()
    next(row for row in rows if filters.items() <= row.items()).update(changes)
    return write_table(
        pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
    )


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    assert not table.exists() and table.read().collect() == []
    for i in range(12):
        updates = {i % 3: f"again {i}", 10 + i: None, None: f"null key {i}"}
        table.upsert(create_local_df(spark, SCHEMA, updates.items()))
        expected |= updates
        if i in (1, 8, 11):
            assert sorted(table.read().collect(), key=repr) == sorted(
                create_local_df(spark, SCHEMA, expected.items()).collect(), key=repr
            )
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_uncommitted_write_is_ignored_and_does_not_block_next_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert_row((1, "kept"))
    write_table(
        pa.table({"key": pa.array([1], pa.int32()), "value": ["torn"]}),
        tmp_path / "000000002-changes/part-0.parquet",
    )
    table.upsert_row((2, "added"))
    assert sorted(table.read().collect()) == [(1, "kept"), (2, "added")]


@pytest.mark.parametrize(
    ("changes", "fault"),
    [
        ({"weights": [1.0] * 13}, "11 weights"),
        ({"weights": None}, "11 weights"),
        ({"weights": [None] * 11}, "not finite"),
        ({"intercept": nan}, "not finite"),
        ({"class_b": 16}, "from 0 to 15"),
        ({"class_a": -1}, "from 0 to 15"),
        ({"weights": [0.0] * 100_000}, "11 weights"),
    ],
)
def test_rejects_invalid_linear_classifier(spark, small_dir, tmp_path, changes, fault):
    with pytest.raises(ModelError, match=fault):
        load_classifier(
            spark,
            make_modified_table(
                small_dir, "svm_pairs", tmp_path, {"model_version": 8}, **changes
            ),
            8,
        )


@pytest.mark.parametrize(
    ("changes", "fault"),
    [
        ({"kernel": "sigmoid"}, "Unknown kernel"),
        ({"coefs": [1.0]}, "one coefficient"),
        ({"vectors": [[1.0] * 10], "coefs": [1.0]}, "11 values"),
        ({"vectors": [[nan] * 11], "coefs": [1.0]}, "not finite"),
    ],
)
def test_rejects_invalid_kernel_classifier(spark, small_dir, tmp_path, changes, fault):
    name = load_table(small_dir, "kernel_pairs")["model_name"][0].as_py()
    with pytest.raises(ModelError, match=fault):
        load_classifier(
            spark,
            make_modified_table(
                small_dir, "kernel_pairs", tmp_path, {"model_name": name}, **changes
            ),
            name,
        )


def test_missing_or_ambiguous_classifier_raises_descriptive_error(
    spark, small_dir, tmp_path
):
    with pytest.raises(ModelError, match=str(tmp_path)):
        load_classifier(spark, str(tmp_path))
    with pytest.raises(ModelError, match="Classifier 99 .* missing"):
        load_classifier(spark, f"{small_dir}/svm_pairs.parquet", 99)
    with pytest.raises(ModelError, match="choose one version"):
        load_classifier(spark, f"{small_dir}/svm_pairs.parquet")


@pytest.mark.parametrize(
    ("name", "load"),
    [("housing", load_housing_network), ("sequence", load_sequence_classifier)],
)
@pytest.mark.parametrize(
    ("changes", "fault"),
    [
        ({"model_name": "other"}, "wrong shape"),
        ({"bias": [0.0]}, "wrong shape"),
        ({"weights": [[1.0]] * 4}, "wrong shape"),
        ({"bias": [nan] * 4}, "not finite"),
    ],
)
def test_rejects_invalid_network(
    spark, small_dir, tmp_path, name, load, changes, fault
):
    with pytest.raises(ModelError, match=fault):
        load(
            spark,
            make_modified_table(
                small_dir,
                "net_layers",
                tmp_path,
                {"model_name": name, "layer_name": "dense2"},
                **changes,
            ),
        )


def test_missing_network_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ModelError, match=f"housing at {tmp_path} is missing"):
        load_housing_network(spark, str(tmp_path))


def test_scratch_locations_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_location(spark, "trial")
    second_path = new_scratch_location(spark, "trial")
    assert first_path != second_path and first_path.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], n_buckets=4)
    single_key_df = create_local_df(spark, SCHEMA, [(7, "any")])
    table.upsert(create_local_df(spark, SCHEMA, [(key, "first") for key in range(40)]))
    for i in range(9):
        table.upsert_row((7, f"turn {i}"))
    first_commit, *later_commits = sorted(tmp_path.iterdir())
    (bucket,) = {
        bucket_dir.name
        for commit in later_commits
        for bucket_dir in commit.glob("bucket=*")
    }
    assert len(list(first_commit.glob("bucket=*"))) == 4 and any(
        commit.name.endswith("snapshot") for commit in later_commits
    )
    assert {
        file.split("/")[-2] for file in table.read_near(single_key_df).inputFiles()
    } == {bucket}
    for reader in (table, KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])):
        assert sorted(reader.read().collect()) == [
            (key, "turn 8" if key == 7 else "first") for key in range(40)
        ]
    with pytest.raises(ValueError, match="not 5 buckets"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], n_buckets=5).upsert(
            single_key_df
        )


def test_size_limit_applies_to_total_model_size_and_loaded_model_stays_compact(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    pairs = np.array(list(combinations(range(16), 2)))
    vector_counts = np.array([7000, *[20] * 119])
    vectors = rng.normal(size=(vector_counts.sum(), 11))
    expansions = build_kernel_expansions(
        [Kernel("rbf", 0.1)] * 120,
        vectors,
        rng.normal(size=len(vectors)),
        vector_counts,
    )
    classifier = PairwiseClassifier(pairs, None, np.zeros(120), expansions)
    save_classifier(spark, classifier, str(tmp_path))
    loaded = load_classifier(spark, str(tmp_path))
    np.testing.assert_allclose(
        loaded.margins(vectors[:9]), classifier.margins(vectors[:9])
    )
    assert sum(
        expansion.vectors.size + expansion.weights.size
        for expansion in loaded.expansions
    ) <= 12 * len(vectors)


def test_class_pairs_can_use_different_kernels(spark, small_dir, tmp_path):
    pair = load_table(small_dir, "kernel_pairs").to_pylist()[0]
    modified_path = make_modified_table(
        small_dir, "kernel_pairs", tmp_path, pair, kernel="rbf", gamma=0.123
    )
    original, modified = (
        load_classifier(spark, path, pair["model_name"])
        for path in (f"{small_dir}/kernel_pairs.parquet", modified_path)
    )
    x = np.random.default_rng(0).normal(size=(5, 11))
    expected = original.margins(x)
    rbf_scores = (
        brute_force.radial_kernel(0.123)(x, np.array(pair["vectors"])) @ pair["coefs"]
    )
    expected[:, original.pairs.tolist().index([pair["class_a"], pair["class_b"]])] = (
        rbf_scores + pair["intercept"]
    )
    np.testing.assert_allclose(modified.margins(x), expected)


def test_oversized_kernel_model_is_evaluated_in_slices_and_oversized_linear_model_is_rejected(
    spark, awkward_dir, tmp_path, monkeypatch
):
    name = load_table(awkward_dir, "kernel_pairs")["model_name"][0].as_py()
    paths = (
        f"{awkward_dir}/kernel_pairs.parquet",
        f"{awkward_dir}/indicator_rows.parquet",
        str(tmp_path),
    )
    expected = evaluate.evaluate_classifier(spark, *paths, name).first()
    monkeypatch.setattr(classifier_store, "MAX_MODEL_VALUES", 15_000)
    assert evaluate.evaluate_classifier(spark, *paths, name).first() == expected
    monkeypatch.setattr(classifier_store, "MAX_MODEL_VALUES", 1_000)
    with pytest.raises(ModelError, match="too large"):
        load_classifier(spark, f"{awkward_dir}/svm_pairs.parquet", 8)


def test_deep_network_loads_and_oversized_network_is_rejected_before_training(
    spark, small_dir, tmp_path
):
    network = lstm.init_network(4, 3, 20, 4, seed=0)
    samples_path = f"{small_dir}/sequence_samples.parquet"
    save_networks(spark, {"sequence": network}, str(tmp_path))
    np.testing.assert_array_equal(
        load_sequence_classifier(spark, str(tmp_path)).network.parameters,
        network.parameters,
    )
    with pytest.raises(ModelError, match="too large"):
        networks.train_lstm(
            spark, samples_path, samples_path, str(tmp_path / "huge"), hidden_size=2_000
        )
