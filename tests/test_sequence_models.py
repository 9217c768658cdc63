"""Tests for sequence classifier inference and training."""

import tracemalloc

import numpy as np
import pytest

from nudgeworks.jobs import networks, score
from nudgeworks.models import lstm
from nudgeworks.operators.scoring import with_sequence_classes
from nudgeworks.plans import evaluation, scoring, training
from nudgeworks.sources.network_store import load_sequence_classifier, save_networks
from nudgeworks.training import lstm as lstm_training
from tests import brute_force
from tests.awkward_tables import write_data_dir
from tests.support import assert_same_rows, column_to_numpy, load_table


def get_named_layers(network):
    return dict(zip(network.shapes, network.layers()))


def numeric_gradient(loss_fn, parameters):
    return np.array(
        [
            (loss_fn(parameters + step) - loss_fn(parameters - step)) / 2e-6
            for step in 1e-6 * np.eye(len(parameters))
        ]
    )


def mean_of_batch_means(losses, batch_size=32):
    return np.mean(
        [
            losses[start : start + batch_size].mean()
            for start in range(0, len(losses), batch_size)
        ]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_classify_sequences_matches_per_sequence_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    layers = brute_force.load_layers(data_dir, "sequence")
    samples = load_table(data_dir, "sequence_samples")
    result = scoring.classify_sequences(spark, data_dir).orderBy("sample_id").collect()
    for row, sample in zip(
        result, samples.sort_by("sample_id").to_pylist(), strict=True
    ):
        if brute_force.has_valid_steps(sample["x"]):
            logits = brute_force.compute_sequence_logits(layers, sample["x"])
            assert (
                row.logits == pytest.approx(logits, abs=1e-9)
                and row.predicted == logits.argmax()
            )
        else:
            assert row.logits is None and row.predicted is None


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_batch_loss_is_mean_of_batch_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    layers = brute_force.load_layers(data_dir, "sequence")
    expected = {}
    for channel in set(load_table(data_dir, "sequence_samples")["channel"].to_pylist()):
        if samples := brute_force.load_valid_samples(data_dir, channel):
            losses, correct = brute_force.evaluate_samples(layers, samples)
            metrics = (
                len(losses),
                -(-len(losses) // 32),
                mean_of_batch_means(losses),
                losses.mean(),
                100 * correct.mean(),
            )
            expected[channel] = pytest.approx(metrics)
    assert {
        row.channel: row[1:]
        for row in evaluation.sequence_batch_loss(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize(("n_layers", "dropout"), [(1, 0.0), (3, 0.3)])
def test_gradient_matches_finite_differences(n_layers, dropout):
    network, lengths, targets = (
        lstm.init_network(2, 3, n_layers, 3, seed=0),
        np.array([2, 5, 1, 5]),
        np.array([0, 2, 1, 2]),
    )
    network = network.at(network.parameters + 0.01)
    batch = lstm.PackedBatch(
        np.random.default_rng(0).normal(size=(13, 2)),
        lengths.cumsum() - lengths,
        lengths,
    )

    def forward(parameters):
        return lstm.Run(
            network.at(parameters), batch, dropout, np.random.default_rng(1)
        )

    output = forward(network.parameters)
    expected = numeric_gradient(
        lambda p: lstm.cross_entropy(forward(p).logits, targets)[0].sum(),
        network.parameters,
    )
    np.testing.assert_allclose(
        output.gradient(lstm.cross_entropy(output.logits, targets)[1]),
        expected,
        atol=1e-7,
    )


def test_finetuning_matches_reference_adam_and_resumes(spark, small_dir, tmp_path):
    samples = brute_force.load_valid_samples(small_dir, "train")[:5]
    data_dir = write_data_dir(
        tmp_path / "data",
        small_dir,
        sequence_samples=[tuple(sample.values()) for sample in samples],
    )
    network = lstm.init_network(4, 2, 2, 4, seed=0)
    init_dir = str(tmp_path / "start")
    model_dir = str(tmp_path / "model")
    save_networks(spark, {"sequence": network}, init_dir)
    networks.finetune_lstm(
        spark, f"{data_dir}/sequence_samples.parquet", init_dir, model_dir, epochs=2
    )
    curve = networks.finetune_lstm(
        spark, f"{data_dir}/sequence_samples.parquet", init_dir, model_dir, epochs=3
    ).collect()

    def evaluate(parameters):
        return brute_force.evaluate_samples(
            get_named_layers(network.at(parameters)), samples
        )

    parameters, m, v = network.parameters, 0, 0
    for epoch, epoch_metrics in enumerate(curve):
        if epoch:
            gradient = numeric_gradient(lambda p: evaluate(p)[0].mean(), parameters)
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            parameters = parameters - 0.001 * m / (1 - 0.9**epoch) / (
                np.sqrt(v / (1 - 0.999**epoch)) + 1e-8
            )
        losses, correct = evaluate(parameters)
        assert tuple(epoch_metrics) == pytest.approx(
            (epoch, losses.mean(), 100 * correct.mean(), None, None)
        )
    np.testing.assert_allclose(
        load_sequence_classifier(spark, model_dir).network.parameters,
        parameters,
        atol=1e-6,
    )


def test_finetuning_starts_from_pretrained_weights_and_reduces_loss(spark, small_dir):
    curve = training.finetune_sequence_lstm(spark, small_dir).orderBy("epoch").collect()
    layers = brute_force.load_layers(small_dir, "sequence")
    losses, correct = brute_force.evaluate_samples(
        layers, brute_force.load_valid_samples(small_dir, "test")
    )
    assert (curve[0].test_loss, curve[0].test_accuracy) == pytest.approx(
        (losses.mean(), 100 * correct.mean())
    )
    assert len(curve) == 11 and curve[-1].train_loss < curve[0].train_loss


def test_train_lstm_learns_and_saves_learning_curve_and_weights(
    spark, medium_dir, tmp_path
):
    samples_path = f"{medium_dir}/sequence_samples.parquet"
    result = networks.train_lstm(
        spark, samples_path, samples_path, str(tmp_path)
    ).toArrow()
    saved_layers = get_named_layers(
        load_sequence_classifier(spark, str(tmp_path)).network
    )
    losses, correct = brute_force.evaluate_samples(
        saved_layers, brute_force.load_valid_samples(medium_dir, "test")
    )
    metrics = (
        spark.read.parquet(str(tmp_path / "curve.parquet")).filter("epoch = 10").first()
    )
    assert (
        (
            column_to_numpy(result, "actual") == column_to_numpy(result, "predicted")
        ).mean()
        == correct.mean()
        > 0.85
    )
    assert (metrics.test_loss, metrics.test_accuracy) == pytest.approx(
        (mean_of_batch_means(losses), 100 * correct.mean())
    )


def test_logits_map_to_train_classes_without_test_data_leakage(
    spark, small_dir, tmp_path
):
    rows = [
        (i, "train", [[i % 2 - 0.5] * 3] * (1 + i % 5), 1 + 2 * (i % 2))
        for i in range(200)
    ]
    rows += [(200, "test", [[0.5] * 3], 3), (201, "train", [[1.0] * 4], 0)]
    results = []
    for name, extra in (("one", []), ("other", [(202, "test", [[9.0] * 3], 0)])):
        path = f"{write_data_dir(tmp_path / name, small_dir, sequence_samples=rows + extra)}/sequence_samples.parquet"
        model_dir = str(tmp_path / name / "model")
        result = networks.train_lstm(
            spark,
            path,
            path,
            model_dir,
            3,
            2,
            0.02,
            hidden_size=5,
            n_layers=1,
            step_width=3,
        )
        results.append(result.filter("sample_id = 200").toArrow())
    assert_same_rows(*results)
    scored_df = with_sequence_classes(
        spark.read.parquet(path), load_sequence_classifier(spark, model_dir, width=3)
    )
    assert (
        scored_df.filter(
            "sample_id <= 200 AND predicted = y AND size(logits) = 2"
        ).count()
        == 201
    )
    assert [
        row.problem
        for row in spark.read.parquet(f"{model_dir}/quarantine/train").collect()
    ] == ["bad_step"]


def min_softmax_loss(samples):
    sequences = [np.array(sample["x"]) for sample in samples]
    x = np.array(
        [
            [
                *s[-1],
                *s.mean(axis=0),
                *s.min(axis=0),
                *s.max(axis=0),
                *(s[-1] - s[0]),
                1,
            ]
            for s in sequences
        ]
    )
    one_hot = np.eye(4)[[sample["y"] for sample in samples]]
    weights = np.zeros((4, 21))
    for _ in range(60):
        logits = x @ weights.T
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        jacobians = np.einsum("na,ab->nab", probs, np.eye(4)) - np.einsum(
            "na,nb->nab", probs, probs
        )
        hessian = np.einsum("nab,ni,nj->aibj", jacobians, x, x, optimize=True).reshape(
            84, 84
        ) + 1e-6 * np.eye(84)
        weights -= 0.5 * np.linalg.solve(
            hessian, ((probs - one_hot).T @ x).ravel()
        ).reshape(4, 21)
    return -np.log((probs * one_hot).sum(axis=1)).mean()


@pytest.mark.parametrize("tables", ["medium_dir", "small_dir", "awkward_dir"])
def test_softmax_model_converges_to_min_loss_and_reloads(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    samples_path = f"{data_dir}/sequence_samples.parquet"
    model_dir = str(tmp_path / "model")
    result = (
        networks.train_softmax(spark, samples_path, model_dir)
        .filter("channel = 'train'")
        .toArrow()
    )
    label_probs = column_to_numpy(result, "probabilities")[
        np.arange(result.num_rows), column_to_numpy(result, "actual")
    ]
    assert (
        -np.log(label_probs).mean()
        < min_softmax_loss(brute_force.load_valid_samples(data_dir, "train")) + 0.005
    )

    scores = score.score_summaries(
        spark, samples_path, model_dir, str(tmp_path / "scores")
    ).toArrow()
    train_scores = scores.filter(
        np.isin(
            column_to_numpy(scores, "sample_id"), column_to_numpy(result, "sample_id")
        )
    )
    assert_same_rows(train_scores, result.select(scores.column_names))


@pytest.mark.parametrize("classes", [[2], [1, 3]])
def test_softmax_model_never_predicts_unseen_class(spark, small_dir, tmp_path, classes):
    rows = [(y, "train", [[float(y)] * 4], y) for y in classes] + [
        (9, "test", [[-5.0] * 4], 0)
    ]
    result = training.train_sequence_softmax(
        spark, write_data_dir(tmp_path, small_dir, sequence_samples=rows)
    ).toArrow()
    assert set(column_to_numpy(result, "predicted")) == set(classes)
    np.testing.assert_allclose(
        column_to_numpy(result, "probabilities")[:, classes].sum(axis=1), 1
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_sequence_lstm_job,
        training.finetune_sequence_lstm,
        training.train_sequence_softmax,
    ],
)
def test_training_fails_without_train_samples(spark, empty_dir, query):
    with pytest.raises(ValueError, match=f"no usable train sample in {empty_dir}"):
        query(spark, empty_dir)


def test_unseen_test_classes_count_as_incorrect_and_are_excluded_from_loss(
    spark, small_dir, tmp_path
):
    rows = [(i, "train", [[i % 2 - 0.5] * 4], i % 2) for i in range(8)]
    rows += [
        (10 + i, "test", [[0.1 * i] * 4], y)
        for i, y in enumerate([0, 3, 3, 3, 1, 0, 1])
    ]
    data_dir = write_data_dir(tmp_path / "data", small_dir, sequence_samples=rows)
    model_dir = str(tmp_path / "model")
    networks.train_lstm(
        spark,
        *[f"{data_dir}/sequence_samples.parquet"] * 2,
        model_dir,
        epochs=1,
        batch_size=2,
        hidden_size=3,
    )
    seen_class_samples = [
        sample
        for sample in brute_force.load_valid_samples(data_dir, "test")
        if sample["y"] < 2
    ]
    losses, correct = brute_force.evaluate_samples(
        get_named_layers(load_sequence_classifier(spark, model_dir).network),
        seen_class_samples,
    )
    metrics = networks.read_learning_curve(spark, model_dir).first()
    expected = (
        8,
        7,
        np.mean([losses[0], losses[1:3].mean(), losses[3]]),
        100 * correct.sum() / 7,
    )
    assert (
        metrics.n_train,
        metrics.n_test,
        metrics.test_loss,
        metrics.test_accuracy,
    ) == pytest.approx(expected)


def test_softmax_fit_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr("nudgeworks.training.softmax._MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="unfinished"):
        training.train_sequence_softmax(spark, small_dir)


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_full_batch_gradient_has_bounded_peak_memory():
    samples = np.ones((3600, 4)), np.full(300, 12), np.arange(300) % 4
    assert (
        measure_peak_memory(
            lstm_training._compute_totals,
            (samples,),
            lstm.init_network(4, 64, 2, 4, seed=0),
            True,
        )
        < 12e6
    )


def test_adam_step_allocates_one_temporary_vector():
    state = np.zeros((3, 50_000), np.float32)
    gradient = np.ones(50_000, np.float32)
    assert (
        measure_peak_memory(lstm_training._adam_step, state, gradient, 1, 0.001)
        < 1.5 * gradient.nbytes
    )
    np.testing.assert_allclose(state[:, 0], [-0.001, 0.1, 0.001], rtol=1e-5)


def test_sequence_scoring_keeps_one_minibatch_in_memory():
    classifier = lstm.SequenceClassifier(
        lstm.init_network(4, 64, 2, 4, seed=0), (0, 1, 2, 3)
    )
    assert (
        measure_peak_memory(classifier.logits, np.ones((3600, 4)), np.full(300, 12))
        < 7.5e6
    )


def test_long_sequence_evaluation_does_not_cache_gate_activations():
    network = lstm.init_network(4, 64, 2, 4, seed=0)
    steps = np.ones((2000, 4))
    lengths = np.array([2000])
    assert (
        measure_peak_memory(
            lstm.SequenceClassifier(network, (0, 1, 2, 3)).logits, steps, lengths
        )
        < 2e6
    )
    assert (
        measure_peak_memory(
            lstm_training._compute_weighted_totals,
            (np.ones(1), (steps, lengths, np.array([0]))),
            network,
        )
        < 2e6
    )


@pytest.mark.parametrize(("n_layers", "n_sequences"), [(1, 1), (2, 0), (3, 200)])
def test_variable_length_batch_scoring_matches_per_sequence_reference(
    n_layers, n_sequences
):
    rng = np.random.default_rng(0)
    network = lstm.init_network(3, 5, n_layers, 4, seed=0)
    lengths = rng.integers(1, 20, n_sequences)
    steps = rng.normal(size=(lengths.sum(), 3))
    logits = lstm.SequenceClassifier(network, (0, 1, 2, 3)).logits(steps, lengths)
    assert logits.shape == (n_sequences, 4)
    for row, sequence in zip(logits, np.split(steps, lengths.cumsum())):
        assert row == pytest.approx(
            brute_force.compute_sequence_logits(get_named_layers(network), sequence),
            abs=1e-12,
        )
