"""Brute-force reference implementations of the models, independent of the library code."""

from itertools import combinations

import numpy as np

from tests.support import load_table


def linear_kernel(x, z):
    return x @ z.T


def cubic_kernel(gamma):
    return lambda x, z: (gamma * x @ z.T) ** 3


def radial_kernel(gamma):
    return lambda x, z: np.exp(
        -gamma * ((x[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    )


def solve_dual(gram, signs, c=1.0, tolerance=1e-4):
    """Solve the soft-margin SVM dual with SMO. Returns the coefficients, intercept and optimal objective."""
    lower = np.minimum(0, c * signs)
    upper = np.maximum(0, c * signs)
    coefs = np.zeros(len(signs))
    gradient = signs.astype(float)
    diagonal = np.diag(gram)
    while True:
        i = np.argmax(np.where(coefs < upper, gradient, -np.inf))
        violation = np.where(coefs > lower, gradient[i] - gradient, -np.inf)
        if violation.max() < tolerance:
            return (
                coefs,
                gradient[i] - violation.max() / 2,
                coefs @ signs - coefs @ gram @ coefs / 2,
            )
        curvature = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
        j = np.argmax(np.maximum(violation, 0) ** 2 / curvature)
        step = min(
            violation[j] / curvature[j], upper[i] - coefs[i], coefs[j] - lower[j]
        )
        coefs[i] += step
        coefs[j] -= step
        gradient -= step * (gram[i] - gram[j])


def predict_by_vote(margins_by_pair: dict):
    votes = np.zeros((len(next(iter(margins_by_pair.values()))), 16))
    for (class_a, class_b), margins in margins_by_pair.items():
        votes[:, class_a] += margins > 0
        votes[:, class_b] += margins <= 0
    return votes.argmax(axis=1)


def predict_exact(kernel, x, labels, x_test, c=1.0):
    """Fit an exact one-vs-one SVM and predict labels for ``x_test``."""
    margins = {}
    for pair in combinations(np.unique(labels), 2):
        mask = np.isin(labels, pair)
        coefs, intercept, _ = solve_dual(
            kernel(x[mask], x[mask]), np.where(labels[mask] == pair[0], 1, -1), c, 1e-3
        )
        margins[pair] = (
            kernel(x_test, x[mask][coefs != 0]) @ coefs[coefs != 0] + intercept
        )
    return predict_by_vote(margins)


def assert_near_optimal(pairs: list[dict], x, labels, c=1.0):
    """Assert that each pair of observed classes has one model, whose reported objective is correct and near optimal."""
    assert sorted((pair["class_a"], pair["class_b"]) for pair in pairs) == list(
        combinations(np.unique(labels), 2)
    )
    for pair in pairs:
        mask = np.isin(labels, [pair["class_a"], pair["class_b"]])
        signs = np.where(labels[mask] == pair["class_a"], 1, -1)
        weights = np.array(pair["weights"])
        objective = (
            weights @ weights / 2
            + c
            * np.maximum(0, 1 - signs * (x[mask] @ weights + pair["intercept"])).sum()
        )
        optimum = solve_dual(linear_kernel(x[mask], x[mask]), signs, c, 1e-3)[2]
        assert pair["n_rows"] == mask.sum()
        assert np.isclose(pair["objective"], objective)
        assert objective <= 1.011 * optimum + 2.1e-4 * mask.sum()


def weighted_f1(actual, predicted):
    def f1(label):
        return (
            2
            * ((actual == label) & (predicted == label)).sum()
            / ((actual == label).sum() + (predicted == label).sum())
        )

    return sum(f1(label) * (actual == label).mean() for label in np.unique(actual))


def load_svm_pairs(data_dir, version=8) -> list[dict]:
    return [
        pair
        for pair in load_table(data_dir, "svm_pairs").to_pylist()
        if pair["model_version"] == version
    ]


def load_layers(data_dir, model_name) -> dict:
    rows = [
        row
        for row in load_table(data_dir, "net_layers").to_pylist()
        if row["model_name"] == model_name
    ]
    return {
        row["layer_name"]: (np.array(row["weights"]), np.array(row["bias"]))
        for row in rows
    }


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def apply_layer(layer, inputs):
    return inputs @ layer[0].T + layer[1]


def predict_house_value(layers, features):
    hidden = sigmoid(
        apply_layer(layers["dense2"], np.tanh(apply_layer(layers["dense1"], features)))
    )
    return apply_layer(layers["dense3"], hidden)[..., 0]


def compute_sequence_logits(layers, steps):
    for name in sorted(name for name in layers if name.startswith("lstm")):
        cell = hidden = np.zeros(len(layers[name][1]) // 4)
        hidden_states = []
        for step in steps:
            i, f, g, o = np.split(
                apply_layer(layers[name], np.concatenate([step, hidden])), 4
            )
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
            hidden_states.append(hidden)
        steps = hidden_states
    return apply_layer(
        layers["dense2"], np.maximum(apply_layer(layers["dense1"], steps[-1]), 0)
    )


def has_valid_steps(x) -> bool:
    return bool(x) and all(
        step and len(step) == 4 and np.isfinite(np.array(step, dtype=float)).all()
        for step in x
    )


def load_valid_samples(data_dir, channel) -> list[dict]:
    samples = load_table(data_dir, "sequence_samples").sort_by("sample_id").to_pylist()
    return [
        s
        for s in samples
        if s["channel"] == channel and s["y"] in range(4) and has_valid_steps(s["x"])
    ]


def evaluate_samples(layers, samples):
    logits = np.array(
        [compute_sequence_logits(layers, sample["x"]) for sample in samples]
    )
    labels = np.array([sample["y"] for sample in samples])
    return (
        np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(labels)), labels],
        logits.argmax(axis=1) == labels,
    )
