"""Housing regression network: eight features, eight tanh units, four sigmoid units and one linear output."""

from dataclasses import dataclass

import numpy as np

from nudgeworks.domain import HOUSING_FEATURES
from nudgeworks.models.network import Network, flatten, sigmoid

LAYER_SHAPES = {
    "dense1": (8, len(HOUSING_FEATURES)),
    "dense2": (4, 8),
    "dense3": (1, 4),
}


def init_network(seed: int) -> Network:
    """Initialise the network with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    return Network.of(
        {
            name: (
                rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)),
                np.zeros(shape[0]),
            )
            for name, shape in LAYER_SHAPES.items()
        }
    )


def _forward(
    network: Network, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (w1, b1), (w2, b2), (w3, b3) = network.layers()
    hidden1 = np.tanh(rows[:, :-1] @ w1.T + b1)
    hidden2 = sigmoid(hidden1 @ w2.T + b2)
    return hidden1, hidden2, hidden2 @ w3.T + b3 - rows[:, -1:]


def squared_error(network: Network, rows: np.ndarray) -> float:
    """Return the sum of squared errors. Each row holds the features followed by the target."""
    return float(np.square(_forward(network, rows)[-1]).sum())


def loss_and_gradient(network: Network, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the sum of squared errors and its gradient."""
    _, (w2, _), (w3, _) = network.layers()
    hidden1, hidden2, error = _forward(network, rows)
    delta3 = 2 * error
    delta2 = delta3 @ w3 * hidden2 * (1 - hidden2)
    delta1 = delta2 @ w2 * (1 - np.square(hidden1))
    layer_terms = ((delta1, rows[:, :-1]), (delta2, hidden1), (delta3, hidden2))
    return float(np.square(error).sum()), flatten(
        (delta.T @ inputs, delta.sum(axis=0)) for delta, inputs in layer_terms
    )


@dataclass(frozen=True, eq=False)
class ScalingStats:
    """Per-column means and standard deviations, for the features followed by the target."""

    means: np.ndarray
    deviations: np.ndarray

    def standardise(self, rows: np.ndarray) -> np.ndarray:
        """Convert raw values to z-scores."""
        return (rows - self.means) / self.deviations

    def in_raw_units(self, network: Network) -> Network:
        """Fold the scaling into a network trained on standardised data so it accepts and returns raw values."""
        (w1, b1), middle_layer, (w3, b3) = network.layers()
        w1 = w1 / self.deviations[:-1]
        first_layer = (w1, b1 - w1 @ self.means[:-1])
        output_layer = (
            w3 * self.deviations[-1],
            b3 * self.deviations[-1] + self.means[-1],
        )
        return Network.of(
            dict(zip(network.shapes, (first_layer, middle_layer, output_layer)))
        )
