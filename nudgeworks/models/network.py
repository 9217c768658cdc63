"""Neural network parameters, stored in one flat vector so that updates can be summed and averaged."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

Layer = tuple[np.ndarray, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def flatten(layers: Iterable[Layer]) -> np.ndarray:
    """Concatenate the weights and biases of all layers, or their gradients, into one vector."""
    return np.concatenate([param.ravel() for layer in layers for param in layer])


@dataclass(frozen=True, eq=False)
class Network:
    """A network with flat parameters. ``shapes`` maps layer names to (outputs, inputs), in forward-pass order."""

    shapes: Mapping[str, tuple[int, int]]
    parameters: np.ndarray

    @classmethod
    def of(cls, layers: Mapping[str, Layer]) -> "Network":
        """Build a network from each layer's weights (one row per output) and bias."""
        return cls(
            {name: weights.shape for name, (weights, _) in layers.items()},
            flatten(layers.values()),
        )

    def layers(self) -> list[Layer]:
        """Return each layer's weights and bias as views of ``parameters``."""
        layers, start = [], 0
        for outputs, inputs in self.shapes.values():
            bias_start = start + outputs * inputs
            weights = self.parameters[start:bias_start].reshape(outputs, inputs)
            start = bias_start + outputs
            layers.append((weights, self.parameters[bias_start:start]))
        return layers

    def at(self, parameters: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given parameters."""
        return Network(self.shapes, parameters)
