"""Sequence classifier: stacked LSTM layers, then a ReLU layer and a logit layer on the final hidden state.

An LSTM layer takes the current input concatenated with its previous hidden state. Its outputs form four
equal-sized blocks: input gate, forget gate, candidate and output gate.
"""

import ctypes
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import iadd

import numpy as np

from nudgeworks.models.network import Layer, Network, flatten

HEAD_UNITS = 16
_MAX_BATCH_STEPS = 576
_MAX_BATCH_SEQUENCES = 96
# The three sigmoid gates come first, and the three blocks that update the cell state come last.
_GATE_ORDER = [3, 0, 1, 2]
_CACHE_LINE_BYTES = 64
# BLAS multiplies matrices this small without copying them first.
_STEPS_PER_MATMUL = 112


def layer_shapes(
    width: int, hidden_size: int, n_layers: int, n_classes: int
) -> dict[str, tuple[int, int]]:
    """Return each layer's weight shape as (outputs, inputs), keyed by layer name."""
    input_sizes = [width] + [hidden_size] * (n_layers - 1)
    lstm_shapes = {
        f"lstm{i}": (4 * hidden_size, size + hidden_size)
        for i, size in enumerate(input_sizes, start=1)
    }
    return {
        **lstm_shapes,
        "dense1": (HEAD_UNITS, hidden_size),
        "dense2": (n_classes, HEAD_UNITS),
    }


def init_network(
    width: int, hidden_size: int, n_layers: int, n_classes: int, seed: int
) -> Network:
    """Initialize a network with variance-preserving (LeCun) uniform weights and a forget gate bias of 1."""
    rng = np.random.default_rng(seed)

    def init_weights(outputs: int, inputs: int) -> np.ndarray:
        return rng.uniform(-1, 1, (outputs, inputs)) * np.sqrt(3 / inputs)

    layers = {}
    for name, (outputs, inputs) in layer_shapes(
        width, hidden_size, n_layers, n_classes
    ).items():
        if name.startswith("lstm"):
            weights = np.hstack(
                [
                    init_weights(outputs, inputs - hidden_size),
                    init_weights(outputs, hidden_size),
                ]
            )
            layers[name] = (weights, np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size))
        else:
            layers[name] = (init_weights(outputs, inputs), np.zeros(outputs))
    return Network.of(layers)


class PackedBatch:
    """Variable-length sequences packed in time-major order without padding.

    Sequences are sorted longest first, so those active at a time step are a prefix of those active at the previous
    one. Each time step has a pair of slices: its own rows and that prefix of the previous step's rows (None for the
    first step). ``stretches`` groups these pairs by the number of active sequences.
    """

    def __init__(self, steps: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        offsets = batch_sizes.cumsum() - batch_sizes
        time = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        rank = np.arange(len(time)) - offsets[time]
        self.values = steps[starts[order][rank] + time]
        self.last = offsets[lengths - 1] + np.argsort(order)
        row_starts = offsets.tolist()
        step_slices = [
            (
                slice(row_starts[t], row_starts[t] + n),
                slice(row_starts[t - 1], row_starts[t - 1] + n) if t else None,
            )
            for t, n in enumerate(batch_sizes.tolist())
        ]
        self.stretches = [
            (n, list(group))
            for n, group in groupby(
                step_slices, lambda pair: pair[0].stop - pair[0].start
            )
        ]


def batches_by_length(
    steps: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, PackedBatch]]:
    """Bucket sequences by length into batches that fit in the CPU cache, yielding (sequence indices, batch)."""
    starts = lengths.cumsum() - lengths
    order = np.argsort(lengths, kind="stable")
    split_points = (
        np.flatnonzero(np.diff(lengths[order].cumsum() // _MAX_BATCH_STEPS)) + 1
    )
    for indices in np.split(order, split_points) if len(order) else ():
        yield indices, PackedBatch(steps, starts[indices], lengths[indices])


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses do not cross cache lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape,
        dtype,
        buffer,
        -ctypes.addressof(ctypes.c_char.from_buffer(buffer)) % _CACHE_LINE_BYTES,
    )


def _split_gate_weights(layer: Layer) -> np.ndarray:
    """Split an LSTM layer into one matrix per block, each applied to [input, previous hidden state, 1]."""
    hidden_size = len(layer[1]) // 4
    weights = layer[0].reshape(4, hidden_size, -1)
    bias = layer[1].reshape(4, hidden_size)
    gate_weights = _empty_aligned((4, weights.shape[2] + 1, hidden_size), weights.dtype)
    for matrix, block in zip(gate_weights, _GATE_ORDER):
        matrix[:-1], matrix[-1] = weights[block].T, bias[block]
    # sigmoid(v) = tanh(v / 2) / 2 + 1 / 2, so a single tanh call covers all four blocks.
    gate_weights[:3] *= 0.5
    return gate_weights


class _LstmLayerPass:
    """The forward pass of one LSTM layer over a batch, saving the values needed for backpropagation.

    Saved arrays hold one value per step and unit. Each gate has its own array, so all arithmetic uses contiguous
    memory. Local derivatives are computed while a step is still in the CPU cache, and the backward pass overwrites
    them in place with gradients.
    """

    def __init__(self, layer: Layer, inputs: np.ndarray, batch: PackedBatch):
        (n_steps, width), hidden_size, dtype = (
            inputs.shape,
            len(layer[1]) // 4,
            inputs.dtype,
        )
        weights = layer[0].reshape(4, hidden_size, -1)
        gate_weights = _split_gate_weights(layer)
        half = np.array(0.5, dtype)
        concat_inputs = np.empty((n_steps, width + hidden_size + 1), dtype)
        saved = _empty_aligned((7, n_steps, hidden_size), dtype)
        (
            concat_inputs[:, :width],
            concat_inputs[: len(batch.last), width:],
            concat_inputs[:, -1],
        ) = (inputs, 0, 1)
        (
            gate_derivs,
            prev_states,
            (candidate_derivs, cell_derivs, forget_gates, states),
        ) = (saved[:3], concat_inputs[:, width:-1], saved[3:])
        scratch = _empty_aligned((9, len(batch.last), hidden_size), dtype)
        cells = scratch[0]
        scratch = scratch[1:].reshape(-1, hidden_size)
        cells[:] = 0
        for n_active, step_slices in batch.stretches:
            cell = cells[:n_active]
            workspace = scratch[: 8 * n_active].reshape(8, n_active, hidden_size)
            (
                output_gate,
                input_gate,
                forget_gate,
                candidate,
                state,
                gated_candidate,
                gated_cell,
                tanh_cell,
            ) = workspace
            gates = workspace[:4]
            sigmoids = workspace[:3]
            products = workspace[4:7]
            for rows, prev_rows in step_slices:
                if prev_rows:
                    prev_states[rows] = states[prev_rows]
                np.tanh(np.matmul(concat_inputs[rows], gate_weights, gates), gates)
                np.add(np.multiply(sigmoids, half, sigmoids), half, sigmoids)
                np.add(
                    np.multiply(input_gate, candidate, gated_candidate),
                    np.multiply(forget_gate, cell, gated_cell),
                    cell,
                )
                np.subtract(
                    input_gate,
                    np.multiply(gated_candidate, candidate, candidate),
                    candidate_derivs[rows],
                )
                forget_gates[rows], states[rows] = forget_gate, np.multiply(
                    output_gate, np.tanh(cell, tanh_cell), state
                )
                np.subtract(
                    output_gate,
                    np.multiply(state, tanh_cell, tanh_cell),
                    cell_derivs[rows],
                )
                gate_derivs[:, rows] = np.subtract(
                    products, np.multiply(products, sigmoids, sigmoids), sigmoids
                )
        self.states = states
        self._kept = (weights, concat_inputs, batch, saved)

    def backward(
        self, grad_states: np.ndarray, to_inputs: bool
    ) -> tuple[Layer, np.ndarray | None]:
        """Backpropagate the hidden state gradients to the layer's parameters and, if ``to_inputs``, its inputs.

        Overwrites ``grad_states`` and the arrays saved by the forward pass.
        """
        weights, concat_inputs, batch, saved = self._kept
        (
            grad_output_gate,
            grad_input_gate,
            grad_forget_gate,
            grad_candidate,
            cell_derivs,
            forget_gates,
            _,
        ) = saved
        hidden_size = forget_gates.shape[1]
        dtype = forget_gates.dtype
        grad_gates = saved[:4]
        grad_width = weights.shape[2] if to_inputs else hidden_size
        backward_weights = _empty_aligned((4, hidden_size, grad_width), dtype)
        grad_cells = _empty_aligned((len(batch.last), hidden_size), dtype)
        for matrix, block in zip(backward_weights, _GATE_ORDER):
            matrix[:] = weights[block, :, -grad_width:]
        grad_cells[:] = 0
        # Reuse ``grad_states`` if possible: a step's rows are free, and still cached, once its input gradient is known.
        grad_inputs = (
            grad_states
            if grad_width == 2 * hidden_size
            else np.empty((len(concat_inputs), grad_width - hidden_size), dtype)
        )
        scratch = _empty_aligned((4 * len(batch.last), grad_width), dtype)
        for n_active, step_slices in reversed(batch.stretches):
            grad_cell = grad_cells[:n_active]
            block_grads = scratch[: 4 * n_active].reshape(4, n_active, grad_width)
            first_pair = block_grads[:2]
            second_pair = block_grads[2:]
            grad_concat = block_grads[0]
            partial_sum = block_grads[1]
            grad_input = grad_concat[:, :-hidden_size]
            grad_prev_state = grad_concat[:, -hidden_size:]
            for rows, prev_rows in reversed(step_slices):
                grad_state = grad_states[rows]
                cell_deriv = cell_derivs[rows]
                grad_gate = grad_output_gate[rows]
                grad_cell += np.multiply(grad_state, cell_deriv, cell_deriv)
                grad_gate *= grad_state
                for grad_gate in (
                    grad_input_gate[rows],
                    grad_forget_gate[rows],
                    grad_candidate[rows],
                ):
                    grad_gate *= grad_cell
                if prev_rows or to_inputs:
                    np.matmul(grad_gates[:, rows], backward_weights, block_grads)
                    first_pair += second_pair
                    grad_concat += partial_sum
                if to_inputs:
                    grad_inputs[rows] = grad_input
                if prev_rows:
                    grad_state = grad_states[prev_rows]
                    grad_state += grad_prev_state
                    grad_cell *= forget_gates[rows]
        grad_layer = np.empty((4, hidden_size, concat_inputs.shape[1]), dtype)
        starts = range(0, len(concat_inputs), _STEPS_PER_MATMUL)
        partial_grads = (
            concat_inputs[i : i + _STEPS_PER_MATMUL].T
            @ grad_gates[:, i : i + _STEPS_PER_MATMUL]
            for i in starts
        )
        grad_layer[_GATE_ORDER] = reduce(iadd, partial_grads).mT
        grad_layer = grad_layer.reshape(4 * hidden_size, -1)
        return (grad_layer[:, :-1], grad_layer[:, -1]), (
            grad_inputs if to_inputs else None
        )


class Run:
    """A forward pass of the full network over a batch, computed in the dtype of its parameters.

    ``dropout`` is applied between the LSTM layers and after the ReLU layer.
    """

    def __init__(
        self,
        network: Network,
        batch: PackedBatch,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ):
        def sample_dropout_mask(x: np.ndarray) -> np.ndarray | int:
            return (
                (rng.random(x.shape) >= dropout) * (1 / x.dtype.type(1 - dropout))
                if dropout
                else 1
            )

        *lstm_layers, (self._w1, b1), (self._w2, b2) = network.layers()
        self._batch, self._layers = batch, []
        values = batch.values.astype(network.parameters.dtype)
        for layer in lstm_layers:
            dropout_mask = sample_dropout_mask(values) if self._layers else 1
            layer_pass = _LstmLayerPass(
                layer, values * dropout_mask if dropout else values, batch
            )
            self._layers.append((layer_pass, dropout_mask))
            values = layer_pass.states
        self._states = values
        self._last = values[batch.last]
        head = self._last @ self._w1.T + b1
        self._passed = (head > 0).astype(head.dtype) * sample_dropout_mask(head)
        self._head = head * self._passed
        self.logits = self._head @ self._w2.T + b2

    def gradient(self, grad_logits: np.ndarray) -> np.ndarray:
        """Backpropagate ``grad_logits`` and return the flat parameter gradient. Call at most once per forward pass."""
        grad_head = grad_logits @ self._w2 * self._passed
        grad_layers = [
            (grad_logits.T @ self._head, grad_logits.sum(axis=0)),
            (grad_head.T @ self._last, grad_head.sum(axis=0)),
        ]
        grad_states = np.zeros_like(self._states)
        grad_states[self._batch.last] = grad_head @ self._w1
        for layer_pass, dropout_mask in reversed(self._layers):
            grad_layer, grad_states = layer_pass.backward(
                grad_states, to_inputs=layer_pass is not self._layers[0][0]
            )
            grad_layers.append(grad_layer)
            if np.ndim(dropout_mask):
                grad_states *= dropout_mask
        return flatten(reversed(grad_layers))


def _final_hidden_states(
    layer_weights: list[np.ndarray], batch: PackedBatch
) -> np.ndarray:
    """Return the top layer's final hidden state for each sequence, longest first. States are updated in place."""
    n_sequences = len(batch.last)
    dtype = layer_weights[0].dtype
    half, layers = np.array(0.5, dtype), []
    for gate_weights in layer_weights:
        concat_inputs, cells = (
            _empty_aligned((n_sequences, size), dtype)
            for size in gate_weights.shape[1:]
        )
        concat_inputs[:, -1], cells[:] = 1, 0
        layers.append(
            (
                gate_weights,
                concat_inputs,
                concat_inputs[:, -1 - cells.shape[1] : -1],
                cells,
            )
        )
    for n, step_slices in batch.stretches:
        active_views = [
            (
                gate_weights,
                concat_inputs[:n],
                states[:n],
                cells[:n],
                _empty_aligned((4, n, cells.shape[1]), dtype),
            )
            for gate_weights, concat_inputs, states, cells in layers
        ]
        for rows, prev_rows in step_slices:
            values = batch.values[rows].astype(dtype)
            for gate_weights, concat_inputs, state, cell, gates in active_views:
                (output_gate, input_gate, forget_gate, candidate), sigmoids, width = (
                    gates,
                    gates[:3],
                    values.shape[1],
                )
                if prev_rows:
                    concat_inputs[:, :width] = values
                    np.matmul(concat_inputs, gate_weights, gates)
                else:
                    np.add(
                        np.matmul(values, gate_weights[:, :width], gates),
                        gate_weights[:, -1:],
                        gates,
                    )
                np.tanh(gates, gates)
                np.add(np.multiply(sigmoids, half, sigmoids), half, sigmoids)
                cell *= forget_gate
                cell += np.multiply(input_gate, candidate, candidate)
                values = np.multiply(output_gate, np.tanh(cell, candidate), output_gate)
                state[:] = values
    return layers[-1][2]


def final_logits(
    network: Network, steps: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the logits at each sequence's last step, without dropout or saving values for backpropagation."""
    *lstm_layers, (w1, b1), (w2, b2) = network.layers()
    layer_weights = [_split_gate_weights(layer) for layer in lstm_layers]
    logits = np.empty((len(lengths), len(b2)))
    starts = lengths.cumsum() - lengths
    order = np.argsort(-lengths, kind="stable")
    for offset in range(0, len(order), _MAX_BATCH_SEQUENCES):
        indices = order[offset : offset + _MAX_BATCH_SEQUENCES]
        states = _final_hidden_states(
            layer_weights, PackedBatch(steps, starts[indices], lengths[indices])
        )
        logits[indices] = np.maximum(states @ w1.T + b1, 0) @ w2.T + b2
    return logits


def cross_entropy(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-sample loss (0 for a target of -1) and its gradient with respect to the logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    one_hot = np.arange(logits.shape[1]) == targets[:, None]
    return -np.where(one_hot, log_probs, 0).sum(axis=1), np.exp(log_probs) - one_hot


@dataclass(frozen=True, eq=False)
class SequenceClassifier:
    """An LSTM network and the class label for each of its logits."""

    network: Network
    classes: tuple[int, ...]

    @property
    def width(self) -> int:
        """The number of input features per time step."""
        outputs, inputs = self.network.shapes["lstm1"]
        return inputs - outputs // 4

    def logits(self, steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logits at each sequence's last step. ``steps`` holds the concatenated sequences."""
        return final_logits(self.network, steps, lengths)
