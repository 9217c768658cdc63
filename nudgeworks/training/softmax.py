"""Multinomial logistic regression, a lightweight alternative to the LSTM.

Sequence summaries are strongly correlated, so first-order solvers such as MLlib's need well over a hundred
passes. With so few parameters the full Hessian is small, and Newton's method needs about ten.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nudgeworks.functions.arrow import to_matrix, to_vector
from nudgeworks.models.lstm import cross_entropy
from nudgeworks.models.network import Network
from nudgeworks.training.blocks import CachedBlocks
from nudgeworks.training.newton import NewtonSearch, NotConverged

_MASKED_LOGIT = -1e300
_TOLERANCE_PER_ROW = 1e-4
_MAX_PASSES = 200


def fit_softmax(
    train_df: DataFrame, width: int, n_classes: int, source: str
) -> Network:
    """Fit an unregularised dense layer that maps ``features`` to class logits for the label ``y``.

    Classes absent from the training set are masked with a very low logit so they are never predicted.
    """
    n_rows, classes = train_df.selectExpr(
        "count(*)", "sort_array(collect_set(y))"
    ).first()
    if not n_rows:
        raise ValueError(f"There is no usable train sample in {source}")
    # Softmax is shift-invariant, so the first class is the reference and its logit is fixed at zero.
    layer = np.zeros((n_classes, width + 1))
    layer[np.setdiff1d(range(n_classes), classes), -1] = _MASKED_LOGIT
    if len(classes) > 1:
        with CachedBlocks(
            train_df.select("features", "y"),
            partial(_to_training_arrays, width=width, classes=classes),
        ) as blocks:
            layer[classes[1:]] = _minimise_loss(
                blocks, layer[classes[1:]], _TOLERANCE_PER_ROW * n_rows, source
            )
    return Network.of({"dense1": (layer[:, :-1], layer[:, -1])})


def _minimise_loss(
    blocks: CachedBlocks, initial_weights: np.ndarray, tolerance: float, source: str
) -> np.ndarray:
    solver = NewtonSearch(initial_weights.reshape(1, -1))
    for _ in range(_MAX_PASSES):
        totals = blocks.total(
            _compute_loss_and_derivatives, solver.trials.reshape(initial_weights.shape)
        )
        if (
            solver.advance(np.array([0]), *(np.array([total]) for total in totals))[0]
            < tolerance
        ):
            return solver.trials.reshape(initial_weights.shape)
    raise NotConverged(
        f"The softmax model of {source} is unfinished after {_MAX_PASSES} passes"
    )


def _to_training_arrays(
    table: pa.Table, width: int, classes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.column_stack(
        [to_matrix(table["features"], width), np.ones(table.num_rows)]
    )
    return inputs, np.searchsorted(classes, to_vector(table["y"]))


def _compute_loss_and_derivatives(
    block: tuple[np.ndarray, np.ndarray], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    inputs, targets = block
    losses, logit_gradients = cross_entropy(
        np.column_stack([np.zeros(len(inputs)), inputs @ weights.T]), targets
    )
    free_classes = range(1, len(weights) + 1)
    probs = {a: logit_gradients[:, a] + (targets == a) for a in free_classes}
    hessian = np.block(
        [
            [
                inputs.T * (probs[a] * ((a == b) - probs[b])) @ inputs
                for b in free_classes
            ]
            for a in free_classes
        ]
    )
    return losses.sum(), (logit_gradients[:, 1:].T @ inputs).ravel(), hessian
