"""A pairwise conditional random field (CRF) with loopy belief propagation (Sutton and McCallum, 2004).

The score of a labelling is the sum of each node's feature weights for its label and each edge's pairwise potential
for its two labels. Edges in the same family share potentials. Within a family, a node has at most one forward edge
and one backward edge.
"""

from dataclasses import dataclass

import numpy as np

from nudgeworks.llm.components import local_component_roots

# Per-document convergence tolerance for messages. Loopy graphs may not converge; the last messages are then used.
_TOLERANCE = 1e-2
_MAX_SWEEPS = 30
_SOURCE_UNCERTAINTY_THRESHOLD = 0.25
_TRAINING_SWEEPS = 4
_FIRST_RATE, _DECAY = 0.8, 0.8


@dataclass(frozen=True)
class Graph:
    """The feature IDs and document index of each node, and the edge endpoints of each edge family."""

    features: np.ndarray
    documents: np.ndarray
    families: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Potentials:
    """CRF weights: ``unary`` by (feature, label) and ``pairwise`` by (edge family, earlier label, later label)."""

    unary: np.ndarray
    pairwise: np.ndarray


def marginals(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Return each node's approximate marginal label probabilities. They are exact for documents without cycles."""
    return _normalise_rows(_propagate_beliefs(graph, potentials, _MAX_SWEEPS)[0])


def predict_supported_labels(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Return each node's most likely nonzero label if P(label 0) < 0.5 and a source node supports it, otherwise 0.

    A source is a node whose own features are strong evidence against label 0. Requiring a path of labelled nodes to
    a source prevents a long run of repeated tokens from reinforcing a label without any evidence.
    """
    beliefs = marginals(graph, potentials)
    labels = np.where(beliefs[:, 0] < 0.5, 1 + beliefs[:, 1:].argmax(axis=1), 0)
    endpoints = np.hstack(graph.families)
    components = local_component_roots(
        len(labels), *endpoints[:, labels[endpoints].all(axis=0)]
    )
    labelled = np.flatnonzero(labels)
    sources = labelled[
        _normalise_rows(_unary_beliefs(graph.features[labelled], potentials))[:, 0]
        < _SOURCE_UNCERTAINTY_THRESHOLD
    ]
    return labels * np.isin(components, components[sources])


def fit_potentials(
    graph: Graph,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    steps: int = 50,
    penalty: float = 0.1,
) -> Potentials:
    """Maximise the conditional log-likelihood minus an L2 term, ``penalty`` times half the sum of squared weights.

    Runs ``steps`` Adam updates, using expected counts from belief propagation. Feature 0's weights stay fixed at 0.
    """
    weights = Potentials(
        np.zeros((n_features, n_labels)),
        np.zeros((len(graph.families), n_labels, n_labels)),
    )
    moments = [
        np.zeros((2, *params.shape)) for params in (weights.unary, weights.pairwise)
    ]
    one_hot = np.eye(n_labels)[labels]
    for learning_rate in np.linspace(_FIRST_RATE, 0, steps, endpoint=False):
        gradients = _gradients(graph, weights, one_hot)
        for params, gradient, (mean, mean_sq) in zip(
            (weights.unary, weights.pairwise), gradients, moments, strict=True
        ):
            gradient -= penalty * params
            mean += (1 - _DECAY) * (gradient - mean)
            mean_sq += (1 - _DECAY) * (gradient**2 - mean_sq)
            params += learning_rate * mean / np.sqrt(mean_sq + 1)
    return weights


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(rows.shape[1]))[:, None]


def _unary_beliefs(features: np.ndarray, potentials: Potentials) -> np.ndarray:
    scores = sum(potentials.unary.take(column, axis=0) for column in features.T)
    return np.exp(scores - scores[:, :1])


def _propagate_beliefs(
    graph: Graph, potentials: Potentials, max_sweeps: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the unnormalised node beliefs and, per edge family, the incoming messages at both endpoints."""
    beliefs = _unary_beliefs(graph.features, potentials)
    messages = [
        np.ones((*endpoints.shape, beliefs.shape[1])) for endpoints in graph.families
    ]
    unconverged = np.ones(int(graph.documents.max(initial=-1)) + 1, bool)
    for _ in range(max_sweeps):
        active = unconverged
        unconverged = np.zeros_like(unconverged)
        for endpoints, incoming, factor in zip(
            graph.families, messages, np.exp(potentials.pairwise), strict=True
        ):
            edges = np.flatnonzero(active[graph.documents[endpoints[0]]])
            for side, transition in enumerate((factor, factor.T)):
                senders = endpoints[side, edges]
                receivers = endpoints[1 - side, edges]
                outgoing = _normalise_rows(
                    (beliefs.take(senders, axis=0) / incoming[side].take(edges, axis=0))
                    @ transition
                )
                update_ratio = outgoing / incoming[1 - side].take(edges, axis=0)
                beliefs[receivers] = beliefs.take(receivers, axis=0) * update_ratio
                incoming[1 - side, edges] = outgoing
                changed = (
                    np.flatnonzero(np.abs(update_ratio - 1) > _TOLERANCE)
                    // beliefs.shape[1]
                )
                unconverged[graph.documents[receivers[changed]]] = True
        if not unconverged.any():
            break
    return beliefs, messages


def _gradients(
    graph: Graph, potentials: Potentials, one_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary and pairwise gradients: observed minus expected counts of features and of label pairs."""
    beliefs, messages = _propagate_beliefs(graph, potentials, _TRAINING_SWEEPS)
    errors = one_hot - _normalise_rows(beliefs)
    features = graph.features.ravel()
    per_label = [
        np.bincount(
            features, np.repeat(error, graph.features.shape[1]), len(potentials.unary)
        )
        for error in errors.T
    ]
    unary = np.stack(per_label, axis=1).astype(float)
    unary[0] = 0

    pairwise = []
    for endpoints, incoming, factor in zip(
        graph.families, messages, np.exp(potentials.pairwise), strict=True
    ):
        left_beliefs, right_beliefs = beliefs[endpoints] / incoming
        left_beliefs /= ((left_beliefs @ factor) * right_beliefs).sum(
            axis=1, keepdims=True
        )
        pairwise.append(
            one_hot[endpoints[0]].T @ one_hot[endpoints[1]]
            - factor * (left_beliefs.T @ right_beliefs)
        )
    return unary, np.array(pairwise)
