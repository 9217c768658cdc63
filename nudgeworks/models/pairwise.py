"""Recommendation model: a one-vs-one classifier over class codes, combined by voting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nudgeworks.domain import N_CODES
from nudgeworks.models.kernels import Kernel
from nudgeworks.models.network import sigmoid

_MAX_KERNEL_BLOCK_VALUES = 1 << 19
_ROWS_PER_CHUNK = 1_024
_MIN_BLOCK_VECTORS = 64
_MIN_PAIR_PROBABILITY = 1e-7


def count_votes(margins: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Count votes per class code. A pair votes for its first code if its margin is positive, else its second."""
    one_hot = np.eye(N_CODES, dtype=np.float32)[pairs]
    return (margins > 0).astype(np.float32) @ (one_hot[:, 0] - one_hot[:, 1]) + one_hot[
        :, 1
    ].sum(axis=0)


def most_voted_code(votes: np.ndarray) -> np.ndarray:
    """Return the class code with the most votes, breaking ties by lowest code."""
    return votes.argmax(axis=-1).astype(np.int32)


@dataclass(frozen=True, eq=False)
class KernelExpansion:
    """Weights for the class pairs, indexed by ``places``, that share a kernel and support ``vectors``."""

    kernel: Kernel
    places: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray

    def sums(self, x: np.ndarray) -> np.ndarray:
        """Return the weighted sum of kernel values for each row of ``x`` and each class pair."""
        sums = np.zeros((len(self.weights), len(x)))
        for pair_indices, vectors, weights in self._blocks:
            n_splits = max(
                len(x) // _ROWS_PER_CHUNK,
                len(x) * len(vectors) // _MAX_KERNEL_BLOCK_VALUES,
            )
            chunks = np.array_split(x, 1 + n_splits)
            sums[pair_indices] += np.concatenate(
                [self.kernel.between(chunk, vectors) @ weights.T for chunk in chunks]
            ).T
        return sums.T

    @cached_property
    def _blocks(self) -> list[tuple]:
        """``(pairs, vectors, weights)`` blocks, grouping vectors used by the same pairs to skip zero weights."""
        _, groups = np.unique(
            np.packbits(self.weights.T != 0, axis=1), axis=0, return_inverse=True
        )
        n_groups = groups.max(initial=0) + 1
        if n_groups * _MIN_BLOCK_VECTORS > len(self.vectors):
            return [(slice(None), self.vectors, self.weights)]
        vector_indices = [np.flatnonzero(groups == group) for group in range(n_groups)]
        pair_indices = [
            np.flatnonzero(self.weights[:, idx[0]]) for idx in vector_indices
        ]
        return [
            (pairs, self.vectors[idx], self.weights[np.ix_(pairs, idx)])
            for pairs, idx in zip(pair_indices, vector_indices)
        ]


def build_kernel_expansions(
    kernels: Sequence[Kernel],
    support_vectors: np.ndarray,
    coefs: np.ndarray,
    vectors_per_pair: np.ndarray,
) -> tuple[KernelExpansion, ...]:
    """Build kernel expansions from per-pair kernels and concatenated support vectors.

    Pairs with the same kernel share one expansion over their deduplicated vectors, unless they overlap so little
    that it would be larger than storing each pair separately. The result never holds more values than the inputs.
    """
    pair_ids = np.repeat(np.arange(len(kernels)), vectors_per_pair)
    expansions = []
    for kernel in dict.fromkeys(kernels):
        kernel_pairs = np.flatnonzero([other == kernel for other in kernels])
        mask = np.isin(pair_ids, kernel_pairs)
        vectors, columns = np.unique(support_vectors[mask], axis=0, return_inverse=True)
        if vectors.size + len(kernel_pairs) * len(vectors) <= mask.sum() * (
            support_vectors.shape[1] + 1
        ):
            weights = np.zeros((len(kernel_pairs), len(vectors)))
            np.add.at(
                weights,
                (np.searchsorted(kernel_pairs, pair_ids[mask]), columns.ravel()),
                coefs[mask],
            )
            expansions.append(KernelExpansion(kernel, kernel_pairs, vectors, weights))
        else:
            expansions += [
                KernelExpansion(
                    kernel,
                    i[None],
                    support_vectors[pair_ids == i],
                    coefs[None, pair_ids == i],
                )
                for i in kernel_pairs
            ]
    return tuple(expansions)


@dataclass(frozen=True, eq=False)
class PairwiseClassifier:
    """A one-vs-one margin classifier.

    A linear classifier has a row of ``weights`` for each row of ``pairs``. In a kernel classifier each pair belongs
    to one of the ``expansions`` instead. A calibrated classifier has ``sigmoids``: the slope and offset that map each
    pair's margin to a probability.
    """

    pairs: np.ndarray
    weights: np.ndarray | None
    intercepts: np.ndarray
    expansions: tuple[KernelExpansion, ...] = ()
    sigmoids: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The number of input features."""
        return (self.expansions[0].vectors if self.expansions else self.weights).shape[
            1
        ]

    @property
    def kernels(self) -> set[Kernel]:
        """The distinct kernels used by the class pairs."""
        return {expansion.kernel for expansion in self.expansions} or {Kernel()}

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the margin of every class pair for each row of ``x``."""
        if not self.expansions:
            return x @ self.weights.T + self.intercepts
        order = np.argsort(
            np.concatenate([expansion.places for expansion in self.expansions])
        )
        return (
            np.hstack([expansion.sums(x) for expansion in self.expansions]).take(
                order, axis=1
            )
            + self.intercepts
        )

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Return the vote count of every class code for each row of ``x``."""
        return count_votes(self.margins(x), self.pairs)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict the class code for each row of ``x``."""
        return most_voted_code(self.votes(x))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Estimate class probabilities by pairwise coupling (Wu, Lin and Weng, 2004).

        Solves one linear system per row to minimise ``sum(((1 - r) * p[a] - r * p[b]) ** 2)`` with ``sum(p) = 1``.
        """
        slopes, offsets = self.sigmoids.T
        pair_probs = sigmoid(-(slopes * self.margins(x) + offsets))
        pair_probs = pair_probs.clip(_MIN_PAIR_PROBABILITY, 1 - _MIN_PAIR_PROBABILITY)
        codes, code_indices = np.unique(self.pairs, return_inverse=True)
        first, second = code_indices.reshape(self.pairs.shape).T
        diag = np.arange(len(codes))
        one_hot = np.eye(len(codes))

        # Adding 1 to every entry builds the sum-to-one constraint into the system and keeps it positive definite.
        system = np.ones((len(x), len(codes), len(codes)))
        system[:, first, second] = system[:, second, first] = 1 - pair_probs * (
            1 - pair_probs
        )
        system[:, diag, diag] += (
            np.square(1 - pair_probs) @ one_hot[first]
            + np.square(pair_probs) @ one_hot[second]
        )
        solution = np.linalg.solve(system, np.ones((len(x), len(codes), 1)))[
            ..., 0
        ].clip(min=0)

        result = np.zeros((len(x), N_CODES))
        result[:, codes] = solution / solution.sum(axis=1, keepdims=True)
        return result


@dataclass(frozen=True)
class ShardedClassifier:
    """A kernel classifier whose support vectors are sharded because they do not all fit in memory.

    ``load(index)`` returns the classifier for one shard. Summing the shards' margins gives the full model's margins.
    """

    n_slices: int
    width: int
    load: Callable[[int], PairwiseClassifier]


StoredClassifier = PairwiseClassifier | ShardedClassifier
