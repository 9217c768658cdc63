"""Suffix arrays and longest-previous-factor (LPF) arrays (Crochemore and Ilie, 2008), computed within a single task.

In a suffix array, the common prefix of two suffixes never grows with the distance between them. So among suffixes from
earlier documents, the nearest one on each side shares the longest prefix with a given suffix, and the longer of those
two matches is its *longest previous factor*. Suffixes are compared only up to a fixed depth, which is enough to test
a length threshold.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


@dataclass(frozen=True)
class Factors:
    """Each suffix's LPF length, capped at the depth, and the index of the first suffix equal to it up to that depth."""

    lengths: np.ndarray
    first_equal: np.ndarray


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, keys: np.ndarray, depth: int
) -> Factors:
    """Match the suffixes of ``data`` at ``starts`` against those with a smaller key.

    Every suffix must be at least ``depth`` bytes long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[suffix_array]
    keys = keys[suffix_array]

    prev_indices = previous_smaller(keys)
    reversed_indices = previous_smaller(keys[::-1])[::-1]
    next_indices = np.where(reversed_indices < 0, -1, len(keys) - 1 - reversed_indices)
    lengths = np.empty(len(keys), np.int64)
    first_equal = np.empty(len(keys), np.int64)
    lengths[suffix_array] = np.maximum(
        _common_prefix_lengths(prefixes, prev_indices),
        _common_prefix_lengths(prefixes, next_indices),
    )

    is_group_start = (
        _common_prefix_lengths(prefixes, np.arange(-1, len(keys) - 1)) < depth
    )
    first_equal[suffix_array] = suffix_array[is_group_start][
        np.cumsum(is_group_start) - 1
    ]
    return Factors(lengths, first_equal)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest strictly smaller value before each value, or -1 if there is none.

    Each search walks up a min segment tree until a left sibling holds a smaller value, then descends into that sibling.
    """
    min_tree = [np.ascontiguousarray(values)]
    while len(level := min_tree[-1]) > 1:
        min_tree.append(np.minimum(level[:-1:2], level[1::2]))
    result = np.full(len(values), -1)
    pending = np.arange(len(values))
    pending_values = min_tree[0]
    for height, level in enumerate(min_tree):
        node = pending >> height
        has_smaller_sibling = (node & 1).astype(bool) & (
            level.take(node - 1, mode="clip") < pending_values
        )
        resolved = np.flatnonzero(has_smaller_sibling)
        unresolved = np.flatnonzero(~has_smaller_sibling)
        node = node[resolved] - 1
        bound = pending_values[resolved]
        for child_level in reversed(min_tree[:height]):
            node = 2 * node + (child_level[2 * node + 1] < bound)
        result[pending[resolved]] = node
        pending = pending[unresolved]
        pending_values = pending_values[unresolved]
    return result


def _common_prefix_lengths(
    prefixes: np.ndarray, other_indices: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each row and the row at ``other_indices``, or 0 where that index is -1."""
    mismatches = prefixes != prefixes.take(other_indices, axis=0)
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch == 0) & ~mismatches[:, 0], prefixes.shape[1], first_mismatch
    ) * (other_indices >= 0)
