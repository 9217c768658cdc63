"""Grouping and searching in NumPy arrays, for work inside tasks."""

from collections.abc import Sequence

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    product = values.view(np.uint64) * _ODD_MULTIPLIER
    product ^= product >> np.uint64(32)
    return product


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_consecutive_runs(
    numbers: np.ndarray, *alike: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run of consecutive numbers that agree in the columns ``alike``."""
    firsts = np.flatnonzero(is_run_start(numbers - np.arange(len(numbers)), *alike))
    return firsts, np.diff(firsts, append=len(numbers))


def row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One number for each row of non-negative columns, equal and ordered exactly as the rows are."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative columns in ascending order, and each input row's index among them."""
    keys = row_keys(columns)
    order = np.argsort(keys)
    opens = is_run_start(keys[order])
    index = np.empty(len(keys), np.int64)
    index[order] = np.cumsum(opens) - 1
    firsts = order[opens]
    return [column[firsts] for column in columns], index


def lookup_rows(
    table: Sequence[np.ndarray], values: np.ndarray, wanted: Sequence[np.ndarray]
) -> np.ndarray:
    """The values that a table of ascending distinct rows holds for the wanted rows; 0 for those that it lacks."""
    held, asked = table[0], wanted[0]
    for own, other in zip(table[1:], wanted[1:], strict=True):
        radix = int(max(own.max(initial=0), other.max(initial=0))) + 1
        if (int(max(held.max(initial=0), asked.max(initial=0))) + 1) * radix >= 1 << 63:
            opens = is_run_start(held)
            held, asked = np.cumsum(opens) - 1, _find_sorted_indices(held[opens], asked)
        held = held * radix + own
        asked = asked * radix + other
    return np.append(values, values.dtype.type(0))[_find_sorted_indices(held, asked)]


def _find_sorted_indices(ascending: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The place of each asked number, or one past the last place."""
    places = np.searchsorted(ascending, asked)
    places[np.append(ascending, -1)[places] != asked] = len(ascending)
    return places


def sum_by_index(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the values at each index from 0 on."""
    sums = np.zeros(int(index.max(initial=-1)) + 1, values.dtype)
    np.add.at(sums, index, values)
    return sums
