"""Moving whole batches between Arrow and NumPy inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(column: ArrowColumn) -> np.ndarray:
    """A column of plain values as a vector."""
    return _combine_chunks(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """The non-null lists of a column, each ``width`` long, as the rows of a matrix."""
    return to_vector(_combine_chunks(column).flatten()).reshape(-1, width)


def to_ragged(column: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists of vectors as one matrix of all vectors, and each non-null list's length."""
    present = _combine_chunks(column).drop_null()
    return to_matrix(present.flatten(), width), to_vector(present.value_lengths())


def from_ragged(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Cut a vector into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    return from_ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def restore_nulls(source: pa.Array, results: pa.Array) -> pa.Array:
    """Line up results, one for each non-null row of ``source``, with all of its rows."""
    if not source.null_count:
        return results
    present = to_vector(source.is_valid())
    return results.take(pa.array(np.cumsum(present) - 1, mask=~present))


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup a stream of batches into tables of ``n_rows`` rows; the last may be shorter."""
    held, n_held = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, n_rows - n_held)
            batch = batch.slice(min(n_rows - n_held, batch.num_rows))
            held.append(part)
            n_held += part.num_rows
            if n_held == n_rows:
                yield pa.Table.from_batches(held)
                held, n_held = [], 0
    if held:
        yield pa.Table.from_batches(held)
