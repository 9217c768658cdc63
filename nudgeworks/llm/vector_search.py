"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

Rows are hash-partitioned into blocks. Within a block, each dimension is quantized into a few cells, and a vector is
approximated by its cell indices. A search first scans only the cells to get lower and upper bounds on every score. It
then reads exact vectors in descending order of upper bound (ascending lower bound on the distance ``-score``), and
stops once no unread vector can reach the k-th best score. Per-block results are merged by rank.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform

from nudgeworks.llm.packets import pack, unpack
from nudgeworks.llm.scratch import materialize, materialize_bucketed

_QUERIES_PER_SCAN = 64
_READS_PER_STEP = 32
# Relative to the maximum possible score, and well above the rounding error of a bound.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """A block of vectors sorted by id, with their cell indices and each cell's minimum and maximum value.

    ``copies`` holds the row count for each (id, vector) pair.
    """

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        bits: int,
        copies: np.ndarray | int = 1,
    ) -> Self:
        """Build a file by quantizing each dimension into ``2**bits`` cells of roughly equal frequency."""
        order = np.argsort(ids)
        ids = ids[order]
        vectors = vectors[order]
        n_cells = 1 << bits
        cells, lows, highs = [], [], []
        for values in vectors.T:
            sorted_values = np.sort(values)
            edges = sorted_values[np.arange(n_cells) * len(values) // n_cells]
            cells.append(np.searchsorted(edges, values, side="right") - 1)
            lows.append(edges)
            highs.append(
                sorted_values[
                    np.append(np.searchsorted(sorted_values, edges[1:]), len(values))
                    - 1
                ]
            )
        copies = np.broadcast_to(copies, len(ids))[order]
        return cls(
            ids,
            copies,
            vectors,
            *(np.stack(columns, axis=1) for columns in (cells, lows, highs)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of ``to_bytes``."""
        ids, copies, *matrices = unpack(data)
        return cls(
            ids,
            copies,
            *(matrix.reshape(-1, len(matrices[0]) // len(ids)) for matrix in matrices),
        )

    def to_bytes(self) -> bytes:
        """Serialize the file to compressed bytes."""
        matrices = self.vectors, self.cells, self.lows, self.highs
        return pack(self.ids, self.copies, *(matrix.ravel() for matrix in matrices))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[pa.Table, int]:
        """Return the top ``k`` rows for each query, excluding its own id, and the number of exact vectors read."""
        lows, highs = (
            np.take_along_axis(edges, self.cells, axis=0).astype(float)
            for edges in (self.lows, self.highs)
        )
        centres = (highs + lows) / 2
        radii = (highs - lows) / 2
        max_abs_scores = np.abs(queries.astype(float)) @ (np.abs(centres) + radii).max(
            axis=0
        )
        if max_abs_scores.max() >= 2.0**62:
            raise ValueError(
                "The vectors are too large for their inner products to fit in 64 bits"
            )

        results, n_read = [], 0
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch = slice(start, start + _QUERIES_PER_SCAN)
            approx_scores = queries[batch].astype(float) @ centres.T
            approx_scores[query_ids[batch, None] == self.ids] = -np.inf
            max_error = (
                np.abs(queries[batch].astype(float)) @ radii.T
                + _BOUND_TOLERANCE * max_abs_scores[batch, None]
            )
            for query_id, query, lower, upper in zip(
                query_ids[batch],
                queries[batch],
                approx_scores - max_error,
                approx_scores + max_error,
                strict=True,
            ):
                rows, scores, n_visited = self._refine(query, lower, upper, k)
                top_indices = np.repeat(
                    np.arange(len(rows)), np.minimum(self.copies[rows], k)
                )[:k]
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        self.ids[rows[top_indices]],
                        scores[top_indices],
                    )
                )
                n_read += n_visited
        columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"]), n_read

    def _refine(
        self, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Score candidates exactly, highest upper bound first, until the k-th best exceeds every remaining bound."""
        threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
        candidates = np.flatnonzero(upper >= max(threshold, np.finfo(float).min))
        candidates = candidates[np.argsort(-upper[candidates])]
        rows = candidates[:0]
        scores = np.zeros(0, np.int64)
        n_read = 0
        while n_read < len(candidates) and (
            len(rows) < k or upper[candidates[n_read]] >= scores[-1]
        ):
            batch = candidates[n_read : n_read + max(_READS_PER_STEP, n_read // 2)]
            rows = np.append(rows, batch)
            scores = np.append(scores, self.vectors[batch] @ query)
            top_indices = np.lexsort((rows, -scores))[:k]
            rows = rows[top_indices]
            scores = scores[top_indices]
            n_read = n_read + len(batch)
        return rows, scores, n_read


@dataclass(frozen=True)
class VectorIndex:
    """A table with one approximation ``file`` per ``block``. Blocks are numbered from 0."""

    files: DataFrame
    n_blocks: int


def quantize_vectors(
    df: DataFrame, scale: float, vector_col: str = "embedding", key_col: str = "vec_id"
) -> DataFrame:
    """Return each row's ``id`` and ``vector``, with every component x quantized to floor(scale * x).

    Rows are dropped if their id or vector is null, or if any component is null or not finite.
    """
    typed_df = df.select(
        col(key_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.filter("id IS NOT NULL AND forall(vector, x -> x * 0 = 0)")
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * float(scale)))
    )


def build_index(
    vectors: DataFrame, bits: int = 6, block_rows: int = 8_192
) -> VectorIndex:
    """Index ``quantize_vectors`` output in blocks of about ``block_rows`` rows, with ``2**bits`` cells per dimension.

    Duplicate rows are stored once with a count, so they cannot skew block sizes.
    """

    def build_block_file(rows: pa.Table) -> pa.Table:
        file = ApproximationFile.of(
            rows["id"].to_numpy(),
            _to_padded_matrix(rows["vector"]),
            bits,
            rows["count"].to_numpy(),
        )
        return pa.table({"block": rows["block"][:1], "file": [file.to_bytes()]})

    blocks, n_blocks = _assign_random_groups(vectors, block_rows, "block")
    counts_df = blocks.groupBy("block", "id", "vector").count()
    files = counts_df.groupBy("block").applyInArrow(
        build_block_file, "block bigint, file binary"
    )
    return VectorIndex(
        materialize_bucketed(files, "block", "approximation-files"), n_blocks
    )


def top_k(
    index: VectorIndex, queries: DataFrame, k: int, batch_rows: int = 8_192
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the schema returned by ``quantize_vectors``. Rows with the query's own id are excluded, and ties
    go to the smaller id. Vectors of different lengths are treated as zero-padded. Queries are deduplicated by id,
    keeping the greatest vector, while duplicate index rows are returned as separate results. Each task searches one
    block for one batch of about ``batch_rows`` queries, so duplicate vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(files: pa.Table, batch: pa.Table) -> pa.Table:
        if not (files.num_rows and batch.num_rows):
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        file = ApproximationFile.from_bytes(files["file"][0].as_py())
        return file.search(
            batch["id"].to_numpy(),
            _to_padded_matrix(batch["vector"], file.vectors.shape[1]),
            k,
        )[0]

    unique_queries = materialize(
        queries.groupBy("id").agg(F.max("vector").alias("vector")), "queries"
    )
    batches, n_batches = _assign_random_groups(unique_queries, batch_rows, "batch")
    files = index.files.selectExpr(
        "*", f"explode(sequence(0L, {n_batches - 1})) AS batch"
    )
    batches = batches.selectExpr(
        "*", f"explode(sequence(0L, {index.n_blocks - 1})) AS block"
    )
    cogrouped = files.groupBy("block", "batch").cogroup(
        batches.groupBy("block", "batch")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_random_groups(
    vectors: DataFrame, group_rows: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash vectors into groups of about ``group_rows`` rows. Return them with ``group_col``, and the group count."""
    n_groups = max(1, math.ceil(vectors.count() / group_rows))
    return (
        vectors.selectExpr(
            "id", "vector", f"pmod(xxhash64(id, vector), {n_groups}) AS {group_col}"
        ),
        n_groups,
    )


def _to_padded_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating rows to ``width`` (default: the longest list)."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width or 1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]
