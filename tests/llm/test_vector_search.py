"""Tests for vector-approximation file (VA-file) search against brute-force scoring."""

import numpy as np
import pytest

from nudgeworks.llm import queries, queries_sql, vector_search
from nudgeworks.session import create_local_df
from tests.support import assert_same_rows, run_duckdb_query


def brute_force_top_k(vectors, query_id, query, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), key)
        for key, vector in vectors
        if key != query_id
    ]
    return [
        (query_id, rank, key, -score)
        for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, medium_dir).toArrow(),
        run_duckdb_query(medium_dir, queries_sql.NEAREST_VECTORS),
    )


@pytest.mark.parametrize(("bits", "k"), [(1, 5), (4, 500)])
def test_ranking_is_exact_with_ties_duplicates_and_edge_case_vectors(spark, bits, k):
    rng = np.random.default_rng(0)
    valid_rows = [
        (key, [1, 1, 0, 2] if key % 3 == 0 else rng.integers(-3, 4, 4).tolist())
        for key in range(-20, 130)
    ]
    valid_rows += [
        (200, []),
        (210, [9]),
        (220, [1, 2, 3, 4, 5, 6]),
        (230, [0, 0, 0, 0]),
        valid_rows[0],
    ]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [np.nan] * 4),
        (330, [np.inf, 0.0]),
        (None, [1.0] * 4),
    ]
    rows = [(key, [x + 0.5 for x in vector], "mine") for key, vector in valid_rows] + [
        (*row, "mine") for row in invalid_rows
    ]
    vectors = vector_search.quantize_vectors(
        create_local_df(
            spark, "vec_id bigint, embedding array<float>, id string", rows
        ),
        1,
    )
    index = vector_search.build_index(vectors, bits, block_rows=40)
    actual = vector_search.top_k(
        index, vectors.filter("id % 10 = 0"), k, batch_rows=8
    ).collect()
    expected = [
        hit
        for key, vector in valid_rows[:-1]
        if key % 10 == 0
        for hit in brute_force_top_k(valid_rows, key, vector, k)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_heavily_duplicated_row_does_not_skew_block_sizes(spark):
    rows = (
        [(key, [key % 7, key % 5]) for key in range(400)]
        + [(1000, [9, -9])] * 200
        + [(1001, [10, 0])] * 3
    )
    vectors = create_local_df(spark, "id bigint, vector array<bigint>", rows)
    index = vector_search.build_index(vectors, block_rows=50)
    files = [
        vector_search.ApproximationFile.from_bytes(row.file)
        for row in index.files.collect()
    ]
    assert max(len(file.ids) for file in files) < 100 and sum(
        file.copies.sum() for file in files
    ) == len(rows)

    actual = vector_search.top_k(index, vectors.filter("id < 10"), 8).collect()
    expected = [
        hit
        for key, vector in rows[:10]
        for hit in brute_force_top_k(rows, key, vector, 8)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_bounds_prune_most_exact_vector_reads():
    vectors = (
        np.random.default_rng(0).normal(scale=1000, size=(4000, 16)).astype(np.int64)
    )
    file = vector_search.ApproximationFile.of(np.arange(4000), vectors, bits=6)
    actual, n_read = file.search(np.arange(50), vectors[:50], 10)
    scores = (vectors[:50] @ vectors.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert actual["vec_id"].to_pylist() == np.argsort(-scores)[:, :10].ravel().tolist()
    assert n_read < 0.05 * scores.size


def test_rejects_vectors_whose_scores_would_overflow():
    vectors = np.full((2, 2), 1 << 40)
    with pytest.raises(ValueError, match="too large"):
        vector_search.ApproximationFile.of(np.arange(2), vectors, 2).search(
            np.arange(2), vectors, 1
        )
