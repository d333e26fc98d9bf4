"""Tests comparing nearest-neighbour search with brute force on random vectors."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casetide.llm.forest import LshForest
from casetide.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.rows import collect_sorted


def search(spark, matrix, k, config):
    table = pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    vectors = spark.createDataFrame(table)
    return collect_sorted(
        find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k, config)
    )


def brute_force_neighbours(matrix, k):
    matrix = matrix.astype(float)
    for query in range(0, len(matrix), 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        nearest = [row for row in np.argsort(-scores, kind="stable") if row != query][
            :k
        ]
        yield from (
            (query, rank, row, scores[row]) for rank, row in enumerate(nearest, 1)
        )


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "one crowd"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6_000, 48)).astype(np.float32)
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    if shape == "one crowd":
        matrix[::3] = matrix[0] + 0.01 * matrix[::3]
    neighbours = search(spark, matrix, 20, SearchConfig(block_bytes=2**23))
    scores = {(query, row): score for query, _, row, score in neighbours}
    expected = {
        (query, row): score
        for query, _, row, score in brute_force_neighbours(matrix, 20)
    }
    common_pairs = scores.keys() & expected.keys()
    assert len(scores) == len(expected) and len(common_pairs) >= 0.95 * len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in common_pairs
    )


def test_full_recall_is_exact_and_breaks_ties_by_smaller_id(spark, many_partitions):
    matrix = np.random.default_rng(2).choice([-1.0, 1.0, 2.0], size=(300, 4))
    actual = search(
        spark, matrix, 7, SearchConfig(recall=1, n_trees=4, block_bytes=5_000)
    )
    assert actual == list(brute_force_neighbours(matrix, 7))


def test_lsh_forest_scores_few_candidates_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(100, 32)), 50, axis=0)
    matrix += 0.2 * rng.normal(size=matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = LshForest(np.arange(len(matrix)), matrix, 32, seed=0)
    row_counts = []
    einsum = np.einsum

    def einsum_spy(subscripts, rows, query):
        row_counts.append(len(rows))
        return einsum(subscripts, rows, query)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    ids, _ = forest.search(0, matrix[0], 10, recall=0.95)
    assert len(ids) == 10 and ids.max() < 50 and sum(row_counts) < 100


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1e30]),
        (4, [1.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.withColumns(
        dict.fromkeys(["id", "score", "rank", "shard"], F.lit("own"))
    )
    assert collect_sorted(find_nearest_neighbours(vectors, vectors, 20)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -2),
        (2, 1, 3, 0),
        (2, 2, 1, -2),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert collect_sorted(find_nearest_neighbours(vectors, vectors.limit(0), 20)) == []
    assert collect_sorted(find_nearest_neighbours(vectors.limit(0), vectors, 20)) == []
