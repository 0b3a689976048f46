"""Tests for nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from askmill.llm.neighbours import CollisionIndex, SearchConfig, nearest_neighbours
from tests.llm.corpus import table
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def random_vectors(count, dimensions=64):
    return (
        np.random.default_rng(1)
        .standard_normal((count, dimensions))
        .astype(np.float32)
        .astype(np.float64)
    )


def find_exact_neighbours(vectors, query_ids):
    for query_id in query_ids:
        ranked_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        yield from (
            (query_id, neighbour_id)
            for neighbour_id in ranked_ids[ranked_ids != query_id][:10].tolist()
        )


VECTOR_DISTRIBUTIONS = {
    "even": random_vectors(6000),
    "tiny": random_vectors(6000, 3) * 1e-6,
    "far from the origin": random_vectors(6000, 48) + 50,
    "clustered": random_vectors(6000) + 9 * random_vectors(30).repeat(200, axis=0),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_achieves_high_recall_while_pruning_most_vectors(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    index = CollisionIndex(np.arange(len(vectors)), vectors, SearchConfig())
    query_ids = np.arange(0, len(vectors), 100)
    results = index.nearest(query_ids, vectors[query_ids], 10).to_pydict()
    ground_truth = set(find_exact_neighbours(vectors, query_ids))
    assert len(
        ground_truth & set(zip(results["query_id"], results["vec_id"]))
    ) >= 0.9 * len(ground_truth)
    assert index.verified < 0.3 * len(query_ids) * len(vectors)


def test_sharded_search_returns_exact_sorted_distances_and_breaks_ties_by_id(spark):
    vectors = random_vectors(1500)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    config = SearchConfig(shard_rows=400, block_rows=30)
    results = sorted(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), search=config
        ).collect()
    )
    ground_truth = set(find_exact_neighbours(vectors, range(0, 1500, 20)))
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(ground_truth)
    assert [row.rank for row in results] == list(range(1, 11)) * 75
    assert results == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert [row.vec_id for row in results[:10]] == list(range(3, 33, 3))
    distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(distances, rel=1e-12)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 2.0**100]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(
        spark, rows + list(enumerate(invalid_vectors, start=10)), VECTOR_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert_rows(neighbours_df, [(1, 1, 2, 5.0), (1, 2, 3, 2.0**100)])
    assert nearest_neighbours(table(spark, [], VECTOR_SCHEMA), vectors_df).isEmpty()
