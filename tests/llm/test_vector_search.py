"""Compare collision-counting LSH search with brute-force inner product search."""

import math

import numpy as np
import pytest

from sensorloom.llm import jobs
from sensorloom.llm.vector_search import CollisionIndex, InnerProductSearch
from tests.llm.support import with_conflicting_columns


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def compute_recall(results, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate the ranks and scores of the search results and return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        neighbours = sorted(
            tuple(row)[1:] for row in results if row.query_id == query_id
        )
        assert [rank for rank, *_ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [score for *_, score in neighbours] == pytest.approx(
            [scores[vec_id] for _, vec_id, _ in neighbours], rel=1e-12
        )
        hits += len(
            {vec_id for _, vec_id, _ in neighbours} & set(np.argsort(-scores)[:k])
        )
    return hits / (k * len(query_ids))


def test_find_nearest_vectors_has_high_recall(spark, large_data_dir):
    rows = (
        spark.read.parquet(f"{large_data_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    results = jobs.find_nearest_vectors(spark, large_data_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_recall_with_varying_norms_across_many_tiles(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.7, (1500, 1))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = InnerProductSearch(10, shard_rows=400, block_queries=20).search(
        df, df.filter("vec_id % 30 = 0")
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 1500, 30), 10) >= 0.95


def test_few_vectors_pass_the_collision_threshold():
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), vectors, 128, 0.05, seed=0)
    distances = np.linalg.norm(index.points[:30, None] - index.points, axis=2)
    radii = np.sort(distances, axis=1)[:, 20]
    is_candidate = (
        index.collisions(index.points[:30] @ index.directions.T, radii)
        >= index.threshold
    )
    assert is_candidate.mean() < 0.25
    assert is_candidate[distances <= radii[:, None]].mean() > 0.95


def test_handles_ties_duplicate_rows_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, -1.0]),
        (2, [-1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    rows += [(None, [9.0, 9.0]), (11, [1.0, 1.0, 1.0])]
    df = with_conflicting_columns(embeddings(spark, rows), "vector", "score")
    result_df = InnerProductSearch().search(
        df, df.filter("vec_id = 0 OR vec_id > 4 OR vec_id IS NULL")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2),
        (0, 2, 3, 2),
        (0, 3, 4, 1),
        (0, 4, 2, -1),
    ]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)])
    result_df = InnerProductSearch(3, shard_rows=70).search(df, df.filter("vec_id = 1"))
    assert [row.neighbour_id for row in result_df.orderBy("rank").collect()] == [
        0,
        2,
        3,
    ]


def test_empty_tables(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert InnerProductSearch().search(vectors_df, queries_df).collect() == []
