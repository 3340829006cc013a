"""Distributed k-nearest-neighbour search using Voronoi partitioning to prune candidates.

Sampled pivots partition the space into cells, and large cells are split into shards. Each vector first
searches its own shard to get a search radius. It then probes every other shard whose cell boundary
lies within a fraction of that radius. Distance matrices are computed inside tasks, and only the
top candidates for each query are emitted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.skew import lookup_join
from sensorloom.storage import checkpoint

# Limits the size of the pivot broadcast. Beyond this limit, cells grow and are split into more shards.
MAX_PIVOTS = 65_536
_MAX_MATRIX_ENTRIES = 2**22
_QUERIES_PER_TASK = 50_000


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False))


def _iter_squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from queries to all targets, in batches to bound memory use."""
    centre = np.median(targets, axis=0)
    targets = targets - centre
    squared_norms = (targets**2).sum(axis=1)
    batch_size = max(_MAX_MATRIX_ENTRIES // len(targets), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size] - centre
        yield slice(start, start + batch_size), (batch**2).sum(axis=1)[
            :, None
        ] - 2 * batch @ targets.T + squared_norms


def _find_candidate_cells(
    pivots: np.ndarray, vectors: np.ndarray, radii: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each vector's own cell, followed by cells whose boundary with it is within the search radius."""
    for batch_slice, squared_distances in _iter_squared_distances(vectors, pivots):
        home_cells = squared_distances.argmin(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(
                np.vstack(
                    [d for _, d in _iter_squared_distances(pivots[home_cells], pivots)]
                ),
                0,
            )
        )
        is_candidate = (
            squared_distances - squared_distances.min(axis=1, keepdims=True)
            < 2 * pivot_distances * radii[batch_slice, None]
        )
        is_candidate[np.arange(len(home_cells)), home_cells] = False
        for home_cell, candidate_mask in zip(home_cells, is_candidate):
            yield np.append(home_cell, np.flatnonzero(candidate_mask))


def _search_shard(k: int, queries: pa.Table, points: pa.Table) -> pa.Table:
    """Return each query's nearest points in a shard: up to k + 1, since a query may match itself."""
    query_indices = np.empty(0, int)
    neighbour_indices = np.empty(0, int)
    distances = np.empty(0)
    if queries.num_rows and points.num_rows:
        query_vectors = _to_matrix(queries["vector"])
        point_vectors = _to_matrix(points["vector"])
        n_nearest = min(k + 1, len(point_vectors))
        nearest = [
            np.argpartition(d, n_nearest - 1, axis=1)[:, :n_nearest]
            for _, d in _iter_squared_distances(query_vectors, point_vectors)
        ]
        query_indices = np.repeat(np.arange(len(query_vectors)), n_nearest)
        neighbour_indices = np.concatenate(nearest).ravel()
        distances = np.linalg.norm(
            query_vectors[query_indices] - point_vectors[neighbour_indices], axis=1
        )
    columns = [
        queries["id"].take(query_indices),
        points["id"].take(neighbour_indices),
        distances,
    ]
    return pa.table(columns, ["id", "neighbour_id", "distance"])


def _search(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Search each query's target shard. Hot shards are salted by splitting queries and replicating points."""
    shard_keys = ["cell", "shard"]
    salt_counts = checkpoint(
        queries.groupBy(*shard_keys).agg(
            *named(lanes=f"int(ceil(count(*) / {_QUERIES_PER_TASK}))")
        )
    )

    def group_by_salted_key(df: DataFrame, salt_expr: str) -> GroupedData:
        salted = lookup_join(df, salt_counts, shard_keys, "inner").selectExpr(
            *shard_keys, salt_expr, "id", "vector"
        )
        return salted.toDF(*shard_keys, "lane", "id", "vector").groupBy(
            *shard_keys, "lane"
        )

    cogrouped = group_by_salted_key(queries, "pmod(hash(id), lanes)").cogroup(
        group_by_salted_key(points, "explode(sequence(0, lanes - 1))")
    )
    id_type = points.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, neighbour_id {id_type}, distance double"
    return cogrouped.applyInArrow(
        lambda left, right: _search_shard(k, left, right), schema
    ).filter("id <> neighbour_id")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_column = named(
        neighbour_no="row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)"
    )
    return candidates.select("id", *rank_column, "neighbour_id", "distance").filter(
        f"neighbour_no <= {k}"
    )


def _sample_pivots(points: DataFrame, shard_size: int) -> np.ndarray:
    """Pick one random pivot per shard. Oversample first so that only a small subset needs sorting."""
    n_points = points.count()
    n_pivots = min(math.ceil(n_points / shard_size), MAX_PIVOTS)
    candidates = points.sample(
        fraction=min((2 * n_pivots + 100) / max(n_points, 1), 1.0), seed=0
    )
    return np.unique(
        [
            row.vector
            for row in candidates.orderBy(F.xxhash64("id")).limit(n_pivots).collect()
        ],
        axis=0,
    )


def nearest_neighbours(
    points: DataFrame, k: int, radius_factor: float = 1.0, shard_size: int = 1024
) -> DataFrame:
    """Find the k nearest neighbours of each ``id`` by ``vector``, with exact Euclidean distances.

    The search is exact when ``radius_factor`` is 1. In high dimensions a neighbour rarely lies far out
    towards any single cell boundary, so a smaller factor probes far fewer cells with little loss of recall.
    """
    points = checkpoint(points.select("id", "vector"))
    pivots = points.sparkSession.sparkContext.broadcast(
        _sample_pivots(points, shard_size)
    )

    @F.arrow_udf("array<int>")
    def find_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        cells = _find_candidate_cells(
            pivots.value, _to_matrix(vectors), radii.to_numpy(zero_copy_only=False)
        )
        return pa.array([row.astype(np.int32) for row in cells], pa.list_(pa.int32()))

    with_cell = checkpoint(
        points.withColumn("cell", find_cells("vector", F.lit(0.0))[0])
    )
    shard_counts = checkpoint(
        with_cell.groupBy("cell").agg(
            *named(n_shards=f"int(ceil(count(*) / {2 * shard_size}))")
        )
    )
    shard_column = named(shard="int(pmod(xxhash64(id, 1), n_shards))")
    sharded_points = lookup_join(with_cell, shard_counts, ["cell"]).select(
        "id", "vector", "cell", *shard_column
    )
    local_neighbours = checkpoint(
        _select_top_k(_search(sharded_points, sharded_points, k), k)
    )

    search_radii = local_neighbours.filter(f"neighbour_no = {k}").select(
        "id", *named(radius=f"distance * {radius_factor}D")
    )
    queries = sharded_points.withColumnsRenamed(
        {"cell": "home_cell", "shard": "home_shard"}
    ).join(search_radii, "id", "left")
    queries = queries.withColumns(
        expr_columns(radius="coalesce(radius, 1e150)")
    ).filter("radius > 0")
    with_candidate_cells = checkpoint(
        queries.withColumn("cells", find_cells("vector", "radius"))
    )
    cell_queries = with_candidate_cells.withColumn("cell", F.explode("cells")).drop(
        "cells"
    )
    shard_queries = (
        lookup_join(cell_queries, shard_counts, ["cell"], "inner")
        .withColumns(expr_columns(shard="explode(sequence(0, n_shards - 1))"))
        .filter("cell <> home_cell OR shard <> home_shard")
    )
    cross_shard_neighbours = _search(
        shard_queries.select(sharded_points.columns), sharded_points, k
    )
    return _select_top_k(
        local_neighbours.drop("neighbour_no").unionByName(cross_shard_neighbours), k
    )
