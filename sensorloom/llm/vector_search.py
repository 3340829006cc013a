"""Maximum inner product search by query-aware LSH (Huang, Feng, Zhang, Fang and Ng, VLDB 2015).

The index holds one sorted array per random projection. A vector *collides* with a query in a projection if it
falls within a window centred on the projected query. Nearby vectors collide in most projections, so only those
that reach a collision threshold are scored exactly. *Virtual rehashing* widens all windows together until the
search radius covers the current top k. Each array stores prefix bitmaps of its vectors at a fixed stride, so a
window of any width is the XOR of two bitmaps.

Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, which reduces
maximum inner product search to nearest neighbour search (Neyshabur and Srebro, ICML 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, is_finite, named
from sensorloom.llm import arrays
from sensorloom.llm.frames import materialise, workspace

# Window half-width as a multiple of the search radius, chosen to best separate near and far vectors.
_HALF_WINDOW = 1.4
_ROUNDING_TOLERANCE = 1e-9
# Distances on the sphere concentrate just below sqrt(2), so the radii are spaced more closely there.
_RADII = (0.25, 0.6, 0.9, 1.1, 1.2, 1.3, 1.45, 2.0, math.inf)
_BITMAPS_PER_ARRAY = 128
_PAIR_BATCH_SIZE = 1 << 16
_RESULT_SCHEMA = "query_id bigint, neighbour_id bigint, score double"


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits at each position across stacked bitmaps, summing halves with a bit-sliced adder."""
    dtype, planes = np.min_scalar_type(len(bitmaps)), [bitmaps]
    while len(planes[0]) > 1:
        if len(planes[0]) % 2:
            planes = [
                np.concatenate([plane, np.zeros_like(plane[:1])]) for plane in planes
            ]
        (a, b), *higher_planes = (
            plane.reshape(2, -1, *plane.shape[1:]) for plane in planes
        )
        planes, carry = [a ^ b], a & b
        for a, b in higher_planes:
            partial_sum = a ^ b
            planes.append(partial_sum ^ carry)
            carry = a & b | partial_sum & carry
        planes.append(carry)
    counts = dtype.type(0)
    for plane in reversed(planes):
        counts = counts + counts + np.unpackbits(plane[0], axis=-1, bitorder="little")
    return counts


class CollisionIndex:
    """An index of sorted random projections for one shard of non-zero vectors."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_projections: int,
        miss_rate: float,
        seed: int,
    ):
        self.ids, self.vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        self.points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        self.directions = self._draw_directions(
            self.points.shape[1], n_projections, seed
        )

        projected = self.directions @ self.points.T
        order = np.argsort(projected, axis=1)
        stride = -(-len(ids) // _BITMAPS_PER_ARRAY)
        entries = np.take_along_axis(projected, order[:, ::stride], axis=1)
        self.bitmaps = np.zeros(
            (n_projections, entries.shape[1] + 1, -(-len(ids) // 8)), np.uint8
        )
        byte_indices = (
            np.arange(n_projections)[:, None],
            np.arange(len(ids)) // stride + 1,
            order >> 3,
        )
        np.add.at(self.bitmaps, byte_indices, (1 << (order & 7)).astype(np.uint8))
        np.bitwise_or.accumulate(self.bitmaps, axis=1, out=self.bitmaps)

        # Shift each projection's bitmap boundaries into a disjoint range, so one searchsorted call covers them all.
        self.reach = math.sqrt(self.points.shape[1]) + 1
        self.shifts = 3 * self.reach * np.arange(n_projections)[:, None]
        self.entries = entries + self.shifts

        # Rounding a window outward to bitmap boundaries adds about one stride of entries.
        p_collision = 2 * NormalDist().cdf(_HALF_WINDOW) - 1 + (stride - 1) / len(ids)
        count_dist = NormalDist(
            n_projections * p_collision,
            math.sqrt(n_projections * p_collision * (1 - p_collision)),
        )
        self.threshold = max(math.floor(count_dist.inv_cdf(miss_rate)), 0)

    @staticmethod
    def _draw_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
        """Sample directions with the typical norm of a Gaussian vector, orthogonal in blocks to reduce variance."""
        rng = np.random.default_rng(seed)
        shape = (-(-count // dimensions), dimensions, min(dimensions, count))
        return np.hstack(np.linalg.qr(rng.normal(size=shape)).Q).T[:count] * math.sqrt(
            dimensions
        )

    def collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector falls within the query's window."""
        projection_idx = np.arange(len(self.entries))[:, None]

        def count_entries_before(bounds: np.ndarray, side: str) -> np.ndarray:
            shifted = bounds.clip(-self.reach, self.reach) + self.shifts
            return (
                np.searchsorted(self.entries.ravel(), shifted, side)
                - projection_idx * self.entries.shape[1]
            )

        half_window = _HALF_WINDOW * radii + _ROUNDING_TOLERANCE
        start = np.maximum(count_entries_before(centres.T - half_window, "left") - 1, 0)
        end = count_entries_before(centres.T + half_window, "right")
        return _count_bits(
            self.bitmaps[projection_idx, start] ^ self.bitmaps[projection_idx, end]
        )[:, : len(self.ids)]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and inner products of each query's top ``k`` vectors, excluding self-matches.

        Each batch starts at the previous batch's median k-th distance, to skip radii that are likely too small.
        """
        batch_size, min_radius = _PAIR_BATCH_SIZE // len(self.ids) + 1, _RADII[0]
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            radii = [min_radius, *(r for r in _RADII if r > min_radius)]
            top_k, kth_distances = self._search_together(
                query_ids[batch], queries[batch], k, radii
            )
            min_radius = np.median(kth_distances)
            yield from ((self.ids[rows], scores) for rows, scores in top_k)

    def _search_together(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        radius_steps: list[float],
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return the top-k rows and scores for each query in a batch, and the distance to its k-th neighbour."""
        points = np.column_stack(
            [
                queries / np.abs(queries).max(axis=1, keepdims=True),
                np.zeros(len(queries)),
            ]
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        centres = points @ self.directions.T
        visited = query_ids[:, None] == self.ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        kth_distances = np.full(len(queries), math.inf)
        active = np.arange(len(queries))
        for radius in radius_steps:
            radii = np.minimum(radius, kth_distances[active])
            is_candidate = self.collisions(centres[active], radii) >= self.threshold
            is_new = is_candidate & ~visited[active]
            for i in np.flatnonzero(is_new.any(axis=1)):
                query_idx = active[i]
                rows, _ = top_k[query_idx] = self._verify(
                    queries[query_idx], np.flatnonzero(is_new[i]), *top_k[query_idx], k
                )
                if len(rows) == k:
                    kth_distances[query_idx] = np.linalg.norm(
                        self.points[rows[-1]] - points[query_idx]
                    )
            visited[active] |= is_candidate
            active = active[kth_distances[active] > radius]
            if not active.size:
                break
        return top_k, kth_distances

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates by inner product on the original vectors and merge them into the current top ``k``."""
        rows = np.concatenate([rows, candidates])
        scores = np.concatenate(
            [scores, np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)]
        )
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


@dataclass(frozen=True)
class InnerProductSearch:
    """Finds each query's top ``k`` vectors by inner product, excluding the vector with the query's own id.

    Vectors are hash-partitioned into shards and queries into blocks. Each shard and block pair is searched
    separately, so neither side has to fit in memory. A vector as close as the shard's k-th neighbour is missed
    with a probability of about ``miss_rate``; closer vectors are missed less often.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite
    component. Vectors of different lengths are never compared. Duplicate ids keep the lexicographically smallest
    vector. Ties are broken by the smaller id. Other columns are never read. If either input is empty, so is the result.
    """

    k: int = 20
    n_projections: int = 256
    miss_rate: float = 0.05
    shard_rows: int = 8192
    block_queries: int = 1024
    seed: int = 0
    id_column: str = "vec_id"
    vector: str = "embedding"

    def __post_init__(self):
        if (
            min(self.k, self.n_projections, self.shard_rows, self.block_queries) < 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "k and all sizes must be at least 1, and miss_rate must lie between 0 and 1"
            )

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``neighbour_id`` and ``score`` (the exact inner product)."""
        with workspace(vectors.sparkSession, "vector-search") as store:
            vectors, queries = store(self._usable(vectors)), store(
                self._usable(queries)
            )
            n_shards = max(-(-vectors.count() // self.shard_rows), 1)
            n_blocks = max(-(-queries.count() // self.block_queries), 1)
            n_tasks = min(
                n_shards * n_blocks,
                64 * vectors.sparkSession.sparkContext.defaultParallelism,
            )

            def group_by_tile(df: DataFrame, **tile_exprs: str):
                tiled = df.withColumns(
                    expr_columns(length="size(vector)", **tile_exprs)
                )
                return tiled.repartition(n_tasks, "length", "shard", "block").groupBy(
                    "length", "shard", "block"
                )

            bucket_expr = "int(pmod(xxhash64(id), {}))".format
            replicate_expr = "explode(sequence(0, {} - 1))".format
            vector_tiles = group_by_tile(
                vectors, shard=bucket_expr(n_shards), block=replicate_expr(n_blocks)
            )
            query_tiles = group_by_tile(
                queries, shard=replicate_expr(n_shards), block=bucket_expr(n_blocks)
            )
            matches = vector_tiles.cogroup(query_tiles).applyInArrow(
                lambda shard, block: self._search_tile(shard, block), _RESULT_SCHEMA
            )
            rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbour_id)"
            ranked = matches.select(
                "query_id", *named(rank=rank_expr), "neighbour_id", "score"
            )
            return materialise(ranked.filter(f"rank <= {self.k}"))

    def _usable(self, df: DataFrame) -> DataFrame:
        df = df.select(
            F.col(self.id_column).cast("bigint").alias("id"),
            F.col(self.vector).alias("vector"),
        )
        all_finite = f"forall(vector, x -> coalesce({is_finite('x')}, false))"
        valid = df.filter(
            f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)"
        )
        return valid.groupBy("id").agg(*named(vector="min(vector)"))

    def _search_tile(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        def to_matrix(table: pa.Table) -> np.ndarray:
            return arrays.list_array_to_matrix(table["vector"].combine_chunks()).astype(
                np.float64
            )

        query_ids, matches = np.empty(0, np.int64), []
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            block = block.sort_by("id")
            index = CollisionIndex(
                shard["id"].to_numpy(),
                to_matrix(shard),
                self.n_projections,
                self.miss_rate,
                self.seed,
            )
            query_ids = block["id"].to_numpy()
            matches = list(index.search(query_ids, to_matrix(block), self.k))
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(ids) for ids, _ in matches]),
                "neighbour_id": np.concatenate(
                    [query_ids[:0], *(ids for ids, _ in matches)]
                ),
                "score": np.concatenate([[], *(scores for _, scores in matches)]),
            }
        )
