"""Group near-duplicates: find candidates with MinHash LSH, filter with odd sketches, verify with exact Jaccard.

Documents with identical shingle sets form one *node*. Nodes with the same band key share a *bucket*. Every pair
within a bucket is resolved without materialising the list of pairs:

1. Each member is compared with its bucket's *hub*, the member with the most collisions across all bands. This
   resolves a cluster of near-duplicates of any size in linear time.
2. Members not linked to the hub are compared with all other members of their bucket. Large buckets, such as those
   caused by a common passage, are first pruned of members that share too few shingles to match any other.

Both steps operate on *tiles*, pairs of size-bounded blocks of nodes, so a large bucket is split across many tasks.
Texts are shuffled only to tiles where their sketch has a candidate match, and each tile returns a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, named
from sensorloom.llm import arrays
from sensorloom.llm.frames import (
    ROW_KEY,
    Materialiser,
    dedupe_by_row_key,
    row_key,
    materialise,
    to_utf8_bytes,
    workspace,
)
from sensorloom.llm.odd_sketch import Sketcher
from sensorloom.llm.words import SPLIT_ON_WHITESPACE, shingle_sets, split_words
from sensorloom.operators.components import connected_components
from sensorloom.operators.skew import Lookup

# Within a tile, _LEFT rows are compared with _RIGHT rows, and _WITHIN rows with each other.
_LEFT, _RIGHT, _WITHIN = range(3)
_ANY_BAND = -1
_HAS_MULTIPLE_LABELS = "min(label) <> max(label)"
_PAIR_BATCH_SIZE = 1 << 15
# Minimum node weight in shingles, which bounds the number of nodes per block.
_MIN_WEIGHT = 500
# Up to this many blocks, comparing a bucket's sketches is cheaper than counting its shared shingles.
_FEW_BLOCKS = 4


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic to sketch texts and compare nodes. Expects complete tiles, sorted by tile and side."""

    shingle_words: int
    threshold: Fraction
    sketcher: Sketcher

    def _sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(split_words(texts, SPLIT_ON_WHITESPACE), self.shingle_words)

    def _sketch_slice(self, texts: list[bytes]) -> pa.Array:
        shingles, offsets = self._sets(texts)
        bands, odd_sketches = self.sketcher.sketch(shingles, offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return arrays.to_struct_array(
            n_shingles=np.diff(offsets),
            set_hash=pa.array(digests, pa.binary()),
            bands=arrays.matrix_to_list_array(bands),
            odd=arrays.matrix_to_list_array(odd_sketches),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, hash, band keys and odd sketch of each text's shingle set."""
        return arrays.map_slices(self._sketch_slice, texts)

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the shingle set of each text."""

        def shingle_slice(text_slice: list[bytes]) -> pa.Array:
            shingles, offsets = self._sets(text_slice)
            return arrays.to_list_array(offsets, shingles.view(np.int64))

        return arrays.map_slices(shingle_slice, texts)

    def _likely_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs with different labels and similar sketches, each in its first shared band."""
        tile, side, band, label, size = (
            tiles[n].to_numpy() for n in ("tile", "side", "band", "label", "n_shingles")
        )
        bands = arrays.list_array_to_matrix(tiles["bands"])
        odd_sketches = arrays.list_array_to_matrix(tiles["odd"])
        tile_start = np.searchsorted(tile, tile)
        tile_end = np.searchsorted(tile, tile, side="right")
        left_offsets = arrays.lengths_to_offsets(side == _LEFT)
        first_right = tile_start + left_offsets[tile_end] - left_offsets[tile_start]
        first_candidate = np.choose(
            side, [first_right, tile_end, np.arange(1, len(tile) + 1)]
        )
        min_size = -(-size * self.threshold.numerator // self.threshold.denominator)
        min_estimate = self.sketcher.least_estimate(float(self.threshold))
        for a, b in arrays.expand_ranges(first_candidate, tile_end, _PAIR_BATCH_SIZE):
            is_candidate = (
                (label[a] != label[b])
                & (size[a] >= min_size[b])
                & (size[b] >= min_size[a])
            )
            a, b = a[is_candidate], b[is_candidate]
            estimates = self.sketcher.estimate(
                odd_sketches.take(a, axis=0), odd_sketches.take(b, axis=0)
            )
            similar_indices = np.flatnonzero(estimates >= min_estimate)
            ranked_indices = similar_indices[np.argsort(-estimates[similar_indices])]
            a, b = a[ranked_indices], b[ranked_indices]
            should_emit = (band[a] == _ANY_BAND) | (
                (bands[a] == bands[b]).argmax(axis=1) == band[a]
            )
            yield a[should_emit], b[should_emit]

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the rows that have a candidate match in their tile."""
        for tiles in arrays.rebatch_by_key(batches, "tile"):
            has_candidate = np.zeros(len(tiles), bool)
            for a, b in self._likely_pairs(tiles):
                has_candidate[a] = has_candidate[b] = True
            yield tiles.filter(has_candidate)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs on their full shingle sets and yield the edges of each tile's spanning forest."""
        for tiles in arrays.rebatch_by_key(batches, "tile"):
            a, b = (
                np.array(list(self._spanning_links(tiles)), np.int64).reshape(-1, 2).T
            )
            yield pa.record_batch(
                {"a": tiles["node"].take(a), "b": tiles["node"].take(b)}
            )

    def _spanning_links(self, tiles: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        row_shingles = []
        for _, texts in arrays.iter_text_slices(tiles["bytes"]):
            shingles, offsets = self._sets(texts)
            row_shingles += np.split(shingles, offsets[1:-1])
        first_rows = {}
        group_keys = zip(tiles["tile"].to_pylist(), tiles["label"].to_pylist())
        parent = [first_rows.setdefault(key, row) for row, key in enumerate(group_keys)]

        def find_root(row: int) -> int:
            while parent[row] != row:
                parent[row] = parent[parent[row]]
                row = parent[row]
            return row

        for left_rows, right_rows in self._likely_pairs(tiles):
            for a, b in zip(left_rows.tolist(), right_rows.tolist()):
                if find_root(a) != find_root(b) and self._similar(
                    row_shingles[a], row_shingles[b]
                ):
                    parent[find_root(b)] = find_root(a)
                    yield a, b

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        combined = np.concatenate([left, right])
        combined.sort()
        n_common = np.count_nonzero(combined[1:] == combined[:-1])
        return (
            n_common * self.threshold.denominator
            >= (len(combined) - n_common) * self.threshold.numerator
        )


@dataclass(frozen=True)
class _ComponentSearch:
    """DataFrame logic to find the connected components of sketched nodes."""

    matcher: _Matcher
    block_shingles: int
    store: Materialiser

    def groups(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``group`` of every ``node`` that shares a bucket with another node."""
        members = self._bucket_members(nodes)
        ranks = self.store(
            members.groupBy("node").agg(
                *named(rank="struct(sum(bucket_size) AS collisions, node)")
            )
        )
        hubs = self.store(
            members.join(ranks, "node")
            .groupBy("bucket")
            .agg(*named(hub="max(rank).node"))
        )
        non_hubs = self.store(members.join(hubs, "bucket").filter("node <> hub"))
        candidates = (
            nodes.join(ranks, "node", "semi")
            .join(texts, list(ROW_KEY))
            .dropDuplicates(list(ROW_KEY))
        )
        candidates = self.store(
            candidates.select("node", "n_shingles", "bands", "odd", "bytes")
        )

        hub_edges = self._links(self._hub_tiles(non_hubs), candidates)
        hub_ranks = hub_edges.join(ranks.toDF("a", "rank"), "a").selectExpr(
            "b AS node", "rank"
        )
        labels = self.store(
            ranks.union(hub_ranks).groupBy("node").agg(*named(label="max(rank).node"))
        )
        remaining_edges = self._links(
            self._remaining_tiles(non_hubs, labels, candidates), candidates
        )

        edges = (
            hub_edges.union(remaining_edges)
            .join(labels.toDF("a", "from"), "a")
            .join(labels.toDF("b", "to"), "b")
        )
        label_edges = self.store(
            edges.select("from", "to").toDF("a", "b").filter("a <> b").distinct()
        )
        components = connected_components(label_edges).selectExpr(
            "node AS label", "component"
        )
        return labels.join(components, "label", "left").selectExpr(
            "node", "coalesce(component, label) AS group"
        )

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        weight = f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight"
        banded = nodes.selectExpr("node", weight, "posexplode(bands) AS (band, bucket)")
        bucket_sizes = self.store(
            banded.groupBy("bucket")
            .agg(*named(bucket_size="count(*)"))
            .filter("bucket_size > 1")
        )
        return self.store(banded.join(bucket_sizes, "bucket"))

    def _blocks(self, condition: str = "true") -> str:
        return f"int(ceil(sum(if({condition}, weight, 0)) / {self.block_shingles}))"

    def _hub_tiles(self, non_hubs: DataFrame) -> DataFrame:
        """Build tiles that pair each hub with blocks of the other nodes in its buckets."""
        non_hubs = self.store(non_hubs.select("hub", "node", "weight").distinct())
        blocks = self.store(non_hubs.groupBy("hub").agg(*named(blocks=self._blocks())))
        hubs = blocks.selectExpr(
            "hub",
            "explode(sequence(0, blocks - 1)) AS block",
            f"{_LEFT} AS side",
            "hub AS node",
        )
        members = non_hubs.join(blocks, "hub").selectExpr(
            "hub", "int(pmod(xxhash64(node), blocks))", str(_RIGHT), "node"
        )
        tile = "xxhash64(hub, block) AS tile"
        return hubs.union(members).selectExpr(
            tile, "side", f"{_ANY_BAND} AS band", "node", "node AS label"
        )

    def _remaining_tiles(
        self, non_hubs: DataFrame, labels: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Build tiles that pair each block of unmatched nodes with itself and all later blocks in its bucket.

        A node is unmatched (``stray``) if its label differs from its hub's.
        """
        non_hubs = non_hubs.join(labels, "node").join(
            labels.toDF("hub", "hub_label"), "hub"
        )
        non_hubs = self.store(
            non_hubs.withColumns(expr_columns(stray="label <> hub_label")).drop(
                "hub", "hub_label"
            )
        )
        blocks = self._open_buckets(non_hubs)
        large_buckets = blocks.filter(f"strays + settled > {_FEW_BLOCKS}")
        if not large_buckets.isEmpty():
            pruned = self._able_to_link(
                non_hubs.join(large_buckets, "bucket", "semi"), nodes
            )
            non_hubs = self.store(
                non_hubs.join(large_buckets, "bucket", "anti").unionByName(pruned)
            )
            blocks = self._open_buckets(non_hubs)
        block = "int(if(stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), settled)))"
        assigned = non_hubs.join(blocks, "bucket").withColumns(
            expr_columns(block=block)
        )
        paired = assigned.withColumns(
            expr_columns(
                other="explode(sequence(0, strays + if(stray, settled, 0) - 1))"
            )
        )
        tile = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
        side = f"CASE WHEN block < other THEN {_LEFT} WHEN block > other THEN {_RIGHT} ELSE {_WITHIN} END AS side"
        return paired.selectExpr(tile, side, "band", "node", "label")

    def _open_buckets(self, non_hubs: DataFrame) -> DataFrame:
        """Return unresolved buckets with block counts for unmatched (``strays``) and matched (``settled``) nodes."""
        counts = named(strays=self._blocks("stray"), settled=self._blocks("NOT stray"))
        return self.store(
            non_hubs.groupBy("bucket")
            .agg(*counts, *named(mixed=_HAS_MULTIPLE_LABELS))
            .filter("mixed")
        )

    def _able_to_link(self, bucket_members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Prune complete buckets to the members that could reach the threshold with a member of another label.

        The bound never drops a true match: an intersection contains only shingles that occur under multiple
        labels, and a union contains at least one node's full set plus the other node's unshared shingles.
        """
        matcher = self.matcher

        @F.arrow_udf("array<bigint>")
        def shingles_udf(texts: pa.Array) -> pa.Array:
            return matcher.shingles(texts)

        labelled = nodes.join(bucket_members.select("node", "label").distinct(), "node")
        exploded = self.store(
            labelled.select(
                "node",
                "label",
                "n_shingles",
                F.explode(shingles_udf("bytes")).alias("shingle"),
            )
        )
        common_shingles = (
            exploded.groupBy("shingle")
            .agg(*named(is_common=_HAS_MULTIPLE_LABELS))
            .filter("is_common")
        )
        flagged = Lookup(self.store(common_shingles)).join(exploded, ["shingle"])
        counts = self.store(
            flagged.groupBy("node", "n_shingles").agg(
                *named(n_common="count(is_common)")
            )
        )
        with_counts = bucket_members.join(counts, "node")
        min_unshared = self.store(
            with_counts.groupBy("bucket").agg(
                *named(least_own="min(n_shingles - n_common)")
            )
        )
        threshold = matcher.threshold
        can_match = f"n_common * {threshold.denominator} >= (n_shingles + least_own) * {threshold.numerator}"
        return (
            with_counts.join(min_unshared, "bucket")
            .filter(can_match)
            .select(bucket_members.columns)
        )

    def _links(self, tiles: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the verified edges ``(a, b)`` of the tiles. In a two-sided tile, ``a`` is the left node."""

        def partition_by_tile(df: DataFrame) -> DataFrame:
            return df.repartition("tile").sortWithinPartitions("tile", "side")

        sketched = tiles.join(nodes.drop("bytes"), "node")
        candidates = partition_by_tile(sketched).mapInArrow(
            self.matcher.screen, sketched.schema
        )
        with_texts = candidates.join(nodes.select("node", "bytes"), "node")
        return self.store(
            partition_by_tile(with_texts).mapInArrow(
                self.matcher.confirm, "a bigint, b bigint"
            )
        )


@dataclass(frozen=True)
class NearDuplicates:
    """Groups documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than ``shingle_words`` forms
    a single shingle. Null or blank text has no shingles and matches nothing. Long texts are not truncated.
    Duplicate rows and null or duplicate ids are allowed: each row is compared by its own text. Other columns are
    never read, and empty input produces empty output. ``block_shingles`` limits memory per task and does not
    affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 500_000
    id_column: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )

    def label(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for every row.

        The component id is the smallest id in the connected component, and is null only if all its ids are null.
        ``kept`` is true for rows whose id equals the component id (null-safe).
        """
        row_id, first_id = F.col("id"), F.col("first.id")
        return self._with_first_of_group(docs).select(
            row_id.alias(self.id_column),
            "n_shingles",
            first_id.alias("component_id"),
            row_id.eqNullSafe(first_id).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group, choosing one with the smallest id and preserving all columns."""
        is_first = " AND ".join(
            f"{key_column} = first.{key_column}" for key_column in ROW_KEY
        )
        first_rows = self._with_first_of_group(docs).filter(is_first)
        return dedupe_by_row_key(docs, row_key(self.id_column, self.text), first_rows)

    def _with_first_of_group(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``id`` and ``n_shingles``, with the id and key of its group's ``first`` row."""
        matcher = _Matcher(
            self.shingle_words,
            Fraction(str(self.threshold)),
            Sketcher.for_similarity(self.threshold),
        )

        @F.arrow_udf(
            "n_shingles bigint, set_hash binary, bands array<bigint>, odd array<bigint>"
        )
        def sketch_udf(texts: pa.Array) -> pa.Array:
            return matcher.sketch(texts)

        key_cols = row_key(self.id_column, self.text)
        texts = docs.select(
            *key_cols,
            F.col(self.id_column).alias("id"),
            to_utf8_bytes(self.text).alias("bytes"),
        )
        sketched = texts.withColumns(
            {"sketch": sketch_udf("bytes"), "node": F.monotonically_increasing_id()}
        )
        sort_key = f"struct(id IS NULL AS unnamed, id, {', '.join(ROW_KEY)})"
        with workspace(docs.sparkSession, "near-duplicates") as store:
            rows = store(sketched.select(*ROW_KEY, "id", "node", "sketch.*"))
            non_empty = rows.filter("n_shingles > 0")
            distinct_sets = store(
                non_empty.groupBy("set_hash").agg(
                    *named(node="min(node)", first=f"min({sort_key})")
                )
            )
            search = _ComponentSearch(matcher, self.block_shingles, store)
            groups = search.groups(
                rows.join(distinct_sets, "node", "semi"), texts.drop("id")
            )

            distinct_sets = store(
                distinct_sets.join(groups, "node", "left").withColumns(
                    expr_columns(group="coalesce(group, node)")
                )
            )
            first_rows = store(
                distinct_sets.groupBy("group").agg(*named(first="min(first)"))
            )
            grouped = non_empty.join(
                distinct_sets.select("set_hash", "group").join(first_rows, "group"),
                "set_hash",
            )
            blank_rows = rows.filter("n_shingles = 0").withColumns(
                expr_columns(first=sort_key)
            )
            columns = [*ROW_KEY, "id", "n_shingles", "first"]
            return materialise(
                grouped.select(columns).union(blank_rows.select(columns))
            )
