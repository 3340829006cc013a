"""Exact substring deduplication using a blockwise suffix array.

A suffix array of the whole corpus would be many times its size, and only adjacent suffixes with a common prefix
of ``length`` bytes matter. Suffixes are therefore bucketed by their *anchor* (minimiser): the substring with the
smallest hash in their first ``length`` bytes. Suffixes that share this prefix have the same anchor. Consecutive
suffixes usually share an anchor too, and are shuffled together as one *piece* of text.

1. Split the texts into pieces. A piece that is alone in its bucket cannot repeat, so its bytes are not fetched.
2. Fetch the bytes of each remaining distinct piece once, along with its occurrence count.
3. Sort each block of buckets (see ``suffix_array``) and compare adjacent suffixes. A bucket that is too large
   for a block is first split using longer anchors.
4. Join the duplicate suffixes back to their texts and remove the spans they cover.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import named, prevent_inlining
from sensorloom.functions.text import has_content, lenient_utf8
from sensorloom.llm import arrays
from sensorloom.llm.frames import (
    ROW_KEY,
    Materialiser,
    temp_column_name,
    join_by_row_key,
    row_key,
    materialise,
    to_utf8_bytes,
    with_struct_fields,
    workspace,
)
from sensorloom.llm.suffix_array import SuffixSorter

_PIECE_KEY = ["bucket", "piece"]
_OCCURRENCES_SCHEMA = """row_id bigint, text_hash bigint, bucket bigint, piece bigint,
    start int, n_suffixes int, anchor int, copies int"""
_RUNS_SCHEMA = "bucket bigint, piece bigint, first int, last int"
_SCAN_BYTES = 1 << 15
_SPLIT_FANOUT = 6


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


@dataclass(frozen=True)
class _RepeatSearch:
    length: int
    bucket_pieces: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor size in bytes: the largest power of two that is at most half of ``length``."""
        return 1 << (self.length // 2).bit_length() - 1

    @property
    def anchor_choices(self) -> int:
        """The number of possible anchor offsets within a suffix."""
        return self.length - self.anchor_bytes + 1

    def spans(self, texts: DataFrame, store: Materialiser) -> DataFrame:
        """Return the duplicate byte spans for each text that has any. Spans may overlap."""
        occurrences = store(
            texts.mapInArrow(self._cut_into_pieces, _OCCURRENCES_SCHEMA)
        )
        candidate_buckets = (
            occurrences.groupBy("bucket")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 1")
        )
        occurrences = store(
            occurrences.join(
                store(candidate_buckets.select("bucket")), "bucket", "semi"
            )
        )
        runs = self._repeated_suffixes(
            store(self._fetch(occurrences, texts)), self.anchor_choices, store
        )
        span_expr = f"""named_struct(
            'start', bigint(start + first), 'end', bigint(start + (copies - 1) * n_suffixes + last + {self.length}))"""
        return (
            occurrences.join(runs, _PIECE_KEY)
            .groupBy(*ROW_KEY)
            .agg(F.collect_set(F.expr(span_expr)).alias("spans"))
        )

    def _anchor_runs(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and anchor positions of each run of consecutive suffixes that share an anchor."""
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for base in range(0, len(data) - self.length + 1, _SCAN_BYTES):
            hashes = (
                arrays.sliding_uint64_view(
                    data[base : base + _SCAN_BYTES + self.length - 1]
                )
                * arrays.GOLDEN_RATIO_64
            )
            hashed_bytes = 8
            while hashed_bytes < self.anchor_bytes:
                hashes = (
                    (hashes[:-hashed_bytes] >> np.uint64(29)) ^ hashes[hashed_bytes:]
                ) * arrays.GOLDEN_RATIO_64
                hashed_bytes *= 2
            min_positions = arrays.sliding_argmin(hashes, self.anchor_choices)
            run_starts = np.flatnonzero(arrays.mark_group_starts(min_positions))
            starts.append(base + run_starts)
            anchors.append(base + min_positions[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        is_new_anchor = arrays.mark_group_starts(anchors)
        return starts[is_new_anchor], anchors[is_new_anchor]

    def _pieces_of(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each piece's text index and columns. Consecutive duplicates, as in "aaa...", count as ``copies``."""
        data = b"".join(texts)
        offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        starts, anchors = self._anchor_runs(data)
        text_indices = arrays.find_item_indices(offsets, anchors)
        ends = np.minimum(
            np.append(starts, len(data))[1:],
            offsets[text_indices + 1] - self.length + 1,
        )
        starts = np.maximum(starts, offsets[text_indices])
        text_indices, anchors, starts, ends = (
            column[starts < ends] for column in (text_indices, anchors, starts, ends)
        )
        piece_hashes = _hash_ranges(data, starts, ends + self.length - 1)
        group_starts = np.flatnonzero(
            arrays.mark_group_starts(text_indices, piece_hashes)
        )
        copies = np.diff(group_starts, append=len(piece_hashes))
        text_indices, anchors, starts, ends = (
            column[group_starts] for column in (text_indices, anchors, starts, ends)
        )
        return text_indices, {
            "bucket": _hash_ranges(data, anchors, anchors + self.anchor_bytes),
            "piece": piece_hashes[group_starts],
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "n_suffixes": (ends - starts).astype(np.int32),
            "anchor": (anchors - starts).astype(np.int32),
            "copies": copies.astype(np.int32),
        }

    def _cut_into_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in arrays.iter_text_slices(batch["bytes"]):
                text_indices, columns = self._pieces_of(texts)
                yield pa.record_batch(
                    {name: batch[name][rows].take(text_indices) for name in ROW_KEY}
                    | columns
                )

    def _fetch(self, occurrences: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each distinct piece with its bytes, read from one of its occurrences."""
        first_occurrence = F.min(
            F.struct(*ROW_KEY, "start", "n_suffixes", "anchor")
        ).alias("place")
        distinct_pieces = occurrences.groupBy(*_PIECE_KEY).agg(
            F.sum("copies").alias("copies"), first_occurrence
        )
        bytes_expr = (
            f"substring(bytes, start + 1, n_suffixes + {self.length - 1}) AS bytes"
        )
        joined = texts.join(
            distinct_pieces.select(*_PIECE_KEY, "copies", "place.*"), list(ROW_KEY)
        )
        return joined.selectExpr(*_PIECE_KEY, "anchor", "copies", bytes_expr)

    def _repeated_suffixes(
        self, pieces: DataFrame, n_offsets: int, store: Materialiser
    ) -> DataFrame:
        """Find runs of duplicate suffixes, as ``first`` and ``last`` offsets within each piece."""
        oversized_buckets = store(
            pieces.groupBy("bucket").count().filter(F.col("count") > self.bucket_pieces)
        )
        if oversized_buckets.isEmpty():
            return self._sort_buckets(pieces)
        n_part_offsets = -(-n_offsets // _SPLIT_FANOUT)
        parts = store(
            self._split(
                pieces.join(oversized_buckets, "bucket", "semi").distinct(),
                n_part_offsets,
            )
        )
        distinct_parts = parts.groupBy(*_PIECE_KEY, "anchor", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        part_runs = parts.join(
            self._repeated_suffixes(store(distinct_parts), n_part_offsets, store),
            _PIECE_KEY,
        )
        piece_runs = part_runs.selectExpr(
            "whole.*", "shift + first AS first", "shift + last AS last"
        )
        return self._sort_buckets(
            pieces.join(oversized_buckets, "bucket", "anti")
        ).unionByName(piece_runs)

    def _split(self, pieces: DataFrame, n_offsets: int) -> DataFrame:
        """Split pieces by suffix-to-anchor distance into parts of at most ``n_offsets`` suffixes.

        The bytes shared by all suffixes in a part become its anchor. It depends only on each suffix's own prefix,
        so matching suffixes stay in the same bucket. When ``n_offsets`` is 1, a bucket holds one distinct string.
        """
        last_suffix_expr = f"length(bytes) - {self.length}"
        bands = pieces.selectExpr(
            "*",
            f"posexplode(sequence(anchor, 0, -{n_offsets})) AS (band, longer_anchor)",
        )
        bands = bands.withColumn(
            "shift", F.expr(f"greatest(longer_anchor - {n_offsets - 1}, 0)")
        )
        anchor_expr = (
            f"substring(bytes, longer_anchor + 1, {self.length - n_offsets + 1})"
        )
        part_expr = f"substring(bytes, shift + 1, least(longer_anchor, {last_suffix_expr}) - shift + {self.length})"
        return bands.filter(f"shift <= {last_suffix_expr}").selectExpr(
            "struct(bucket, piece) AS whole",
            "shift",
            f"xxhash64(bucket, band, {anchor_expr}) AS bucket",
            f"xxhash64({part_expr}, longer_anchor - shift) AS piece",
            "longer_anchor - shift AS anchor",
            "copies",
            f"{part_expr} AS bytes",
        )

    def _sort_buckets(self, pieces: DataFrame) -> DataFrame:
        partitioned = (
            pieces.select(*_PIECE_KEY, "copies", "bytes")
            .repartition("bucket")
            .sortWithinPartitions(*_PIECE_KEY)
        )
        return partitioned.mapInArrow(
            lambda batches: map(
                self._sort_block, arrays.rebatch_by_key(batches, "bucket")
            ),
            _RUNS_SCHEMA,
        )

    def _sort_block(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Sort a block's suffixes and return the runs whose ``length``-byte prefixes occur twice or more, counting copies."""
        block = block.filter(
            arrays.mark_group_starts(*(block[name].to_numpy() for name in _PIECE_KEY))
        )
        pieces = block["bytes"].to_pylist()
        sizes = np.array([len(piece) for piece in pieces])
        offsets = arrays.lengths_to_offsets(sizes)
        n_suffixes = sizes - self.length + 1
        suffixes = np.arange(n_suffixes.sum()) + np.repeat(
            np.arange(len(pieces)) * (self.length - 1), n_suffixes
        )
        weights = np.repeat(
            np.minimum(block["copies"].to_numpy(), 2).astype(np.int8), sizes
        )

        sorter = SuffixSorter(b"".join(pieces))
        is_duplicate = np.zeros(offsets[-1], bool)
        for bucket in sorter.sorted_buckets(suffixes):
            group_ids = arrays.lengths_to_offsets(
                ~sorter.agree(bucket[:-1], bucket[1:], self.length)
            )
            is_duplicate[bucket] = (
                np.bincount(group_ids, weights[bucket])[group_ids] > 1
            )

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        piece_indices = arrays.find_item_indices(offsets, starts)
        runs = {
            "first": starts - offsets[piece_indices],
            "last": ends - 1 - offsets[piece_indices],
        }
        keys = {name: block[name].take(piece_indices) for name in _PIECE_KEY}
        return pa.record_batch(
            keys | {name: column.astype(np.int32) for name, column in runs.items()}
        )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    gaps = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(text)],
    )
    return b"".join(text[start:end] for start, end in gaps)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged_spans = arrays.merge_span_lists(spans)
    kept_bytes = pa.array(
        map(_remove_spans, texts.to_pylist(), merged_spans.to_pylist()), pa.binary()
    )
    return arrays.to_struct_array(removed_spans=merged_spans, kept_bytes=kept_bytes)


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    *,
    bucket_pieces: int = 10_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    Adds or replaces ``removed_spans`` (maximal half-open ranges of removed bytes) and ``kept_bytes`` (the remaining
    bytes). All occurrences are removed, including those within a single text, and matches never cross texts. A span
    boundary may split a multi-byte character. ``bucket_pieces`` limits task memory and does not affect the result.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are scanned in full.
    Duplicate rows count as separate occurrences. Ids may be null or non-unique. Empty input returns an empty DataFrame.
    """
    if length < 16 or bucket_pieces < 1:
        raise ValueError("length must be at least 16 and bucket_pieces at least 1")
    join_key = row_key(id_column, text)
    with workspace(docs.sparkSession, "repeats") as store:
        spans = materialise(
            _RepeatSearch(length, bucket_pieces).spans(
                docs.select(*join_key, to_utf8_bytes(text).alias("bytes")), store
            )
        )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, f"removed_spans {arrays.SPANS_TYPE}, kept_bytes binary"
    )
    match_column = temp_column_name()
    joined = join_by_row_key(docs, join_key, spans, match_column)
    return with_struct_fields(
        joined, remove_spans_udf(to_utf8_bytes(text), F.col(match_column)["spans"])
    ).drop(match_column)


def dedupe_substrings(
    docs: DataFrame, length: int = 200, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove duplicate substrings from the text column using ``remove_repeats``, leaving other columns unchanged.

    Partial UTF-8 characters left by a removal are dropped, as are rows whose text becomes empty or only whitespace.
    Texts with no duplicate substrings are preserved, even if null or blank.
    """
    row_column = temp_column_name()
    packed = docs.select(id_column, text, F.struct("*").alias(row_column))
    deduped = remove_repeats(packed, length, id_column=id_column, text=text)
    text_expr = f"if(size(removed_spans) = 0, NULL, {lenient_utf8('kept_bytes')})"
    filtered = deduped.select(
        row_column, *named(rest=prevent_inlining(text_expr))
    ).filter(f"rest IS NULL OR {has_content('rest')}")
    updated_row = F.col(row_column).withField(
        text, F.coalesce("rest", F.col(row_column)[text])
    )
    return filtered.select(updated_row.alias(row_column)).select(f"{row_column}.*")
