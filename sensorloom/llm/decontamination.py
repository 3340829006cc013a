"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items are fingerprinted with the minimum hash of every w consecutive k-grams. Any shared
span of k + w - 1 words contains w such k-grams, so both sides select the same fingerprint. The fingerprints are
joined, and each hit is extended word by word to the surrounding shared span. No matching window is missed, and
the search only needs to scan the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import named
from sensorloom.llm import arrays
from sensorloom.llm.frames import (
    ROW_KEY,
    temp_column_name,
    join_by_row_key,
    filter_preserving_columns,
    row_key,
    total_span_length,
    materialise,
    to_utf8_bytes,
    with_struct_fields,
    workspace,
)
from sensorloom.llm.words import SPLIT_ON_PUNCTUATION, Words, ngram_hashes, split_words

_HIT_BATCH_SIZE = 1 << 18
_FILTER_BITS = 20
_ITEM_OVERHEAD_BYTES = 64


def winnow(words: Words, guarantee_threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes. Equal spans of ``guarantee_threshold`` words share a fingerprint."""
    ngram_size = guarantee_threshold // 2 + 1
    hashes = ngram_hashes(words.hashes, ngram_size)
    positions = arrays.sliding_argmin(hashes, guarantee_threshold - ngram_size + 1)
    positions = positions[arrays.mark_group_starts(positions)]
    return positions, hashes[positions]


class _FingerprintIndex:
    """Sorted fingerprints of items with the same guarantee threshold. A bitmap prefilter rejects most probes."""

    def __init__(
        self, items: Words, item_thresholds: np.ndarray, guarantee_threshold: int
    ):
        positions, fingerprints = winnow(items, guarantee_threshold)
        in_tier = (
            item_thresholds[arrays.find_item_indices(items.offsets, positions)]
            == guarantee_threshold
        )
        order = np.argsort(fingerprints[in_tier])
        self.guarantee = guarantee_threshold
        self.positions = positions[in_tier][order]
        self.values = fingerprints[in_tier][order]
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[self._slots(self.values)] = True

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.int64) & (1 << _FILTER_BITS) - 1

    def join(self, docs: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document positions, item positions) with matching fingerprints."""
        positions, fingerprints = winnow(docs, self.guarantee)
        is_candidate = self.may_hold[self._slots(fingerprints)]
        positions = positions[is_candidate]
        fingerprints = fingerprints[is_candidate]
        match_ranges = np.searchsorted(self.values, fingerprints), np.searchsorted(
            self.values, fingerprints, side="right"
        )
        for probe_idx, entry_idx in arrays.expand_ranges(
            *match_ranges, _HIT_BATCH_SIZE
        ):
            yield positions[probe_idx], self.positions[entry_idx]


class _BenchmarkIndex:
    """Search index over one block of benchmark items.

    Items shorter than a window use their length, rounded down to a power of two, as the guarantee threshold.
    """

    def __init__(self, items: pa.Table, window_words: int):
        self.ids = items["id"].combine_chunks()
        self.words = split_words(items["bytes"].to_pylist(), SPLIT_ON_PUNCTUATION)
        self.window_words = window_words
        self.windows = np.minimum(self.words.counts, window_words)
        powers_of_two = 1 << np.log2(np.maximum(self.windows, 1)).astype(np.int64)
        thresholds = np.where(
            self.windows == window_words,
            window_words,
            np.minimum(powers_of_two, self.windows),
        )
        self.tiers = [
            _FingerprintIndex(self.words, thresholds, threshold)
            for threshold in set(thresholds.tolist()) - {0}
        ]

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the word count, matched word spans and matching item ids for each text."""
        docs = split_words(texts, SPLIT_ON_PUNCTUATION)
        empty = np.empty(0, np.int64)
        spans = (empty, empty, empty)
        doc_item_pairs = empty
        for tier in self.tiers:
            for doc_pos, item_pos in tier.join(docs):
                doc_idx, item_idx, starts, ends = self._extend(docs, doc_pos, item_pos)
                spans = arrays.merge_spans(
                    *map(np.concatenate, zip(spans, (doc_idx, starts, ends)))
                )
                doc_item_pairs = np.union1d(doc_item_pairs, doc_idx << 32 | item_idx)
        return arrays.to_struct_array(
            n_words=docs.counts,
            spans=arrays.group_into_lists(
                spans[0],
                arrays.to_struct_array(start=spans[1], end=spans[2]),
                len(texts),
            ),
            items=arrays.group_into_lists(
                doc_item_pairs >> 32,
                self.ids.take(doc_item_pairs & 0xFFFFFFFF),
                len(texts),
            ),
        )

    def _extend(
        self, docs: Words, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, item index and span of each hit that extends to a full window.

        Extending by one window in each direction is enough, since every further window has its own hit.
        """
        doc_idx = arrays.find_item_indices(docs.offsets, doc_pos)
        item_idx = arrays.find_item_indices(self.words.offsets, item_pos)

        def count_matching_words(limits: np.ndarray, distances: range) -> np.ndarray:
            counts = np.zeros(len(limits), np.int64)
            active = np.arange(len(limits))
            for distance in distances:
                active = active[counts[active] < limits[active]]
                active = active[
                    docs.hashes[doc_pos[active] + distance]
                    == self.words.hashes[item_pos[active] + distance]
                ]
                counts[active] += 1
            return counts

        word_idx = doc_pos - docs.offsets[doc_idx]
        max_forward = np.minimum(
            docs.offsets[doc_idx + 1] - doc_pos,
            self.words.offsets[item_idx + 1] - item_pos,
        )
        n_forward = count_matching_words(max_forward, range(self.window_words))
        n_backward = count_matching_words(
            np.minimum(word_idx, item_pos - self.words.offsets[item_idx]),
            range(-1, -self.window_words, -1),
        )
        is_match = n_backward + n_forward >= self.windows[item_idx]
        return (
            doc_idx[is_match],
            item_idx[is_match],
            (word_idx - n_backward)[is_match],
            (word_idx + n_forward)[is_match],
        )


def _merge_block_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    word_counts = arrays.map_slices(
        lambda batch: pa.array(split_words(batch, SPLIT_ON_PUNCTUATION).counts), texts
    )
    return arrays.to_struct_array(
        n_words=word_counts, spans=arrays.merge_span_lists(spans)
    )


@dataclass(frozen=True)
class Decontaminator:
    """Flags word spans in documents that match a window of a benchmark item.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Words are split
    on non-alphanumeric ASCII characters, and only A-Z is lowercased. Null and empty texts have no words: such
    documents are clean, and such items match nothing. Long texts are not truncated. Each document row is
    evaluated independently, regardless of its id. Items that share an id are reported as one, and items with a
    null id still match but are not listed. An empty benchmark leaves every document clean, and an empty corpus
    produces no rows.

    The benchmark's size is computed up front. It is shipped to the tasks in blocks of about ``block_bytes``,
    and each additional block costs another scan of the documents.
    """

    window_words: int = 13
    least_share: float = 0.05
    block_bytes: int = 16 << 20
    id_column: str = "doc_id"
    text: str = "text"
    item_id_column: str = "item_id"
    item_text: str = "text"

    def __post_init__(self):
        if self.window_words < 1 or self.block_bytes < 1:
            raise ValueError("window_words and block_bytes must be at least 1")

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add or replace the ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` columns.

        Spans are half-open ranges of word indices. A document is contaminated if at least one word matches
        and the fraction of matched words is at least ``least_share``.
        """
        items = benchmark.select(
            F.col(self.item_id_column).alias("id"),
            to_utf8_bytes(self.item_text).alias("bytes"),
        ).distinct()
        benchmark_bytes = (
            items.selectExpr(f"sum({_ITEM_OVERHEAD_BYTES} + length(bytes))").first()[0]
            or 0
        )
        result_column = temp_column_name()
        if benchmark_bytes <= self.block_bytes:
            docs_with_matches = docs.withColumn(result_column, self._search(items))
        else:
            docs_with_matches = self._search_in_blocks(
                docs, items, -(-benchmark_bytes // self.block_bytes), result_column
            )

        matches = F.col(result_column)
        min_fraction = Fraction(str(self.least_share))
        n_hit = total_span_length(matches["spans"])
        is_contaminated = (n_hit > 0) & (
            n_hit * min_fraction.denominator
            >= matches["n_words"] * min_fraction.numerator
        )
        result = F.struct(
            matches["n_words"].alias("n_words"),
            matches["spans"].alias("hit_spans"),
            n_hit.alias("n_hit"),
            F.sort_array(F.array_distinct(F.array_compact(matches["items"]))).alias(
                "item_ids"
            ),
            is_contaminated.alias("contaminated"),
        )
        return with_struct_fields(docs_with_matches, result).drop(result_column)

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out contaminated rows and return the rest unchanged."""
        required_columns = [self.id_column, self.text]
        return filter_preserving_columns(
            docs,
            required_columns,
            lambda df: self.mark(df, benchmark).filter("NOT contaminated"),
        )

    def _search(self, items: DataFrame) -> Column:
        index = _BenchmarkIndex(items.toArrow(), self.window_words)
        id_type = items.schema["id"].dataType.simpleString()

        @F.arrow_udf(
            f"n_words bigint, spans {arrays.SPANS_TYPE}, items array<{id_type}>"
        )
        def search(texts: pa.Array) -> pa.Array:
            return arrays.map_slices(index.search, texts)

        return search(to_utf8_bytes(self.text))

    def _search_in_blocks(
        self, docs: DataFrame, items: DataFrame, n_blocks: int, result_column: str
    ) -> DataFrame:
        join_key = row_key(self.id_column, self.text)
        with workspace(docs.sparkSession, "decontamination") as materialise_temp:
            items = materialise_temp(items)
            blocks = (
                items.filter(f"pmod(xxhash64(id, bytes), {n_blocks}) = {block_idx}")
                for block_idx in range(n_blocks)
            )
            hits = [
                materialise_temp(
                    docs.select(*join_key, self._search(block).alias("found"))
                )
                for block in blocks
            ]
            agg_exprs = named(
                spans="flatten(collect_set(found.spans))",
                items="flatten(collect_set(found.items))",
            )
            hits = materialise(
                reduce(DataFrame.union, hits)
                .filter("size(found.spans) > 0")
                .groupBy(*ROW_KEY)
                .agg(*agg_exprs)
            )
        matches = F.col(result_column)
        merged = F.arrow_udf(
            _merge_block_spans, f"n_words bigint, spans {arrays.SPANS_TYPE}"
        )(to_utf8_bytes(self.text), matches["spans"])
        merged = merged.withField("items", F.coalesce(matches["items"], F.array()))
        return join_by_row_key(docs, join_key, hits, result_column).withColumn(
            result_column, merged
        )
