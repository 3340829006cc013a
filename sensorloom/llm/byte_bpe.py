"""Byte-level BPE over full texts, with long texts distributed across tasks as overlapping chunks.

A chunk starts at an arbitrary character, so its first pre-tokens may be wrong. However, the split pattern has no
lookbehind: once a chunk's scan reaches a boundary also found in the previous chunk, the two scans agree from
there on. That boundary is the *sync point*. Each chunk encodes the pre-tokens between its two sync points.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, named
from sensorloom.llm.frames import (
    ROW_KEY,
    temp_column_name,
    join_by_row_key,
    row_key,
    materialise,
)
from sensorloom.llm.pre_tokeniser import PreTokeniser, split_at_offsets
from sensorloom.llm.vocabulary import Vocabulary

_CHUNK_KEY = [*ROW_KEY, "number"]


class ByteBpe:
    """Byte-level BPE encoder and decoder. Chunk sizes affect how work is distributed, never the token ids."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_chars: int = 32_768,
        overlap_chars: int = 256,
    ):
        if not 8 <= overlap_chars <= chunk_chars:
            raise ValueError("overlap_chars must lie between 8 and chunk_chars")
        self.vocabulary = vocabulary
        self.pre_tokeniser = PreTokeniser()
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars

    def encode(
        self, docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add or replace the ``token_ids`` column. Special tokens are treated as ordinary text.

        Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded
        independently and without truncation, including duplicate rows and rows with duplicate or null ids.
        Empty input produces empty output. Texts of at most ``chunk_chars`` bytes are not shuffled. If a
        pre-token extends past an overlap, the text falls back to being encoded as a single chunk.
        """
        valid_text = F.make_valid_utf8(
            F.coalesce(F.col(text).cast("string"), F.lit(""))
        )
        is_long = F.coalesce(F.octet_length(text), F.lit(0)) > self.chunk_chars
        join_key = row_key(id_column, text)
        result_column = temp_column_name()

        @F.arrow_udf("array<int>")
        def encode_unchunked(texts: pa.Array) -> pa.Array:
            values = texts.to_pylist()
            return self.vocabulary.encode(
                split_at_offsets(values, self.pre_tokeniser.starts(values))
            )

        long_docs = docs.filter(is_long)
        long_docs = join_by_row_key(
            long_docs,
            join_key,
            self._encode_in_chunks(
                long_docs.select(*join_key, valid_text.alias("text"))
            ),
            result_column,
        )
        chunked_ids = F.col(result_column)["ids"]
        fallback_ids = encode_unchunked(
            F.when(chunked_ids.isNull(), valid_text).otherwise("")
        )
        long_docs = long_docs.withColumn(
            "token_ids", F.coalesce(chunked_ids, fallback_ids)
        ).drop(result_column)
        return (
            docs.filter(~is_long)
            .withColumn("token_ids", encode_unchunked(valid_text))
            .union(long_docs)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Null lists and null ids produce no bytes."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def decode_tokens(id_lists: pa.Array) -> pa.Array:
            return vocabulary.decode(id_lists)

        return decode_tokens(ids)

    def _encode_in_chunks(self, texts: DataFrame) -> DataFrame:
        """Encode each text in chunks and return its ``ids``, or null if any chunk fails to resynchronise."""

        @F.arrow_udf("array<int>")
        def encode_chunks(
            chunks: pa.Array, starts: pa.Array, ends: pa.Array
        ) -> pa.Array:
            bounds = (column.fill_null(0).to_pylist() for column in (starts, ends))
            return self.vocabulary.encode(
                pa.concat_arrays(map(self._pieces_between, chunks.to_pylist(), *bounds))
            )

        chunks = texts.mapInArrow(
            self._cut, "row_id bigint, text_hash bigint, number bigint, chunk string"
        )
        chunks = chunks.repartition(*_CHUNK_KEY).dropDuplicates(_CHUNK_KEY)
        chunks = materialise(
            chunks.withColumn("zones", self._boundaries_in_overlaps("chunk"))
        )

        over_clause = f"OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY number)"
        first_shared_boundary = (
            f"array_min(array_intersect(lag(zones.tail) {over_clause}, zones.head))"
        )
        sync_points = chunks.select(
            *_CHUNK_KEY, *named(start=f"if(number = 0, 0, {first_shared_boundary})")
        )
        sync_points = sync_points.withColumns(
            expr_columns(
                end=f"{self.chunk_chars} + lead(start, 1, {self.overlap_chars}) {over_clause}"
            )
        )

        encoded_chunks = chunks.join(sync_points.hint("merge"), _CHUNK_KEY).withColumn(
            "ids", encode_chunks("chunk", "start", "end")
        )
        ids_expr = "flatten(sort_array(collect_list(struct(number, ids))).ids)"
        return encoded_chunks.groupBy(*ROW_KEY).agg(
            *named(ids=f"if(count(start) = count(*), {ids_expr}, NULL)")
        )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row.pop("text")
                starts = range(
                    0, max(len(text) - self.overlap_chars, 1), self.chunk_chars
                )
                chunks = (
                    text[start : start + self.chunk_chars + self.overlap_chars]
                    for start in starts
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        row | {"number": i, "chunk": chunk}
                        for i, chunk in enumerate(chunks)
                    ]
                )

    def _boundaries_in_overlaps(self, chunk_column: str) -> Column:
        """Return the pre-token start offsets within each chunk's ``head`` and ``tail`` overlaps.

        Only the first half of each overlap is used. Beyond that, the end of the chunk may have truncated a match.
        """
        pre_tokeniser = self.pre_tokeniser
        tail_start = self.chunk_chars
        safe_chars = self.overlap_chars // 2

        def find_boundaries(text: str) -> dict[str, np.ndarray]:
            is_start = pre_tokeniser.starts([text])
            return {
                "head": np.flatnonzero(is_start[:safe_chars]),
                "tail": np.flatnonzero(is_start[tail_start : tail_start + safe_chars]),
            }

        @F.arrow_udf("head array<int>, tail array<int>")
        def pre_tokenise(chunks: pa.Array) -> pa.Array:
            result_type = pa.struct(
                {"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}
            )
            return pa.array(
                [find_boundaries(text) for text in chunks.to_pylist()], result_type
            )

        return pre_tokenise(chunk_column)

    def _pieces_between(self, chunk: str, start: int, end: int) -> pa.ListArray:
        return split_at_offsets(
            [chunk[start:end]], self.pre_tokeniser.starts([chunk])[start:end]
        )
