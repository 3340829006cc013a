"""A ranked byte-pair encoding (BPE) vocabulary with vectorised encoding and decoding."""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sensorloom.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max
_MAX_ROW_WIDTH = 48


class Vocabulary:
    """A BPE vocabulary in which a token's rank is its id. The lowest-ranked adjacent pair is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)
        self._merged_bytes = self._merge(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a file with one base64 token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Encode each list of pre-tokens as token ids. Each distinct pre-token is encoded only once."""
        flat = pieces.flatten().dictionary_encode()
        ids = self._encode_distinct(flat.dictionary.cast(pa.binary())).take(
            flat.indices
        )
        return arrays.to_list_array(
            ids.offsets.to_numpy()[arrays.lengths_to_offsets(pieces.value_lengths())],
            ids.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. A null list gives empty bytes; an unknown id raises an error."""
        flat = ids.flatten()
        tokens = self._tokens.take(flat)
        if tokens.null_count > flat.null_count:
            raise IndexError("an id is not in the vocabulary")
        _, token_offsets, data = tokens.buffers()
        offsets = np.frombuffer(token_offsets, np.int32)[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0))
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), data]
        )

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id of each pair, or ``_NO_MERGE`` if there is none."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _encode_distinct(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode distinct pre-tokens. An exact vocabulary match is one token, even if no merge order produces it."""
        exact_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = np.where(exact_ids < 0, pc.binary_length(pieces), 0)
        results = [
            (np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0, None]),
            *self._merge_rows(pieces, lengths),
        ]
        for long_idx in np.flatnonzero(lengths > _MAX_ROW_WIDTH):
            results.append(
                ([long_idx], np.array([self._merge_long(pieces[long_idx].as_py())]))
            )

        counts = np.zeros(len(pieces), np.int64)
        for rows, matrix in results:
            counts[rows] = matrix.shape[1]
        offsets = arrays.lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for rows, matrix in results:
            ids[offsets[rows, None] + np.arange(matrix.shape[1])] = matrix
        return arrays.to_list_array(offsets, ids)

    def _merge_rows(
        self, pieces: pa.BinaryArray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to short pre-tokens, held as rows of a matrix that shrinks by one column per step.

        A pre-token is added when the matrix width equals its length. Its index and token ids are yielded once
        no merge applies. ``merges`` holds the merged token id of each adjacent pair.
        """
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int32)
        data = np.frombuffer(data, np.uint8)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, _MAX_ROW_WIDTH), np.int32)
        merges = ids[:, 1:]
        for width in range(_MAX_ROW_WIDTH, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_bytes = data[offsets[new_rows, None] + np.arange(width)].astype(np.intp)
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate([ids, self._byte_ids[new_bytes]])
            merges = np.concatenate(
                [merges, self._merged_bytes[new_bytes[:, :-1] << 8 | new_bytes[:, 1:]]]
            )

            merge_pos = merges.argmin(axis=1)
            row_indices = np.arange(len(rows))
            merged_ids = merges[row_indices, merge_pos]
            can_merge = merged_ids != _NO_MERGE
            yield rows[~can_merge], ids[~can_merge]

            keep_mask = np.repeat(can_merge[:, None], width, axis=1)
            keep_mask[row_indices, merge_pos] = False
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = merged_ids[can_merge]
            ids = ids[keep_mask].reshape(len(rows), width - 1)
            merges = merges[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            ids[np.arange(len(rows)), merge_pos] = merged_ids
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((0 <= pair_pos) & (pair_pos < width - 2))
                merges[row, pair_pos[row]] = self._merge(
                    ids[row, pair_pos[row]], ids[row, pair_pos[row] + 1]
                )
        yield rows, ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one long pre-token, using a heap to run in O(n log n) time."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(
                    heap, (self._ranks[piece[start:end]], start, middle, end)
                )

        for middle in range(1, len(piece)):
            push_candidate(middle - 1, middle, middle + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), start, end)
                push_candidate(start, end, end_by_start.get(end))
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]
