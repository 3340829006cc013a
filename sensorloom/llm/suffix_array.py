"""Blockwise suffix sorting with a difference cover (Kärkkäinen, Theoretical Computer Science 387, 2007).

Only suffixes whose position modulo the period is in the cover are ranked in advance. For any two positions, some
shift of less than one period puts both in the cover, so suffixes that match for a full period are ordered by two
ranks, however long their common prefix. The rest can thus be sorted bucket by bucket, using one bucket's memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sensorloom.llm.arrays import mark_group_starts, sliding_uint64_view

# A minimal difference cover: every residue modulo the period is the difference of two of these.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 1 << 13

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_COVERED_AFTER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_COMMON_STEP = (_COVERED_AFTER[:, None, :] & _COVERED_AFTER[None, :, :]).argmax(axis=2)


def _tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups of two or more."""
    return np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))


class SuffixSorter:
    """Sorts selected suffixes of a single text."""

    def __init__(self, text: bytes):
        self._size = len(text)
        padded = text + bytes(PERIOD)
        self._bytes = np.frombuffer(padded, np.uint8)
        self._leads = sliding_uint64_view(padded, ">")
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for these positions in buckets. Suffixes with equal 8-byte prefixes share a bucket."""
        prefixes = self._leads[suffixes].astype(np.uint64)
        order = np.argsort(prefixes)
        prefixes = prefixes[order]
        splitters = np.unique(
            np.searchsorted(prefixes, prefixes[bucket_size::bucket_size])
        )
        for bucket in filter(len, np.split(suffixes[order], splitters)):
            yield self._break_ties(*self._sort_by_first_period(bucket))

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares a ``length``-byte prefix. Requires 8 <= length <= suffix size."""
        is_match = self._leads[left + length - 8] == self._leads[right + length - 8]
        candidates = np.flatnonzero(is_match)
        prefixes = sliding_window_view(self._bytes, length)
        is_match[candidates] = (
            prefixes[left[candidates]] == prefixes[right[candidates]]
        ).all(axis=1)
        return is_match

    def _sort_by_first_period(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first ``PERIOD`` bytes, and a mask of where each prefix group starts."""
        prefixes = (
            sliding_window_view(self._bytes, PERIOD)[suffixes]
            .view(f"S{PERIOD}")
            .ravel()
        )
        order = np.argsort(prefixes, kind="stable")
        return suffixes[order], mark_group_starts(prefixes[order])

    def _rank_sample(self) -> np.ndarray:
        """Rank the difference cover sample by prefix doubling, which only needs the ranks of sampled suffixes."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        sample = sample[sample < self._size]
        sample, is_group_start = self._sort_by_first_period(
            sample[np.argsort(self._leads[sample].astype(np.uint64))]
        )
        ranks = np.empty(len(sample), np.int64)
        sample_indices = self._place_in_sample(sample)
        prefix_length = PERIOD
        while True:
            group_ids = np.cumsum(is_group_start)
            ranks[sample_indices] = group_ids
            tied = _tied_indices(is_group_start)
            if not tied.size:
                return ranks
            next_ranks = self._rank_at(ranks, sample[tied] + prefix_length)
            order = np.lexsort((next_ranks, group_ids[tied]))
            sample[tied], sample_indices[tied] = (
                sample[tied[order]],
                sample_indices[tied[order]],
            )
            is_group_start[tied] |= mark_group_starts(next_ranks[order])
            prefix_length *= 2

    @staticmethod
    def _place_in_sample(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        )

    def _rank_at(self, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the ranks of sampled positions. Ranks decrease past the text's end, so shorter suffixes sort first."""
        in_bounds_ranks = ranks.take(self._place_in_sample(positions), mode="clip")
        return np.where(positions < self._size, in_bounds_ranks, self._size - positions)

    def _break_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised quicksort over all tied groups, comparing each suffix with its pivot by sample ranks."""
        rng = np.random.default_rng(0)
        while (tied := _tied_indices(is_group_start)).size:
            members = suffixes[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_ids = np.cumsum(is_group_start[tied]) - 1
            pivots = members[
                rng.integers(group_starts, np.append(group_starts[1:], len(tied)))
            ][group_ids]
            shift = _COMMON_STEP[members % PERIOD, pivots % PERIOD]
            comparison = np.sign(
                self._rank_at(self._ranks, members + shift)
                - self._rank_at(self._ranks, pivots + shift)
            )
            order = np.argsort(3 * group_ids + comparison, kind="stable")
            suffixes[tied] = members[order]
            is_group_start[tied] |= mark_group_starts(comparison[order])
        return suffixes
