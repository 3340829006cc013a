"""Vectorised word tokenisation for batches of texts. Each word is represented by a 64-bit hash of its bytes."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from sensorloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_group_starts,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
)

_SPACE_BYTE = ord(" ")
_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes(
        _SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words(NamedTuple):
    """The words of a batch of texts. Text ``i`` corresponds to the slice ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Split UTF-8 texts into words using ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(_hash_words(data, starts, lengths), lengths, offsets)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words in vectorised 8-byte chunks. Long words are rare and are hashed individually."""
    chunks = sliding_uint64_view(data)
    hashes = (
        mix64(chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive words, ignoring text boundaries."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of each text as a flat array with per-text offsets.

    A text with fewer than ``size`` words has one shingle, and a text without words has none.
    """
    padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    ngrams = ngram_hashes(
        np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0), size
    )
    bounds = pairwise(lengths_to_offsets(words.counts + padding).tolist())
    per_text = [
        np.sort(ngrams[start : max(start, end - size + 1)]) for start, end in bounds
    ]
    shingles = np.concatenate([ngrams[:0], *per_text])
    offsets = lengths_to_offsets([len(part) for part in per_text])
    is_first = mark_group_starts(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
