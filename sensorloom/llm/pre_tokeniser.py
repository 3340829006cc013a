"""Vectorised pre-tokenisation for byte-pair encoding (BPE).

Whether a ``SPLIT_PATTERN`` match starts at a character depends only on a few neighbouring characters. All
boundaries can therefore be found by comparing shifted arrays, which is several times faster than a regex engine.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from sensorloom.llm import arrays

# The split pattern used by the common 50k byte-level vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_classes() -> np.ndarray:
    """Return the character class of every code point. Uses tiktoken because libraries differ in Unicode version."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            _code_points(bytes(encoding.encode_ordinary(all_chars)).decode())
        ] = char_class
    return char_classes


class PreTokeniser:
    """Finds the pre-token boundaries defined by ``SPLIT_PATTERN``."""

    def __init__(self):
        self._kinds = _character_classes()

    def starts(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the characters in the concatenated texts that start a pre-token."""
        code_points = _code_points("".join(texts))
        char_classes = self._kinds.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[arrays.lengths_to_offsets([len(text) for text in texts])] = True
        start_mask = (
            np.append(arrays.mark_group_starts(char_classes), True) | is_text_start
        )

        # A whitespace character directly before non-whitespace is its own pre-token; a space prefixes the next one.
        is_last_whitespace = (
            (char_classes[:-1] == _SPACE) & start_mask[1:-1] & ~is_text_start[1:-1]
        )
        start_mask[:-2] |= is_last_whitespace
        start_mask[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & start_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            start_mask[matches + 1] = False
            start_mask[matches + 1 + len(suffix)] = True
        return start_mask[:-1]


def split_at_offsets(texts: Sequence[str], start_mask: np.ndarray) -> pa.ListArray:
    """Split each text into UTF-8 byte strings, starting a new one at each character set in ``start_mask``."""
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    is_piece_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    is_piece_start[is_piece_start.copy()] = start_mask
    offsets = np.flatnonzero(np.append(is_piece_start, True))
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return arrays.to_list_array(
        np.searchsorted(
            offsets, arrays.lengths_to_offsets([len(text) for text in encoded])
        ),
        pieces,
    )
