"""Text statistics that distinguish prose from low-quality text in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa

from sensorloom.llm import arrays
from sensorloom.llm.words import SPLIT_ON_WHITESPACE, shingle_sets, split_words

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "sentence_end": b".?",
    "pause": b",;:",
    "symbol": b"!#$%&*+<=>@[\\]^_`{|}~",
    "line_end": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            index
            for index, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "log_words",
    "log_word_length",
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    "short_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)


def _repeated_line_share(text: bytes) -> float:
    lines = text.split(b"\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)


def _compute_slice_statistics(texts: list[bytes]) -> np.ndarray:
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    n_words = np.maximum(words.counts, 1)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.lengths_to_offsets(values)[words.offsets]) / n_words

    def duplicate_ngram_fraction(ngram_size: int) -> np.ndarray:
        n_distinct = np.maximum(np.diff(shingle_sets(words, ngram_size)[1]), 1)
        return 1 - n_distinct / np.maximum(n_words - ngram_size + 1, 1)

    byte_classes = (
        np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8) for text in texts
    )
    counts = np.array(
        [
            np.bincount(class_ids, minlength=len(_BYTE_CLASSES) + 1)
            for class_ids in byte_classes
        ]
    )
    byte_fractions = counts[:, :-1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_over_words(words.lengths)),
            np.sqrt(byte_fractions),
            average_over_words(words.lengths <= _SHORT_WORD_BYTES),
            duplicate_ngram_fraction(1),
            duplicate_ngram_fraction(3),
            [_repeated_line_share(text) for text in texts],
        ]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per UTF-8 text. All values are finite, and zero for an empty text."""
    return np.vstack(
        [
            np.empty((0, len(STATISTICS))),
            *(
                _compute_slice_statistics(batch)
                for _, batch in arrays.iter_text_slices(texts)
            ),
        ]
    )
