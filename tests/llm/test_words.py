"""Compare the vectorised text helpers with pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import arrays
from sensorloom.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    shingle_sets,
    split_words,
)

PARTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "\0",
        "é",
        "É",
        " ",
        "\n",
        "\v",
        "\x1c",
        "\xa0",
        "_",
        "x" * 8,
        "y" * 31,
    ]
)
TEXTS = st.lists(
    st.lists(PARTS, max_size=30).map(lambda parts: "".join(parts).encode()), max_size=6
)
TOKENIZER_RULES = [
    (SPLIT_ON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
    (SPLIT_ON_PUNCTUATION, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@settings(deadline=None)
@given(TEXTS, st.sampled_from(TOKENIZER_RULES))
def test_hashes_are_equal_iff_words_are_equal(texts, rule):
    expected = [re.findall(rule[1], text.lower()) for text in texts]
    words = split_words(texts, rule[0])
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, size):
    tokenized = [text.lower().split() for text in texts]
    expected = [
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        - {()}
        for words in tokenized
    ]
    shingles, offsets = shingle_sets(split_words(texts, SPLIT_ON_WHITESPACE), size)
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert len(set(shingles)) == len(set().union(*expected))


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 11))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [values[i : i + width] for i in range(len(values) - width + 1)]
    actual = arrays.sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width)
    assert actual.tolist() == [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]


def test_adjacent_and_overlapping_spans_merge_only_within_a_group():
    spans = np.array([(1, 5, 9), (0, 0, 9), (1, 0, 2), (1, 2, 3), (1, 6, 7)]).T
    assert np.array(arrays.merge_spans(*spans)).T.tolist() == [
        [0, 0, 9],
        [1, 0, 3],
        [1, 5, 9],
    ]


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3])
    ]
    assert [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ] == [[1], [2] * 4, [3]]
