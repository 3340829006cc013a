"""Test the suffix sorter against a naive sort, and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import jobs
from sensorloom.llm.repeats import remove_repeats, dedupe_substrings
from sensorloom.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_random_words,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts: list, min_length: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if window_counts[hash(data[start : start + min_length])] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def cuts(result_df) -> list[tuple[list, bytes]]:
    return [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for _, row in sorted(collect_by_id(result_df).items())
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=5), st.integers(1, 150)),
        min_size=1,
        max_size=4,
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = "".join(pattern * n_repeats for pattern, n_repeats in runs).encode()
    buckets = list(
        SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size=16)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_job_matches_brute_force(spark, data_dir, table):
    docs = table("documents")
    rows_by_id = collect_by_id(jobs.cut_repeated_passages(spark, data_dir))
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force([doc["text"] for doc in docs], 200), strict=True
    ):
        n_bytes = len(doc["text"].encode())
        assert rows_by_id[doc["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


@pytest.mark.parametrize("bucket_pieces", [10_000, 2])
def test_handles_boundaries_periodic_text_and_shared_boilerplate(spark, bucket_pieces):
    digits = "".join(random.Random(0).choices("0123456789", k=1000))
    at_threshold = digits[:200]
    below_threshold = digits[200:399]
    split_text = digits[400:700]
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"a{at_threshold}b",
        f"c{at_threshold}d",
        f"e{below_threshold}f",
        f"g{below_threshold}h",
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "z" * 200,
        "y" * 201,
        "ab" * 400 + generate_text(2, 60),
        "word " * 3000,
    ]
    texts += [
        long_text,
        long_text[-900:] + long_text[:700],
        replace_random_words(generate_text(3, 900), 1, 9),
        generate_text(3, 900),
    ]
    texts += [
        f"{generate_text(10 + seed, seed % 40)} {generate_text(4, 60)} {generate_text(99 + seed % 7, 30)}"
        for seed in range(60)
    ]
    assert cuts(
        remove_repeats(documents(spark, texts), bucket_pieces=bucket_pieces)
    ) == brute_force(texts, 200)


@pytest.mark.parametrize(("length", "bucket_pieces"), [(16, 10_000), (21, 3)])
def test_removes_random_repeats_in_small_alphabet(spark, length, bucket_pieces):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("\0a", [1, 2], k=rng.randint(0, 150))) for _ in range(80)
    ]
    result_df = remove_repeats(
        documents(spark, texts), length, bucket_pieces=bucket_pieces
    )
    assert cuts(result_df) == brute_force(texts, length)


def test_handles_duplicate_rows_null_ids_and_split_utf8_characters(spark):
    duplicate_text = generate_text(1, 60)
    shared_prefix = generate_text(2, 60)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "own"),
        (None, f"{shared_prefix}é first"),
        (None, f"{shared_prefix}è second"),
    ]
    rows += [(2, None), (3, " ")]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept_bytes")
    deduped_df = dedupe_substrings(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [
        (row.doc_id, row.text)
        for row in deduped_df.collect()
        if kept_clashing_columns(row)
    ]
    assert sorted(actual, key=str) == [
        (1, "own"),
        (2, None),
        (3, " "),
        (None, " first"),
        (None, " second"),
    ]
    assert sum(map(kept_clashing_columns, remove_repeats(docs_df).collect())) == len(
        rows
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
