"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from sensorloom.llm import jobs, near_duplicates
from sensorloom.llm.arrays import mix64
from sensorloom.llm.near_duplicates import NearDuplicates
from sensorloom.llm.odd_sketch import Sketcher
from tests.llm.support import (
    documents,
    replace_random_words,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts: dict, shingle_size: int) -> set:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingles[a] & shingles[b]) >= 4 * (min_size + max_size)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def test_job_matches_brute_force(spark, data_dir, table):
    expected = brute_force(
        {row["doc_id"]: row["text"] for row in table("documents")}, 4
    )
    assert (
        set(map(tuple, jobs.group_near_duplicates(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("block_shingles", [500_000, 4_000])
def test_handles_transitive_matches_large_groups_and_edge_cases(spark, block_shingles):
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 4))
    borderline = [
        replace_random_words(generate_text(2, 150), seed, 1 + seed % 5)
        for seed in range(80)
    ]
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, 8 + seed % 12)}"
        for seed in range(60)
    ]
    long_text = generate_text(4, 120_000)
    edge_cases = [
        None,
        None,
        "",
        " \n\t",
        "One Two",
        "one\ttwo ",
        "two one",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    texts = (
        chain[::-1]
        + borderline
        + boilerplate
        + edge_cases
        + [generate_text(5, 30)] * 20
    )
    result_df = NearDuplicates(4, block_shingles=block_shingles).label(
        documents(spark, texts)
    )
    assert set(map(tuple, result_df.collect())) == brute_force(
        dict(enumerate(texts)), 4
    )


def test_shared_boilerplate_does_not_cause_quadratic_work(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_duplicates._ComponentSearch._links

    def spy_on_links(search, tiles, nodes):
        tile_row_counts.append(tiles.count())
        return original_links(search, tiles, nodes)

    monkeypatch.setattr(near_duplicates._ComponentSearch, "_links", spy_on_links)
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 30)}" for seed in range(1, 1500)
    ]
    result_df = NearDuplicates(block_shingles=10_000).label(
        documents(spark, [*texts, texts[7] + " more"])
    )
    assert [
        (row.doc_id, row.component_id) for row in result_df.filter("NOT kept").collect()
    ] == [(1499, 7)]
    assert tile_row_counts[-1] < len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 103).split()
    words_b = generate_text(2, 103).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:83], words_b, words_b[:82])
    ]
    result_df = NearDuplicates(4).label(documents(spark, texts))
    assert sorted(row[:3] for row in result_df.collect()) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 100, 2),
        (3, 79, 3),
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c + " x"),
    ]
    rows += [(8, None), (9, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels = [
        (row.doc_id, row.component_id)
        for row in NearDuplicates().label(docs_df).collect()
    ]
    assert sorted(labels, key=str) == [(7, 7)] * 3 + [
        (8, 8),
        (9, 9),
        (None, 7),
        (None, None),
        (None, None),
    ]
    deduped_df = NearDuplicates().drop(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id for row in deduped_df.collect() if kept_clashing_columns(row)),
        key=str,
    ) == [7, 7, 8, 9, None]


def test_handles_empty_input(spark):
    assert NearDuplicates().label(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.8, 0.95])
def test_odd_sketches_estimate_high_similarities(similarity):
    sketcher = Sketcher()
    union_size = 400
    n_pairs = 500
    n_exclusive = round(union_size * (1 - similarity) / 2)
    elements = mix64(
        np.arange(n_pairs * union_size, dtype=np.uint64) + np.uint64(1)
    ).reshape(n_pairs, union_size)
    offsets = np.arange(n_pairs + 1) * (union_size - n_exclusive)
    left_bands, left_sketches = sketcher.sketch(
        elements[:, n_exclusive:].ravel(), offsets
    )
    right_bands, right_sketches = sketcher.sketch(
        elements[:, :-n_exclusive].ravel(), offsets
    )
    estimates = sketcher.estimate(left_sketches, right_sketches)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() < 0.04
    assert estimates.min() > sketcher.least_estimate(similarity)
    assert (left_bands == right_bands).any(axis=1).all()
