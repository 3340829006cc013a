"""Test winnowing-based decontamination against a brute-force n-gram lookup. The benchmark items are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sensorloom.llm import jobs
from sensorloom.llm.decontamination import Decontaminator
from tests.llm.support import (
    collect_by_id,
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts: list, items: list) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_job_matches_brute_force(spark, data_dir, table):
    docs = table("documents")
    items = [(row["item_id"], row["text"]) for row in table("benchmark")]
    rows_by_id = collect_by_id(jobs.find_contamination(spark, data_dir))
    assert any(row.contaminated for row in rows_by_id.values())
    for doc, (n_words, n_hit, item_ids, contaminated) in zip(
        docs, brute_force([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert rows_by_id[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_finds_all_shared_ngrams(spark, block_bytes):
    rng = random.Random(0)
    passage = generate_text(1, 40).split()
    items = [(size, generate_text(100 + size, size)) for size in range(1, 16)]
    items += [(20, " ".join(passage)), (20, "shared id"), (21, None), (22, "...")]
    items += [(None, "no id here"), (23, "la " * 30)]
    items += [
        (30 + i, " ".join(rng.choices("ab", k=rng.randint(9, 30)))) for i in range(12)
    ] + items[:2]
    texts = [
        None,
        "",
        "Shared, ID!",
        "no id here",
        "la " * 5000,
        " ".join(passage[:12]),
        " ".join(passage[12:20]),
    ]
    texts += [
        f"{generate_text(2, n_filler_words)} {'; '.join(passage[3:16]).replace('a', 'A')}"
        for n_filler_words in (247, 248, 150_000)
    ]
    texts += [
        f"{generate_text(size, 5)} {text} {generate_text(size, 3)}"
        for size, text in items[:15]
    ]
    texts += [text.rpartition(" ")[0] for _, text in items[:15]]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(40)]
    marked_df = Decontaminator(block_bytes=block_bytes).mark(
        documents(spark, texts), benchmark(spark, items)
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for _, row in sorted(collect_by_id(marked_df).items())
    ]
    assert actual == brute_force(texts, items)
    assert [contaminated for *_, contaminated in actual[7:10]] == [True, False, False]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_drop_preserves_uncontaminated_rows(spark, block_bytes):
    leaked_text = generate_text(1, 20)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, "clean"),
        (None, "clean"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "contaminated")
    clean_df = Decontaminator(block_bytes=block_bytes).drop(
        docs_df, benchmark(spark, [(1, leaked_text)])
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(
        (row.text for row in clean_df.collect() if kept_clashing_columns(row)), key=str
    ) == [None, *["clean"] * 3]


def test_handles_empty_input(spark):
    assert (
        not Decontaminator()
        .mark(documents(spark, ["some words"]), benchmark(spark, []))
        .first()
        .contaminated
    )
    assert (
        Decontaminator()
        .mark(documents(spark, []), benchmark(spark, [(1, "some words")]))
        .collect()
        == []
    )
