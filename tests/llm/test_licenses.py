"""Test license template automata against hand-written cases and regular expressions. The notices are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import jobs
from sensorloom.llm.licenses import TemplateAutomaton, scan_licenses
from sensorloom.llm.words import SPLIT_ON_PUNCTUATION, split_words
from tests.llm.support import (
    collect_by_id,
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

EQUIVALENT_PATTERNS = [
    ("a [b|] c", "ab?c"),
    ("a {1-3} b", "a.{1,3}b"),
    ("[a [b|c c]|] b {0-2}", "(a(b|cc))?b.{0,2}"),
    ("{1-2} c a", ".{1,2}ca"),
]


@settings(deadline=None)
@given(
    st.sampled_from(EQUIVALENT_PATTERNS),
    st.lists(st.text("abc", max_size=12), max_size=4),
)
def test_automaton_matches_equivalent_regex(pattern_pair, texts):
    template, pattern = pattern_pair
    words = split_words(
        [" ".join(text).encode() for text in texts], SPLIT_ON_PUNCTUATION
    )
    expected = {
        offset + start: offset + end
        for offset, text in zip(words.offsets, texts)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
        if re.fullmatch(pattern, text[start:end])
    }
    assert dict(zip(*TemplateAutomaton(template).matches(words))) == expected


@pytest.mark.parametrize(
    "template", ["[a|b", "a | b", "a]", "[a|] {1-2}", "", "a {3-1}"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_job_finds_all_base_phrases(spark, data_dir, table):
    rows_by_id = collect_by_id(jobs.label_licenses(spark, data_dir))
    for doc in table("documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        matches = [
            (start, label)
            for label, phrase in (
                (label, phrase.split()) for label, phrase in jobs.BASE_LICENSE_PHRASES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        row = rows_by_id[doc["doc_id"]]
        assert row[1:5] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert {"gpl-3", "all-rights-reserved"} <= {
        row.labels for row in rows_by_id.values()
    }


def test_requires_mandatory_wording_and_allows_variable_text(spark):
    bsd_notice = (
        "Redistribution and use {} in source and binary forms, with or without modification, are {} "
        + ("provided that the following conditions are met")
    )
    cases = [
        (bsd_notice.format("", "permitted"), ["bsd"]),
        (bsd_notice.format("of Example Tool", "PERMITTED\n *"), ["bsd"]),
        (bsd_notice.format(generate_text(1, 9), "permitted"), []),
        (bsd_notice.format("", "not permitted"), []),
        (f"{generate_text(2, 150_000)} // SPDX-License-Identifier: MIT", ["mit"]),
        ("All rights", []),
        ("reserved", []),
        ("", []),
        (None, []),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for text, _ in cases]), "score"
    )
    rows = [row for _, row in sorted(collect_by_id(scan_licenses(docs_df)).items())]
    assert [[match.label for match in row.matches] for row in rows] == [
        labels for _, labels in cases
    ]
    assert (
        rows[0].score,
        rows[4].matches[0].start,
        rows[-1].score,
        rows[-1].n_words,
    ) == (1, 150_000, 0, 0)
    assert all(map(kept_clashing_columns, rows))


def test_handles_duplicate_rows_and_empty_input(spark):
    assert [
        row.score
        for row in scan_licenses(documents(spark, [(None, "CC BY 4.0")] * 2)).collect()
    ] == [1, 1]
    assert scan_licenses(documents(spark, [])).collect() == []
