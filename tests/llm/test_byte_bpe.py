"""Test BPE encoding against tiktoken, and decoding with round trips."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import jobs
from sensorloom.llm.byte_bpe import ByteBpe
from sensorloom.llm.pre_tokeniser import SPLIT_PATTERN, PreTokeniser, split_at_offsets
from sensorloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    collect_by_id,
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def pre_tokeniser():
    return PreTokeniser()


@settings(max_examples=1000, deadline=None)
@given(texts=st.lists(st.text("'stlre  \n\xa0é1!", max_size=12), max_size=5))
def test_pre_tokeniser_matches_split_pattern(pre_tokeniser, texts):
    expected = [
        [pre_token.encode() for pre_token in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split_at_offsets(texts, pre_tokeniser.starts(texts)).to_pylist() == expected


def test_job_matches_tiktoken(spark, data_dir, table, expected_ids):
    rows_by_id = collect_by_id(jobs.tokenise_documents(spark, data_dir))
    for doc in table("documents"):
        token_ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, doc["text"].encode())
        ]
        assert rows_by_id[doc["doc_id"]][1:] == (len(token_ids), *digests)


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(32_768, 256), (61, 40), (9, 8)]
)
def test_chunking_does_not_change_token_ids(
    spark, ranks, expected_ids, chunk_chars, overlap_chars
):
    rng = random.Random(0)
    parts = ["'s", "'ll", "  ", "\r\n", "the", *"'ls \n\xa0\x1caé語😀1!\0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(150)]
    texts += [
        None,
        "",
        " ",
        "<|endoftext|>",
        generate_text(1, 12_000),
        "x " + "a" * 40_000 + " y",
        "a" + " " * 500 + "b",
    ]
    bpe = ByteBpe(
        Vocabulary(ranks), chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    rows_by_id = collect_by_id(
        bpe.encode(documents(spark, texts)).withColumn(
            "decoded", bpe.decode("token_ids")
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].token_ids == expected_ids(text or "")
        assert rows_by_id[doc_id].decoded == (text or "").encode()


def test_character_classes_match_tiktoken(spark, ranks, expected_ids):
    samples = [
        f"{chr(code_point)}'s"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(samples[start : start + 2000]) for start in range(0, len(samples), 2000)
    ]
    rows_by_id = collect_by_id(
        ByteBpe(Vocabulary(ranks)).encode(documents(spark, texts)).drop("text")
    )
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if rows_by_id[doc_id].token_ids != expected_ids(text)
    ] == []


def test_handles_duplicate_rows_and_null_ids(spark, ranks, expected_ids):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (None, "short"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids")
    result_rows = (
        ByteBpe(Vocabulary(ranks), chunk_chars=64, overlap_chars=48)
        .encode(docs_df)
        .collect()
    )
    assert len(result_rows) == len(rows)
    assert all(
        kept_clashing_columns(row) and row.token_ids == expected_ids(row.text)
        for row in result_rows
    )


def test_handles_empty_input(spark, ranks):
    assert ByteBpe(Vocabulary(ranks)).encode(documents(spark, [])).collect() == []


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(ranks):
    vocabulary = Vocabulary(ranks)
    list_type = pa.list_(pa.int32())
    token_ids = pa.array(
        [[ranks[b"\xc3"]], None, [], [ranks[b"a"], None, ranks[b"b"]]], list_type
    )
    assert vocabulary.decode(token_ids).to_pylist() == [b"\xc3", b"", b"", b"ab"]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(ranks) + 5]], list_type))
