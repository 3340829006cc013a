"""Test the corpus pipeline on documents with injected synthetic defects."""

import hashlib
import shutil

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    kept_clashing_columns,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def create_documents_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def clean(table):
    """Return high-quality excerpts with their word order reversed, so they share no passage with the input corpus."""
    high_quality_ids = {row["doc_id"] for row in table("labels") if row["quality"] == 1}
    texts = [
        doc["text"]
        for doc in table("documents")
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 4000
    ]
    return [" ".join(text.split(" ")[400:100:-1]) for text in texts[:8]]


def test_pipeline_applies_every_stage(spark, data_dir, folder, table, clean):
    benchmark_text = max(
        (row["text"] for row in table("benchmark") if len(row["text"].encode()) < 190),
        key=len,
    )
    injected_docs = {
        -1: clean[0],
        -2: "BUY!!! NOW$$$ " * 80,
        -3: clean[1] + " tail",
        -4: clean[1],
        -5: f"{clean[2]}({clean[4][:600]})",
        -6: f"{clean[3]}[{clean[4][:600]}]",
        -7: f"{clean[5]} {benchmark_text}",
    }
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    source_df.union(create_documents_df(spark, injected_docs.items())).write.parquet(
        f"{folder}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{data_dir}/{name}.parquet", folder)
    rows_by_id = collect_by_id(corpus_pipeline.run(spark, folder))
    expected = {-1: clean[0], -4: clean[1], -5: f"{clean[2]}()", -6: f"{clean[3]}[]"}
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }
    assert {
        doc_id: row.decoded_sha256 for doc_id, row in rows_by_id.items() if doc_id < 0
    } == digests
    assert len(rows_by_id) > 0.6 * source_df.count() and all(
        row.n_tokens == len(row.token_ids) for row in rows_by_id.values()
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, clean, name, stage):
    rows = [
        (1, clean[0]),
        (None, clean[1]),
        (2, None),
        (3, ""),
        (4, clean[2]),
        (4, clean[2]),
        (5, "long " * 200_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "kept", "contaminated", "token_ids"
    )
    result_df = stage(spark, docs_df, data_dir)
    result_rows = result_df.collect()
    assert {1, None} <= {row.doc_id for row in result_rows}
    if stage is not corpus_pipeline.tokenise:
        assert result_df.dtypes == docs_df.dtypes and all(
            map(kept_clashing_columns, result_rows)
        )
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
