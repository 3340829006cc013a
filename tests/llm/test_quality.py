"""Test the quality classifier's accuracy on held-out data. The low-quality texts are synthetic."""

from zlib import crc32

import numpy as np
import pytest

from sensorloom.llm import jobs
from sensorloom.llm.quality import FourierFeatures, fit_quality_model, isotonic_fit
from tests.llm.support import (
    collect_by_id,
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_data_dir):
    scored_df = jobs.score_quality(spark, large_data_dir)
    held_out_pdf = (
        scored_df.where("held_out")
        .join(spark.read.parquet(f"{large_data_dir}/labels.parquet"), "doc_id")
        .toPandas()
    )
    recalls = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert recalls[1] > 0.98 and recalls[0] > 0.9
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.02
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, data_dir, folder):
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df, docs_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{folder}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    before, after = (
        collect_by_id(jobs.score_quality(spark, input_dir))
        for input_dir in (data_dir, folder)
    )
    assert [row.score for row in before.values()] == pytest.approx(
        [after[key].score for key in before], abs=1e-6
    )
    for doc_id, row in before.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_learns_nonlinear_decision_boundary(spark):
    word_counts = [(5, 60, 900)[doc_id % 3] + doc_id % 4 for doc_id in range(240)]
    docs_df = documents(
        spark,
        [generate_text(seed, n_words) for seed, n_words in enumerate(word_counts)],
    )
    model = fit_quality_model(
        docs_df,
        labels(spark, [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(180)]),
    )
    high_quality_ids = {
        row.doc_id
        for row in model.keep_good(docs_df.where("doc_id >= 180"), 0.5).collect()
    }
    assert high_quality_ids == set(range(181, 240, 3))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = FourierFeatures.draw(np.ones(4), 20_000, bandwidth=1.0, seed=0)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_violators_by_weight():
    assert isotonic_fit(
        np.array([0, 3, 0, 1, 2.0]), np.array([1, 3, 1, 2, 2.0])
    ).tolist() == [0, *[2 / 3] * 3, 1]


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80) if doc_id % 2 else "BUY!!! " * (20 + doc_id))
        for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, generate_text(0, 150_000)),
        (None, "no id"),
        (1, generate_text(1, 80)),
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(60)]
    label_rows += [(1, 1), (3, 0), (None, 1), (60, None), (61, 7), (99, 0)]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "quality")
    scored_rows = (
        fit_quality_model(docs_df, labels(spark, label_rows)).score(docs_df).collect()
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        kept_clashing_columns(row) and 0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[60] == scores[61] and scores[0] < 0.3 < scores[1]


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.5), ([(0, 1), (1, 1)], 1), ([(0, 0)], 0)]
)
def test_insufficient_labels_produce_constant_score(spark, verdicts, score):
    docs_df = documents(spark, ["one text", "another", None])
    model = fit_quality_model(docs_df, labels(spark, verdicts))
    assert [row.score for row in model.score(docs_df).collect()] == [score] * 3


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        fit_quality_model(docs_df, labels(spark, [(0, 1)])).score(docs_df).collect()
        == []
    )
