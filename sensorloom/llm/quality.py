"""A quality classifier: kernel ridge regression on random Fourier features (Rahimi and Recht, NIPS 2007).

Cosines of random projections of the text statistics approximate a Gaussian kernel, so a linear model can learn
non-linear decision boundaries. Training needs only sums over the labelled rows. These are computed per partition
and combined by tree aggregation, giving a linear system whose size is independent of the data. Isotonic regression
on cross-validated scores then calibrates the ridge score into the probability that a document is good.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import clamp, named
from sensorloom.llm import arrays
from sensorloom.llm.frames import filter_preserving_columns, to_utf8_bytes, workspace
from sensorloom.llm.text_statistics import STATISTICS, text_statistics

_N_FOLDS = 5
_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
_ROW_BATCH_SIZE = 4096
# Calibration groups all labelled rows into this many bins per unit of ridge score.
_SCORE_BINS = 512


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample features for a kernel that decays to 1/e at ``bandwidth`` times the typical distance between rows."""
        rng = np.random.default_rng(seed)
        scales = np.maximum(stddevs, 0.05) * bandwidth * np.sqrt(len(stddevs))
        return cls(
            rng.normal(size=(len(stddevs), n_features)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``weights`` ends with the intercept; ``steps`` and ``levels`` are the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with the probability that each text is good.

        The score depends only on the full text, so identical texts get the same score. Null text is treated as
        empty. Empty input returns an empty DataFrame.
        """

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.features(text_statistics(texts)) @ self.weights[:-1]
                + self.weights[-1]
            )
            return pa.array(np.interp(ridge_scores, self.steps, self.levels).round(9))

        return docs.withColumn("score", predict_probability(to_utf8_bytes(text)))

    def keep_good(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        return filter_preserving_columns(
            docs,
            [text],
            lambda df: self.score(df, text).filter(F.col("score") >= min_score),
        )


def isotonic_fit(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to ``totals / weights`` with the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(totals, weights):
        size = 1
        while pools and pools[-1][0] * weight >= total * pools[-1][1]:
            prev_total, prev_weight, prev_size = pools.pop()
            total, weight, size = (
                total + prev_total,
                weight + prev_weight,
                size + prev_size,
            )
        pools.append((total, weight, size))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [size for *_, size in pools]
    )


def _iter_training_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(matrix, fold ids)`` pairs. The matrix columns are the features, a constant 1 and the label."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE)
            columns = [
                features(arrays.list_array_to_matrix(rows["statistics"])),
                np.ones(len(rows)),
                rows["label"].to_numpy(),
            ]
            yield np.column_stack(columns), rows["fold"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix over the columns produced by ``_iter_training_batches``."""
    shape = (_N_FOLDS, len(features.phases) + 2, len(features.phases) + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fold_grams = np.zeros(shape)
        for matrix, folds in _iter_training_batches(batches, features):
            for fold in range(_N_FOLDS):
                rows = matrix[folds == fold]
                fold_grams[fold] += rows.T @ rows
        yield pa.record_batch({"sums": [fold_grams.tobytes()]})

    partial_sums = examples.mapInArrow(aggregate_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    return (
        partial_sums.treeAggregate(0.0, np.add, np.add) + np.zeros(np.prod(shape))
    ).reshape(shape)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for ridge weights. The intercept is barely penalised, so outlier texts score near the mean label."""
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-6)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _fit_fold_weights(fold_grams: np.ndarray, penalty: float) -> np.ndarray:
    return np.array(
        [
            _solve_ridge(fold_grams.sum(axis=0) - held_out, penalty)
            for held_out in fold_grams
        ]
    )


def _cross_validated_error(fold_grams: np.ndarray, penalty: float) -> float:
    residual_weights = np.column_stack(
        [_fit_fold_weights(fold_grams, penalty), np.full(_N_FOLDS, -1.0)]
    )
    return float(
        np.einsum("fi,fij,fj->", residual_weights, fold_grams, residual_weights)
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit the isotonic calibration curve from out-of-fold ridge scores to labels."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix, folds in _iter_training_batches(batches, features):
            yield pa.record_batch(
                {
                    "ridge": (matrix[:, :-1] * fold_weights[folds]).sum(axis=1),
                    "label": matrix[:, -1],
                }
            )

    scored = examples.mapInArrow(score_out_of_fold, "ridge double, label double")
    bin_expr = f"round({clamp('ridge', -1, 2)} * {_SCORE_BINS}) / {_SCORE_BINS}"
    bins = (
        scored.groupBy(*named(step=bin_expr))
        .agg(*named(total="sum(label)", rows="count(*)"))
        .collect()
    )
    bin_scores, totals, counts = np.array(sorted(bins) or [(0, 0.5, 1)], np.float64).T
    return bin_scores, isotonic_fit(totals, counts)


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return arrays.matrix_to_list_array(text_statistics(texts))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a quality model on all documents labelled 0 (bad) or 1 (good), without sampling.

    Null ids and other label values are ignored, and multiple labels for an id are averaged. Duplicate document
    rows each count; identical texts share a fold to prevent leakage into the calibration. If only one class is
    present, every score equals its label. With no labels, every score is 0.5.
    """
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(*named(label="avg(label)"))
    )
    doc_stats = docs.select(
        F.col(id_column).alias("id"),
        F.arrow_udf(_statistics_as_lists, "array<double>")(to_utf8_bytes(text)).alias(
            "statistics"
        ),
        F.pmod(F.xxhash64(to_utf8_bytes(text)), F.lit(_N_FOLDS)).alias("fold"),
    )
    with workspace(docs.sparkSession, "quality") as store:
        examples = store(doc_stats.join(doc_labels, "id").drop("id"))
        stddev_exprs = (
            f"coalesce(round(stddev_pop(statistics[{i}]), 6), 0)"
            for i in range(len(STATISTICS))
        )
        features = FourierFeatures.draw(
            np.array(examples.selectExpr(*stddev_exprs).first()),
            n_features,
            bandwidth,
            seed,
        )
        fold_grams = _normal_equations(examples, features)
        best_penalty = min(
            _RIDGE_PENALTIES,
            key=lambda penalty: _cross_validated_error(fold_grams, penalty),
        )
        calibration_curve = _calibrate(
            examples, features, _fit_fold_weights(fold_grams, best_penalty)
        )
    return QualityModel(
        features, _solve_ridge(fold_grams.sum(axis=0), best_penalty), *calibration_curve
    )
