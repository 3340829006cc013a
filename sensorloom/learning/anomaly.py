"""Per-device multivariate anomaly detection.

Each model is a mean vector and the Cholesky factor of a covariance matrix, stored in scalar columns. Fitting
is a single aggregation and scoring is column arithmetic, so neither needs all of a device's samples in one task.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.samples import all_finite, deduplicate_samples
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.batch_output import BatchOutput
from sensorloom.streaming.runner import MicroBatchJob
from sensorloom.streaming.state import IdDeduplicator, hour_bucket_expr

MEASURES = ("temperature", "humidity", "light", "sound")

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47


def fit_device_models(
    samples: DataFrame, min_samples: int = 30, ridge: float = 0.01
) -> DataFrame:
    """Fit one model per device with at least ``min_samples`` complete samples.

    ``ridge`` regularises the covariance matrix so that a constant measure does not make it singular.
    """
    indices = range(len(MEASURES))
    mean_exprs = {f"mean_{i}": f"avg({MEASURES[i]})" for i in indices}
    covariance_exprs = {
        f"cov_{i}_{j}": f"covar_samp({MEASURES[i]}, {MEASURES[j]})"
        for i in indices
        for j in range(i + 1)
    }
    models_df = (
        deduplicate_samples(samples.filter(all_finite(MEASURES)))
        .groupBy("device_id")
        .agg(*named(n_samples="count(*)", **mean_exprs, **covariance_exprs))
        .filter(f"n_samples >= {min_samples}")
    )

    def build_residual_expr(i: int, j: int) -> str:
        return " - ".join(
            [f"cov_{i}_{j}", *(f"factor_{i}_{k} * factor_{j}_{k}" for k in range(j))]
        )

    for j in indices:
        models_df = models_df.withColumns(
            expr_columns(
                **{f"factor_{j}_{j}": f"sqrt({build_residual_expr(j, j)} + {ridge}D)"}
            )
        )
        off_diagonal_exprs = {
            f"factor_{i}_{j}": f"({build_residual_expr(i, j)}) / factor_{j}_{j}"
            for i in indices[j + 1 :]
        }
        models_df = models_df.withColumns(expr_columns(**off_diagonal_exprs))
    return models_df.drop(*covariance_exprs)


def score_samples(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Score each complete sample by squared Mahalanobis distance, or null if its device has no model."""
    df = lookup_join(samples.filter(all_finite(MEASURES)), models, ["device_id"])
    for i, measure in enumerate(MEASURES):
        residual_expr = " - ".join(
            [measure, f"mean_{i}", *(f"factor_{i}_{k} * white_{k}" for k in range(i))]
        )
        df = df.withColumns(
            expr_columns(**{f"white_{i}": f"({residual_expr}) / factor_{i}_{i}"})
        )
    score_expr = " + ".join(f"white_{i} * white_{i}" for i in range(len(MEASURES)))
    scored_df = df.select("sample_id", "device_id", *named(score=score_expr))
    return scored_df.withColumns(
        expr_columns(is_anomaly=f"score > {ANOMALY_THRESHOLD}D")
    )


class AnomalyScores(MicroBatchJob):
    """Deduplicate a stream of samples and score them against the models stored at ``models_path``."""

    def __init__(self, spark: SparkSession, folder: str, models_path: str):
        super().__init__(spark, folder)
        self._models_path = models_path
        self._seen = IdDeduplicator(
            spark, f"{folder}/seen", "sample_id bigint", hour_bucket_expr("sample_time")
        )
        schema = "sample_id bigint, device_id bigint, score double, is_anomaly boolean"
        self._scores = BatchOutput(spark, f"{folder}/scores", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self._seen.first_deliveries(batch, batch_id) as deduplicated_df:
            self._scores.append(
                score_samples(
                    deduplicated_df, self.spark.read.parquet(self._models_path)
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._scores.read()
