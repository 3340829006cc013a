"""Temperature and humidity imputation for failed reads."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named, weighted_sum
from sensorloom.learning.norms import FleetSeasonality, Norms
from sensorloom.operators.samples import (
    PAIR_IS_VALID,
    PAIRED_COLUMNS,
    deduplicate_samples,
)
from sensorloom.operators.series import Series, next_non_null, previous_non_null
from sensorloom.storage import checkpoint

# Exponential decay timescales for neighbour weights, in seconds. Each produces one regression feature.
_DECAY_TIMESCALES = (10 * clock.MINUTE, 2 * clock.HOUR, clock.DAY)

# Weight of the zero-residual prior, relative to the two neighbour weights of at most 1 each.
_PRIOR_WEIGHT = 0.25


def _weighted_neighbour_residual(measure: str, decay_seconds: int) -> str:
    """Build the time-decayed weighted mean of the previous and next valid samples' residuals."""
    weight_exprs = {
        side: f"coalesce(exp(-{side}_seconds / {decay_seconds}), 0)"
        for side in ("before", "after")
    }
    sum_expr = " + ".join(
        f"{weight} * coalesce({side}.excess_{measure}, 0)"
        for side, weight in weight_exprs.items()
    )
    return f"({sum_expr}) / ({' + '.join(weight_exprs.values())} + {_PRIOR_WEIGHT}D)"


def _fit_imputation_expr(samples: DataFrame, seasonality: FleetSeasonality) -> str:
    """Fit a regression that predicts valid samples from their neighbours and return it as a SQL expression."""
    measure = seasonality.measure
    observed_df = samples.filter("kind IS NULL")
    if observed_df.filter(f"excess_{measure} <> 0").isEmpty():
        return f"usual_{measure}"
    feature_exprs = [
        _weighted_neighbour_residual(measure, decay_seconds)
        for decay_seconds in _DECAY_TIMESCALES
    ]
    training_df = observed_df.select(
        *named(features=f"array({', '.join(feature_exprs)})", label=f"excess_{measure}")
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, fitIntercept=False)
    weights = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    ).coefficients
    return f"usual_{measure} + {weighted_sum(weights.toArray() * seasonality.spread, feature_exprs)}"


def impute_failed_reads(
    samples: DataFrame, holdout_predicate: str = "false"
) -> DataFrame:
    """Impute samples whose ``kind`` is ``failed`` from the device baseline, adjusted by neighbouring valid samples.

    Valid samples matching ``holdout_predicate`` are masked before fitting and also imputed, with ``kind``
    set to ``hidden``, so the estimates can be evaluated against ground truth.
    """
    kind_expr = f"CASE WHEN NOT {PAIR_IS_VALID} THEN 'failed' WHEN {holdout_predicate} THEN 'hidden' END"
    masked_cols = named(
        **{measure: f"if(kind IS NULL, {measure}, NULL)" for measure in PAIRED_COLUMNS}
    )
    flagged_df = samples.withColumns(expr_columns(kind=kind_expr))
    masked_df = checkpoint(
        deduplicate_samples(
            flagged_df.select(
                "sample_id", "device_id", "sample_time", "kind", *masked_cols
            )
        )
    )

    baselines = Norms.fit(masked_df, PAIRED_COLUMNS)
    valid_sample_expr = f"if(kind IS NULL, struct(sample_time, {', '.join(f'excess_{m}' for m in PAIRED_COLUMNS)}), NULL)"
    series = Series.of(masked_df, ["device_id"], ["sample_time", "sample_id"]).over(
        baselines.attach(masked_df).drop(*PAIRED_COLUMNS)
    )
    gap_cols = expr_columns(
        before_seconds=clock.seconds_between("before.sample_time", "sample_time"),
        after_seconds=clock.seconds_between("sample_time", "after.sample_time"),
    )
    neighbours_df = checkpoint(
        series.scan(
            before=previous_non_null(valid_sample_expr),
            after=next_non_null(valid_sample_expr),
        ).rows.withColumns(gap_cols)
    )
    estimate_cols = named(
        **{
            f"est_{seasonality.measure}": _fit_imputation_expr(
                neighbours_df, seasonality
            )
            for seasonality in baselines.cycles
        }
    )
    return neighbours_df.filter("kind IS NOT NULL").select(
        "sample_id", "device_id", "kind", *estimate_cols
    )
