"""Outlier detection, sigma-clipped baselines and change point detection for sensor readings."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import clock
from sensorloom.functions.sql import named
from sensorloom.operators.clipping import ClipRule, sigma_clip
from sensorloom.operators.quantiles import with_median_and_mad
from sensorloom.operators.readings import (
    SENSOR_KEY,
    TIME_ORDER,
    filter_continuous_readings,
    compute_hourly_means,
    filter_temperature_readings,
    filter_valid_readings,
)
from sensorloom.operators.skew import lookup_join
from sensorloom.operators.trailing import trailing_stats

# Floating-point tolerance so that summation order cannot change the result for a value exactly on a threshold.
_LIMIT_MARGIN = 1e-6
_TIE_TOLERANCE = 1e-9

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745


def rolling_spikes(
    readings: DataFrame,
    window_seconds: int = 6 * clock.HOUR,
    min_history: int = 10,
    max_z: float = 4,
) -> DataFrame:
    """Return readings more than ``max_z`` standard deviations from their sensor's trailing window mean."""
    continuous_readings = filter_continuous_readings(readings).select(
        *SENSOR_KEY, *TIME_ORDER, "measure"
    )
    join_keys = [*SENSOR_KEY, "reading_time"]

    def z_score(value_col: str) -> str:
        return f"try_divide({value_col} - window_mean, window_sd)"

    def is_spike(value_col: str) -> str:
        return f"abs({z_score(value_col)}) > {max_z + _LIMIT_MARGIN}D"

    candidates = (
        trailing_stats(
            continuous_readings,
            SENSOR_KEY,
            "reading_time",
            "measure",
            window_seconds * clock.MICROS_PER_SECOND,
        )
        .where(f"window_n >= {min_history} AND window_min < window_max")
        .where(f"{is_spike('own_min')} OR {is_spike('own_max')}")
        .select(*join_keys, "window_n", "window_mean", "window_sd")
    )
    history_cols = named(
        n_history="window_n", history_mean="window_mean", history_sd="window_sd"
    )
    spikes = lookup_join(continuous_readings, candidates, join_keys, "inner").where(
        is_spike("measure")
    )
    return spikes.select(
        "reading_id",
        *join_keys,
        "measure",
        *history_cols,
        *named(z_score=z_score("measure")),
    )


def seasonal_outliers(
    readings: DataFrame, min_readings: int = 10, max_score: float = 3.5
) -> DataFrame:
    """Detect outliers per sensor and hour of day using a modified z-score based on the exact median and MAD."""
    valid_readings = filter_valid_readings(readings).select(
        "reading_id", *SENSOR_KEY, *named(hr="hour(reading_time)"), "measure"
    )
    score_expr = f"try_divide({_NORMAL_MAD}D * (measure - median), mad)"
    return (
        with_median_and_mad(valid_readings, [*SENSOR_KEY, "hr"], "measure")
        .where(
            f"n >= {min_readings} AND mad >= {_TIE_TOLERANCE} AND abs({score_expr}) > {max_score}"
        )
        .select(
            *valid_readings.columns, *named(usual="median", mad="mad", score=score_expr)
        )
    )


def clipped_baselines(
    readings: DataFrame, n_sigmas: float = 3, max_iterations: int = 20
) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative sigma clipping.

    Readings beyond ``n_sigmas`` are removed until convergence or ``max_iterations`` is reached.
    """
    clipped_stats = sigma_clip(
        filter_continuous_readings(readings),
        SENSOR_KEY,
        "measure",
        ClipRule(n_sigmas, _LIMIT_MARGIN, max_iterations),
    )
    return clipped_stats.selectExpr(
        *SENSOR_KEY,
        "n_all AS n_readings",
        "n_kept",
        "passes AS n_rounds",
        "mean AS baseline_mean",
        "sd AS baseline_sd",
    )


def _find_segment_boundaries(
    values: np.ndarray, min_length: int, min_step: float
) -> list[int]:
    """Run binary segmentation and return each segment's start index, followed by the length of the series."""
    boundaries = [0, len(values)]
    pending_segments = [(0, len(values))]
    while pending_segments:
        start, stop = pending_segments.pop()
        size = stop - start
        if size < 2 * min_length:
            continue
        left_sizes = np.arange(min_length, size - min_length + 1)
        cusum = np.cumsum(values[start:stop] - values[start:stop].mean())[
            left_sizes - 1
        ]
        mean_diffs = cusum * size / (left_sizes * (size - left_sizes))
        gains = cusum * mean_diffs
        best_index = np.argmax(gains >= gains.max() - _TIE_TOLERANCE)
        if abs(mean_diffs[best_index]) > min_step:
            change_point = start + int(left_sizes[best_index])
            boundaries.append(change_point)
            pending_segments += [(start, change_point), (change_point, stop)]
    return sorted(boundaries)


def temperature_level_shifts(
    readings: DataFrame, min_hours: int = 24, min_step: float = 2
) -> DataFrame:
    """Segment each sensor's hourly temperatures at change points where the mean shifts by more than ``min_step``.

    Each series has one value per hour regardless of the sensor's message rate, so it fits in a single array.
    """

    @F.pandas_udf("array<int>")
    def find_boundaries_udf(series: pd.Series) -> pd.Series:
        return series.map(
            partial(_find_segment_boundaries, min_length=min_hours, min_step=min_step)
        )

    histories = (
        compute_hourly_means(filter_temperature_readings(readings), "sensor_id")
        .groupBy("sensor_id")
        .agg(*named(hours="sort_array(collect_list(struct(hour_start, value)))"))
        .withColumn("bounds", find_boundaries_udf("hours.value"))
    )
    segments_expr = "transform(sequence(1, size(bounds) - 1), i -> slice(hours, bounds[i - 1] + 1, bounds[i] - bounds[i - 1]))"
    segment_cols = named(
        segment_no="position + 1",
        first_hour="array_min(piece.hour_start)",
        last_hour="array_max(piece.hour_start)",
        n_hours="bigint(size(piece))",
        mean_level="aggregate(piece.value, 0D, (total, value) -> total + value) / size(piece)",
    )
    return histories.selectExpr(
        "sensor_id", f"posexplode({segments_expr}) AS (position, piece)"
    ).select("sensor_id", *segment_cols)
