"""Time series operations on irregular readings: resampling, time-weighted means and smoothing."""

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named
from sensorloom.model import GAS_TOPIC
from sensorloom.operators.readings import (
    SENSOR_KEY,
    TIME_ORDER,
    filter_continuous_readings,
    build_sensor_series,
    filter_valid_readings,
    with_held_until,
)
from sensorloom.operators.series import Series
from sensorloom.operators.smoothing import exponential_smoothing


def resample(
    readings: DataFrame,
    step_seconds: int = 15 * clock.MINUTE,
    max_gap_seconds: int = clock.HOUR,
) -> DataFrame:
    """Resample each sensor's readings to a fixed interval.

    Gaps up to ``max_gap_seconds`` are linearly interpolated, or forward-filled for the gas flag.
    Longer gaps are not filled.
    """
    valid_df = filter_valid_readings(readings).withColumns(
        expr_columns(instant=clock.epoch_micros("reading_time"))
    )
    deduplicated_df = valid_df.groupBy(*SENSOR_KEY, "instant").agg(
        *named(value="max_by(measure, reading_id)")
    )
    series = Series.of(valid_df, SENSOR_KEY, ["instant"]).over(deduplicated_df)
    intervals_df = series.with_next(next_instant="instant", next_value="value")
    step_micros = step_seconds * clock.MICROS_PER_SECOND
    bound_cols = expr_columns(
        first_tick=f"instant + pmod(-instant, {step_micros})",
        last_instant=f"if(next_instant - instant <= {max_gap_seconds * clock.MICROS_PER_SECOND}, next_instant - 1, instant)",
    )
    grid_df = (
        intervals_df.withColumns(bound_cols)
        .filter("first_tick <= last_instant")
        .withColumns(
            expr_columns(
                tick=f"explode(sequence(first_tick, last_instant, {step_micros}L))"
            )
        )
    )
    interpolation_expr = (
        "value + (next_value - value) * ((tick - instant) / (next_instant - instant))"
    )
    return grid_df.select(
        *SENSOR_KEY,
        *named(
            grid_time=clock.from_epoch_micros("tick"),
            measure=f"if(tick = instant OR topic = '{GAS_TOPIC}', value, {interpolation_expr})",
            method=f"if(tick = instant, 'observed', if(topic = '{GAS_TOPIC}', 'held', 'interpolated'))",
        ),
    )


def time_weighted_means(
    readings: DataFrame, max_hold_seconds: int = clock.HOUR
) -> DataFrame:
    """Compute daily means weighted by each reading's duration, so bursts of polling do not dominate."""
    intervals_df = with_held_until(
        filter_valid_readings(readings).select(*SENSOR_KEY, *TIME_ORDER, "measure"),
        max_hold_seconds,
    )
    day_overlap_expr = clock.seconds_between(
        "greatest(reading_time, CAST(dt AS timestamp_ntz))",
        "least(held_until, CAST(dt + 1 AS timestamp_ntz))",
    )
    day_offset_expr = (
        "explode(sequence(0, datediff(date(held_until), date(reading_time))))"
    )
    return (
        intervals_df.withColumns(expr_columns(days_later=day_offset_expr))
        .withColumns(expr_columns(dt="date(reading_time) + days_later"))
        .withColumns(expr_columns(seconds=day_overlap_expr))
        .filter("seconds > 0")
        .groupBy(*SENSOR_KEY, "dt")
        .agg(
            *named(
                covered_seconds="sum(seconds)",
                weighted_mean="sum(measure * seconds) / sum(seconds)",
            )
        )
    )


def smooth_readings(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Apply exponential smoothing to each sensor's readings, excluding gas flags."""
    series = build_sensor_series(
        filter_continuous_readings(readings).select(*SENSOR_KEY, *TIME_ORDER, "measure")
    )
    smoothed_df = exponential_smoothing(series, "measure", alpha)
    return smoothed_df.select(
        "reading_id", *SENSOR_KEY, "reading_time", "seq_no", "measure", "smoothed"
    )
