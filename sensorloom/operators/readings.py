"""Common filters and aggregations for typed readings."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, is_finite, named
from sensorloom.model import GAS_TOPIC
from sensorloom.operators.series import Series
from sensorloom.storage import empty_table

SENSOR_KEY = ("topic", "sensor_id")
TIME_ORDER = ("reading_time", "reading_id")

IS_COMPLETE = (
    "sensor_id IS NOT NULL AND reading_time IS NOT NULL AND measure IS NOT NULL"
)
HOUR_START = clock.floor_time("reading_time", clock.HOUR)
SHIFT = clock.shift_for_hour("hour(reading_time)")

# A device timestamp more than a day ahead of the broker's is invalid and would sort after every valid reading.
CLOCK_IS_PLAUSIBLE = f"reading_time <= {clock.plus_seconds('arrival_time', clock.DAY)}"


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a sensor ID, a timestamp and a finite measure."""
    return readings.filter(f"{IS_COMPLETE} AND {is_finite('measure')}")


def filter_continuous_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings for all topics except the binary gas flag."""
    return filter_valid_readings(readings).filter(f"topic <> '{GAS_TOPIC}'")


def filter_temperature_readings(readings: DataFrame) -> DataFrame:
    """Return valid temperature readings."""
    return filter_valid_readings(readings).filter("topic = 'temperature'")


def filter_gas_readings(readings: DataFrame) -> DataFrame:
    """Return valid gas readings whose measure is 1 (alarm) or 0 (clear)."""
    return filter_valid_readings(readings).filter(
        f"topic = '{GAS_TOPIC}' AND measure IN (0, 1)"
    )


def get_time_range(
    df: DataFrame, time_column: str
) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum of a timestamp column."""
    return tuple(df.selectExpr(f"min({time_column})", f"max({time_column})").first())


def build_sensor_series(readings: DataFrame) -> Series:
    """Build a ``Series`` keyed by sensor and ordered by reading time, then reading ID."""
    return Series.of(readings, SENSOR_KEY, TIME_ORDER)


def with_held_until(readings: DataFrame, max_seconds: int) -> DataFrame:
    """Add ``held_until``: the sensor's next reading time, capped at ``max_seconds`` after the current one."""
    held_until_expr = (
        f"least(_next_time, {clock.plus_seconds('reading_time', max_seconds)})"
    )
    with_next_df = build_sensor_series(readings).with_next(_next_time="reading_time")
    return with_next_df.withColumns(expr_columns(held_until=held_until_expr)).drop(
        "_next_time"
    )


def compute_hourly_means(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean measure as ``value`` per key and ``hour_start``. The time span bounds the rows per key."""
    return readings.groupBy(*keys, *named(hour_start=HOUR_START)).agg(
        *named(value="avg(measure)")
    )


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute a ``profile`` of 24 hourly means for each ``sensor_id`` with readings in every hour of the day."""
    return (
        readings.groupBy("sensor_id", *named(hr="hour(reading_time)"))
        .agg(*named(value="avg(measure)"))
        .groupBy("sensor_id")
        .agg(*named(profile="sort_array(collect_list(struct(hr, value))).value"))
        .filter("size(profile) = 24")
    )


def union_readings(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union DataFrames under ``schema``, keeping duplicates. Return an empty DataFrame if there are no inputs."""
    empty_df = empty_table(spark, schema)
    return reduce(
        DataFrame.unionByName, (df.select(empty_df.columns) for df in dfs), empty_df
    )
