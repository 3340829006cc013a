"""Exact and approximate aggregations for dashboard panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import dashboards, sketches
from sensorloom.sources.tables import read_table
from sensorloom.storage import new_scratch_path


def shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per sensor and shift.

    Returns the count, mean, spread, min, max and last value, plus the mean of the same shift on the
    previous day for comparison.
    """
    return dashboards.shift_summary(read_table(spark, data_dir, "sensor_readings"))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings to room, site and fleet totals.

    Locations are normalized for case, whitespace padding and Unicode form. Missing locations are grouped
    as ``unknown``.
    """
    return dashboards.location_rollup(read_table(spark, data_dir, "sensor_readings"))


def loudest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten loudest locations per shift.

    Locations are ranked by equivalent continuous sound level (Leq), which weights loud readings more
    heavily than an arithmetic mean does.
    """
    return dashboards.loudest_locations(read_table(spark, data_dir, "sensor_readings"))


def measure_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly histogram of each topic's values for a heatmap.

    Returns one row per topic, hour and non-empty bucket, with its share and cumulative share of the
    hour's readings.
    """
    return dashboards.measure_heatmap(read_table(spark, data_dir, "sensor_readings"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings for a line chart.

    Keeps the first, last, minimum and maximum reading per sensor and hour. One reading may meet several of
    these criteria.
    """
    return dashboards.chart_downsample(read_table(spark, data_dir, "sensor_readings"))


def search_readings(
    spark: SparkSession,
    data_dir: str,
    word: str = "almacén",
    start: str = "2025-07-23",
    end: str = "2025-07-26",
) -> DataFrame:
    """Run a full-text search on locations within a range of reading times.

    Returns the latest 100 hits and the total hit count per topic. Matching ignores case and Unicode
    normalization form but is accent-sensitive.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return dashboards.search_readings(
        readings, word, datetime.fromisoformat(start), datetime.fromisoformat(end)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles with sketches to avoid sorting the readings.

    Returns the median, p95 and p99 per topic for each day and for the period ``all``.
    """
    return sketches.approx_measure_quantiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active sensors at each time grain without rescanning the readings.

    Hourly sketches are persisted and merged into daily and ``all`` periods. Row counts are exact; sensor
    counts are approximate.
    """
    active_sensors = sketches.ActiveSensors(
        spark, new_scratch_path(spark, "active-sensors")
    )
    active_sensors.summarise(read_table(spark, data_dir, "sensor_readings"))
    return active_sensors.read()


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that account for at least 0.5% of all rows.

    Runs in a single pass with fixed memory. Per-sensor counts are approximate; the total is exact.
    """
    return sketches.approx_heavy_senders(read_table(spark, data_dir, "sensor_readings"))


def sample_readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of readings, stratified by sensor.

    Returns up to 20 readings per sensor regardless of its volume, each weighted by the number of readings
    it represents.
    """
    return sketches.sample_per_sensor(read_table(spark, data_dir, "sensor_readings"))
