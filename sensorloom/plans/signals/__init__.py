"""Time series analysis of readings: alarms, resampling, smoothing and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import alarms, outliers, signals
from sensorloom.sources.tables import read_table


def gas_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive gas alarm readings into episodes.

    An episode runs from a sensor's first alarm reading to its next clear reading. Ongoing episodes have no
    end time.
    """
    return alarms.gas_alarm_episodes(read_table(spark, data_dir, "sensor_readings"))


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich gas alarms with the temperature and humidity as of the alarm time.

    Returns one row per alarm reading, with the latest values from the same location if they are at most
    one hour old.
    """
    return alarms.alarm_context(read_table(spark, data_dir, "sensor_readings"))


def site_alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent alarm intervals at each site into incidents.

    This treats a leak that triggers several sensors as one event. Each incident reports the sensors
    involved and the peak number of concurrent alarms.
    """
    return alarms.site_alarm_incidents(read_table(spark, data_dir, "sensor_readings"))


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a clock-aligned 15-minute grid so that sensors can be compared.

    Gaps of up to one hour are interpolated, or forward-filled for the gas flag. Longer gaps produce no rows.
    """
    return signals.resample(read_table(spark, data_dir, "sensor_readings"))


def time_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted means, which are independent of the sampling rate.

    Each value is weighted by its duration, capped at one hour. For the gas flag, this gives the fraction of
    time in alarm.
    """
    return signals.time_weighted_means(read_table(spark, data_dir, "sensor_readings"))


def smooth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each sensor's time series to reduce noise.

    Returns each reading's position and smoothed value, with the current reading weighted 0.2. Gas flags are
    excluded.
    """
    return signals.smooth_readings(read_table(spark, data_dir, "sensor_readings"))


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes using a rolling z-score.

    Returns readings more than four standard deviations from the sensor's mean over the previous six hours.
    The window must contain at least ten readings.
    """
    return outliers.rolling_spikes(read_table(spark, data_dir, "sensor_readings"))


def seasonal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their hour of day.

    Each reading is scored against the median and median absolute deviation (MAD) for its sensor and hour.
    Returns readings with scores beyond 3.5.
    """
    return outliers.seasonal_outliers(read_table(spark, data_dir, "sensor_readings"))


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust baseline for each sensor using sigma clipping.

    Readings beyond three standard deviations are removed iteratively. Returns one row per sensor with
    statistics for the remaining readings.
    """
    return outliers.clipped_baselines(read_table(spark, data_dir, "sensor_readings"))


def temperature_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each temperature sensor's hourly means.

    Returns one row per segment. A change point requires a level shift of more than 2 degrees and 24 values
    on each side.
    """
    return outliers.temperature_level_shifts(
        read_table(spark, data_dir, "sensor_readings")
    )
