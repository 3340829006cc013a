"""Message delivery checks for completeness, latency and schema drift."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import delivery
from sensorloom.sources.tables import read_table


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure consumer lag and detect offset rewinds.

    Returns one row per group, partition and commit time, with the broker's end offset and the lag at that
    time.
    """
    return delivery.consumer_lag(
        read_table(spark, data_dir, "consumer_commits"),
        read_table(spark, data_dir, "topic_messages"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in the broker's records.

    Returns one row per offset gap in a partition, with the arrival times before and after the gap.
    """
    return delivery.offset_gaps(read_table(spark, data_dir, "topic_messages"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect schema drift early.

    Returns one row per topic, top-level field and JSON type, with how often and when it was seen.
    """
    return delivery.payload_field_profile(read_table(spark, data_dir, "topic_messages"))


def misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings assigned to the wrong shift when partitioning by arrival time.

    Returns one row per topic and shift, with the counts of readings that were correctly assigned, wrongly
    included and wrongly excluded.
    """
    return delivery.misfiled_readings(read_table(spark, data_dir, "sensor_readings"))


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors with clock skew.

    Returns one row per sensor with its median, p95 and maximum delay. A sensor is flagged if its median
    offset exceeds one minute.
    """
    return delivery.sensor_clock_offsets(read_table(spark, data_dir, "sensor_readings"))
