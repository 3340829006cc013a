"""Device and sensor status: registry, location history, faults and calibration."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analytics import colocation, devices, health
from sensorloom.maintenance.registry import StoredRegistry, audit_registry
from sensorloom.operators import samples
from sensorloom.sources.tables import read_table
from sensorloom.storage import new_scratch_path


def last_valid_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid sample for each device.

    All values come from the latest sample with both temperature and humidity. Devices with no such sample
    are excluded.
    """
    return samples.get_latest_valid_samples(
        read_table(spark, data_dir, "device_samples")
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sensor registry with the readings.

    Returns one row per sensor found in either source, with a status of unlisted, silent, cloned, misplaced
    or ok.
    """
    return audit_registry(
        read_table(spark, data_dir, "device_sensors"),
        read_table(spark, data_dir, "sensor_readings"),
    )


def upsert_sensor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert locations and device types from the latest readings into the registry.

    New sensors are inserted and no rows are deleted. Each output row includes its merge action.
    """
    registry = StoredRegistry(spark, new_scratch_path(spark, "registry"))
    registry.create(read_table(spark, data_dir, "device_sensors"))
    registry.merge(read_table(spark, data_dir, "sensor_readings"), load=1)
    return registry.read()


def sensor_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's reported location.

    Returns one row per continuous period at a location, valid until the next period starts. Returning to a
    previous location starts a new period.
    """
    return health.sensor_location_history(
        read_table(spark, data_dir, "sensor_readings")
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck at a constant value.

    Returns one row per run of 20 or more consecutive identical values. Gas flags are excluded because they
    rarely change.
    """
    return health.stuck_sensors(read_table(spark, data_dir, "sensor_readings"))


def read_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize read failures of each device's temperature and humidity chip.

    Returns one row per device with its failure rate, longest failure streak and current streak.
    """
    return health.read_failure_streaks(read_table(spark, data_dir, "device_samples"))


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime for each registered sensor.

    Counts the site-local hours with at least one arrival and the longest run of hours with none. A day
    without readings is reported as a 24-hour outage.
    """
    return health.sensor_availability(
        read_table(spark, data_dir, "device_sensors"),
        read_table(spark, data_dir, "sensor_readings"),
    )


def sensor_drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's day-to-day drift.

    Returns one row per sensor with at least 48 hourly means, with the trend slope after removing daily
    seasonality and the spread of the residuals.
    """
    return health.sensor_drift_trends(read_table(spark, data_dir, "sensor_readings"))


def calibrate_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature sensor's bias relative to co-located sensors.

    Returns one row per temperature sensor. Sensors that never shared a location and hour with another have
    a bias of 0.
    """
    return colocation.calibrate_sensor_bias(
        read_table(spark, data_dir, "sensor_readings")
    )


def redundant_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group redundant temperature sensors.

    Two sensors are linked if they were co-located for 12 hours and differed by at most 1.5 degrees on
    average. Each sensor is assigned to its connected component.
    """
    return colocation.redundant_sensor_groups(
        read_table(spark, data_dir, "sensor_readings")
    )


def dew_point_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess condensation risk from each sample's temperature and humidity.

    Returns one row per device and site-local day, summarizing dew points and the samples within 3 degrees
    of their dew point.
    """
    return devices.dew_point_risk(read_table(spark, data_dir, "device_samples"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each device's measures.

    Returns ten rows per device, one per pair. The coefficient is null for fewer than three samples or a
    constant measure.
    """
    return devices.measure_correlations(read_table(spark, data_dir, "device_samples"))


def device_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings from each device's five sensors into one row per device and minute.

    Each topic column holds the last value in that minute. Readings from unregistered sensors are
    excluded.
    """
    return devices.device_minute_table(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "device_sensors"),
    )
