"""Audit and update the device registry using sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.readings import SENSOR_KEY
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.merged_table import MergedTable, partition_by_hash
from sensorloom.sources.tables import SCHEMAS

_REPORTED_COLUMNS = ("location", "device_type")


def audit_registry(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Assign each registered or reporting sensor a ``status``: unlisted, silent, cloned, misplaced or ok.

    To avoid a join, the inputs are unioned and aggregated, first per location and then per sensor.
    """
    registered = registry.select(*SENSOR_KEY, "location", *named(listed="true"))
    reported = readings.select(
        *SENSOR_KEY, "location", "arrival_time", *named(listed="false")
    )
    location_stats = (
        registered.unionByName(reported, allowMissingColumns=True)
        .filter("sensor_id IS NOT NULL")
        .groupBy(*SENSOR_KEY, "location")
        .agg(
            *named(
                devices="count_if(listed)",
                heard="count_if(NOT listed)",
                newest="max(arrival_time)",
            )
        )
    )
    aggregates = named(
        n_devices="sum(devices)",
        n_readings="sum(heard)",
        n_elsewhere="""if(any(location IS NOT NULL AND devices > 0),
                          sum(if(location IS NOT NULL AND devices = 0, heard, 0)), 0)""",
        last_arrival="max(newest)",
    )
    status = """CASE WHEN n_devices = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'silent'
        WHEN n_devices > 1 THEN 'cloned' WHEN n_elsewhere > 0 THEN 'misplaced' ELSE 'ok' END"""
    return (
        location_stats.groupBy(*SENSOR_KEY)
        .agg(*aggregates)
        .withColumns(expr_columns(status=status))
    )


def get_latest_attributes(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest non-null location and device type, resolved independently."""
    latest_exprs = {
        field: f"max_by({field}, struct(arrival_time, reading_id)) FILTER (WHERE {field} IS NOT NULL)"
        for field in _REPORTED_COLUMNS
    }
    return (
        readings.filter("sensor_id IS NOT NULL")
        .groupBy(*SENSOR_KEY)
        .agg(*named(**latest_exprs))
    )


def _upsert_reported_attributes(stored: DataFrame, reports: DataFrame) -> DataFrame:
    renamed = reports.withColumnsRenamed(
        {field: f"new_{field}" for field in _REPORTED_COLUMNS}
    )
    merged_values = {
        field: f"coalesce(new_{field}, {field})" for field in _REPORTED_COLUMNS
    }
    is_unchanged = " AND ".join(
        f"{value} <=> {field}" for field, value in merged_values.items()
    )
    updated = lookup_join(stored, renamed, SENSOR_KEY).withColumns(
        expr_columns(outcome=f"if({is_unchanged}, outcome, 'updated')", **merged_values)
    )
    unmatched = reports.join(
        stored.select(*SENSOR_KEY).distinct(), list(SENSOR_KEY), "left_anti"
    )
    inserted = unmatched.withColumns(expr_columns(outcome="'inserted'"))
    return updated.select(stored.columns).unionByName(
        inserted, allowMissingColumns=True
    )


class StoredRegistry:
    """A persisted copy of the registry. ``outcome`` records the last merge action applied to each row."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{SCHEMAS['device_sensors']}, outcome string"
        self._table = MergedTable(
            spark,
            root,
            schema,
            partition_by_hash(SENSOR_KEY),
            _upsert_reported_attributes,
        )

    def create(self, registry: DataFrame) -> None:
        """Write the initial registry snapshot."""
        self._table.create(registry.withColumns(expr_columns(outcome="'unchanged'")))

    def merge(self, readings: DataFrame, load: int | str) -> None:
        """Upsert the latest sensor attributes from the readings. No rows are deleted."""
        self._table.merge(get_latest_attributes(readings), load)

    def read(self) -> DataFrame:
        """Return all registry rows."""
        return self._table.read()
