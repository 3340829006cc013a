"""Quarantine invalid messages and deduplicate readings."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions.payload import is_json
from sensorloom.functions.sql import expr_columns, named, is_one_of
from sensorloom.model import TOPICS
from sensorloom.operators.messages import (
    MESSAGE_ID_COLUMNS,
    READING_COLUMNS,
    decode_text,
    parse_payloads,
)
from sensorloom.operators.readings import SENSOR_KEY
from sensorloom.operators.series import Series, series_max, series_min

_REJECTION_REASON_EXPR = f"""CASE
    WHEN NOT {is_one_of("topic", TOPICS)} THEN 'unknown_topic'
    WHEN coalesce(length(msg_value), 0) = 0 THEN 'empty'
    WHEN NOT is_valid_utf8(string(msg_value)) THEN 'bad_encoding'
    WHEN NOT is_object THEN if({is_json("payload")}, 'not_object', 'not_json')
    WHEN coalesce(sensor_id, '') = '' THEN 'no_sensor'
    WHEN reading_time IS NULL THEN 'bad_time'
    WHEN measure IS NULL THEN 'bad_measure' END"""


class Quarantine:
    """Stores accepted messages as typed readings and rejected messages in raw form, under one root."""

    _MESSAGE = "topic string, msg_partition bigint, msg_offset bigint, arrival_time timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def sort(self, messages: DataFrame) -> None:
        """Validate each distinct message against its topic's schema and write both outputs in one pass."""
        deduplicated = messages.select(
            *MESSAGE_ID_COLUMNS, "arrival_time", "msg_value"
        ).distinct()
        validated = parse_payloads(decode_text(deduplicated)).withColumns(
            expr_columns(reason=_REJECTION_REASON_EXPR)
        )
        outcome_columns = named(
            outcome="nvl2(reason, 'rejected', 'accepted')",
            msg_value="nvl2(reason, msg_value, NULL)",
        )
        output = validated.select(
            *MESSAGE_ID_COLUMNS,
            "arrival_time",
            *READING_COLUMNS,
            "reason",
            *outcome_columns,
        )
        storage.replace_partitions(output, self._root, ["outcome"])

    def accepted(self) -> DataFrame:
        """Return the readings that passed validation."""
        reading_schema = "reading_time timestamp_ntz, sensor_id string, location string, device_type string, measure double"
        return storage.read_folder(
            self._spark,
            f"{self._root}/outcome=accepted",
            f"{self._MESSAGE}, {reading_schema}",
        )

    def rejected(self) -> DataFrame:
        """Return the rejected messages with their raw bytes and the first validation rule each one failed."""
        schema = f"{self._MESSAGE}, reason string, msg_value binary"
        return storage.read_folder(
            self._spark, f"{self._root}/outcome=rejected", schema
        )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest arrival, and add ``n_copies`` and ``conflicting``.

    Duplicates match on everything except id and arrival time. Rows with a null sensor or reading time are
    never treated as duplicates. A reading conflicts if its sensor sent a different measure for the same time.
    """
    sensor_time_key = [*SENSOR_KEY, "reading_time"]
    has_key = "sensor_id IS NOT NULL AND reading_time IS NOT NULL"
    fallback_key = named(own_id=f"if({has_key}, NULL, reading_id)")
    deduplicated = (
        readings.groupBy(
            *sensor_time_key, "location", "device_type", "measure", *fallback_key
        )
        .agg(*named(first="min(struct(arrival_time, reading_id))", n_copies="count(*)"))
        .select(
            *sensor_time_key,
            "location",
            "device_type",
            "measure",
            "first.*",
            "n_copies",
        )
    )
    # Wrap the measure in a struct so that null is compared like any other value.
    series = Series.of(readings, sensor_time_key, ["reading_id"]).over(deduplicated)
    with_bounds = series.scan(
        low=series_min("struct(measure)"), high=series_max("struct(measure)")
    ).rows
    return with_bounds.select(
        *readings.columns, "n_copies", *named(conflicting=f"{has_key} AND low <> high")
    )
