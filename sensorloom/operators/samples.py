"""Transform raw device samples into JSON messages. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import (
    expr_columns,
    finite_or_null,
    is_finite,
    named,
    is_one_of,
    case_when,
)
from sensorloom.model import GAS_TOPIC, MEASURE_FIELDS, SITE_ZONE, TOPICS
from sensorloom.operators.messages import ENVELOPE_COLUMNS
from sensorloom.operators.skew import lookup_join

# Both values come from the same chip, so a failed read of either invalidates the pair.
PAIRED_COLUMNS = ("temperature", "humidity")


def all_finite(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether all columns are finite. It never evaluates to null."""
    return f"coalesce({' AND '.join(map(is_finite, columns))}, false)"


PAIR_IS_VALID = all_finite(PAIRED_COLUMNS)


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by ``sample_id``. Rows with the same ID are assumed to be identical."""
    return samples.dropDuplicates(["sample_id"])


def nullify_incomplete_pairs(
    samples: DataFrame, columns: Sequence[str] = PAIRED_COLUMNS
) -> DataFrame:
    """Set all ``columns`` to null where any of them is null or non-finite. Zero is a valid value."""
    is_valid = all_finite(columns)
    return samples.withColumns(
        expr_columns(
            **{column: f"if({is_valid}, {column}, NULL)" for column in columns}
        )
    )


def flag_gas(samples: DataFrame, pin_column: str = "gas_pin") -> DataFrame:
    """Add ``gas_status``. The detector pin is active-low, so 0 maps to 1 (alarm) and other levels map to 0."""
    return samples.withColumns(expr_columns(gas_status=f"int({pin_column} = 0)"))


def samples_to_readings(samples: DataFrame) -> DataFrame:
    """Unpivot each sample into five (``topic``, ``measure``) rows, or three if the paired columns are invalid."""
    columns_by_topic = {
        topic: "gas_status" if topic == GAS_TOPIC else topic for topic in TOPICS
    }
    stack_args = ", ".join(
        f"'{topic}', {finite_or_null(f'double({name})')}"
        for topic, name in columns_by_topic.items()
    )
    return (
        flag_gas(nullify_incomplete_pairs(samples))
        .selectExpr(
            "sample_id",
            "device_id",
            "sample_time",
            f"stack({len(columns_by_topic)}, {stack_args}) AS (topic, measure)",
        )
        .filter(f"measure IS NOT NULL OR NOT {is_one_of('topic', PAIRED_COLUMNS)}")
    )


def attach_device_metadata(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join sensor metadata from the device registry. Unregistered sensors get null metadata."""
    return lookup_join(
        readings,
        devices.select("device_id", "topic", *ENVELOPE_COLUMNS),
        ["device_id", "topic"],
    )


def stamp_local_time(readings: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """Add ``wire_time``: ``sample_time`` formatted in the device's local time zone."""
    return readings.withColumns(
        expr_columns(
            wire_time=clock.format_wire_time(clock.to_site_time("sample_time", zone))
        )
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialise each reading to UTF-8 JSON in ``msg_value``. Null fields are included; the gas flag is an integer."""

    def build_payload_expr(topic: str) -> str:
        measure_expr = "int(measure)" if topic == GAS_TOPIC else "measure"
        fields = f"wire_time AS timestamp, sensor_id, location, {measure_expr} AS {MEASURE_FIELDS[topic]}, device_type"
        return f"binary(to_json(struct({fields}), map('ignoreNullFields', 'false')))"

    return readings.withColumns(
        expr_columns(
            msg_value=case_when(
                "topic", {topic: build_payload_expr(topic) for topic in TOPICS}
            )
        )
    )


def samples_to_messages(
    samples: DataFrame, devices: DataFrame, zone: str = SITE_ZONE
) -> DataFrame:
    """Convert samples to broker messages with null keys.

    A real broker assigns offsets and timestamps itself. For the folder-based broker, ``sample_id`` is used as
    the offset and ``sample_time`` as the arrival time, so a duplicate sample looks like a redelivery.
    """
    readings = stamp_local_time(
        attach_device_metadata(samples_to_readings(samples), devices), zone
    )
    return encode_readings(readings).select(
        "topic",
        "msg_value",
        *named(
            msg_partition="0L",
            msg_offset="sample_id",
            arrival_time="sample_time",
            msg_key="binary(NULL)",
        ),
    )


def get_latest_valid_samples(samples: DataFrame) -> DataFrame:
    """Return each device's latest sample with valid temperature and humidity. All values come from that sample."""
    latest_expr = "max(struct(sample_time, sample_id, temperature, humidity, gas_status, light, sound))"
    output_columns = (
        "sample_id",
        "sample_time",
        "temperature",
        "humidity",
        "gas_status",
        "light",
        "sound",
    )
    return (
        flag_gas(samples.filter(PAIR_IS_VALID))
        .groupBy("device_id")
        .agg(*named(newest=latest_expr))
        .select("device_id", *(f"newest.{name}" for name in output_columns))
    )
