"""Query readings by sensor type, day and shift.

A payload's shift is determined by its hour partition, never by the timestamp in the payload.
"""

from datetime import date

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named, translate
from sensorloom.model import (
    MEASURE_FIELDS,
    SENSOR_NAMES,
    SHIFT_HOURS,
    SHIFT_NAMES,
    ShiftRequest,
)
from sensorloom.operators.messages import (
    ENVELOPE_COLUMNS,
    filter_topics,
    parse_event_time,
    parse_payloads,
)
from sensorloom.operators.report import format_report

SHIFT_KEY = ("topic", "dt", "shift")


def filter_shift(df: DataFrame, day: date, shift: str) -> DataFrame:
    """Filter to rows whose ``dt`` and ``hr`` fall within the shift. On an archive this prunes partitions."""
    hours = SHIFT_HOURS[shift]
    return df.filter(
        f"dt = DATE '{day.isoformat()}' AND hr >= {hours.start} AND hr < {hours.stop}"
    )


def query_shift_readings(
    payloads: DataFrame,
    request: ShiftRequest,
    zone: str | None = None,
    drop_invalid: bool = False,
    order_by: tuple[str, ...] = (),
) -> DataFrame:
    """Parse the hour-partitioned payloads matching ``request``, aliasing the measure to the sensor's field name.

    A payload that is not a JSON object produces a row of nulls unless ``drop_invalid`` is set. If ``zone``
    is given, epoch timestamps are also parsed and ``event_time_utc`` is added.
    """
    readings = parse_payloads(
        filter_shift(
            filter_topics(payloads, [request.topic]), request.day, request.shift
        )
    )
    columns = [
        "reading_time",
        *ENVELOPE_COLUMNS,
        f"measure AS {MEASURE_FIELDS[request.topic]}",
    ]
    if drop_invalid:
        readings = readings.filter("is_object")
    if zone:
        readings = parse_event_time(readings, zone)
        columns.append("event_time_utc")
    if order_by:
        readings = readings.orderBy(*order_by)
    return readings.selectExpr(*columns)


def format_shift_table(readings: DataFrame) -> DataFrame:
    """Format shift readings for display. Headers come from the schema, so missing values never drop a column."""
    return format_report(readings.withColumnRenamed("reading_time", "timestamp"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's validation ``status`` and, if valid, its ``SHIFT_KEY`` columns.

    This is the DataFrame equivalent of ``ShiftRequest.parse``.
    """
    parsed_df = requests.withColumns(
        expr_columns(
            topic=translate("sensor", SENSOR_NAMES),
            dt=clock.parse_day("fecha"),
            shift=translate("turno", SHIFT_NAMES),
        )
    )
    status_expr = """CASE
        WHEN '' IN (coalesce(sensor, ''), coalesce(fecha, ''), coalesce(turno, '')) THEN 'missing_parameter'
        WHEN shift IS NULL THEN 'bad_shift'
        WHEN topic IS NULL THEN 'bad_sensor'
        WHEN dt IS NULL THEN 'bad_date'
        ELSE 'ok' END"""
    shift_key_exprs = {
        column: f"if(status = 'ok', {column}, NULL)" for column in SHIFT_KEY
    }
    return parsed_df.withColumns(expr_columns(status=status_expr)).select(
        "request_id", "status", *named(**shift_key_exprs)
    )
