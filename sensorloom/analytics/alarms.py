"""Gas alarm analytics: per-sensor episodes, environmental context and site-level incidents."""

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, is_finite, named, is_one_of
from sensorloom.model import GAS_TOPIC
from sensorloom.operators.readings import (
    SENSOR_KEY,
    TIME_ORDER,
    filter_gas_readings,
    build_sensor_series,
    with_held_until,
)
from sensorloom.operators.runs import find_runs
from sensorloom.operators.samples import PAIRED_COLUMNS
from sensorloom.operators.series import (
    Series,
    next_non_null,
    previous_non_null,
    running_sum,
)
from sensorloom.storage import checkpoint


def _select_gas_flags(readings: DataFrame) -> DataFrame:
    return filter_gas_readings(readings).select(
        *SENSOR_KEY, *TIME_ORDER, "location", "measure"
    )


def gas_alarm_episodes(readings: DataFrame) -> DataFrame:
    """Group each sensor's consecutive alarms into episodes with start, end and duration.

    Ongoing episodes have a null ``cleared_at``.
    """
    # Alarm and clear runs alternate, so every second run is an episode.
    episode_cols = named(
        episode_no="(run_no + 1) div 2",
        location="location",
        started_at="reading_time",
        last_alarm_at="run_end",
        cleared_at="next_start",
        duration_seconds=clock.seconds_between("reading_time", "next_start"),
        n_readings="run_length",
    )
    return (
        find_runs(build_sensor_series(_select_gas_flags(readings)), "measure")
        .filter("measure = 1")
        .select("sensor_id", *episode_cols)
    )


def alarm_context(readings: DataFrame, max_age_seconds: int = clock.HOUR) -> DataFrame:
    """Enrich each alarm with the latest temperature and humidity at its location within ``max_age_seconds``.

    The as-of join scans both sides as one ordered timeline per location, which avoids generating row pairs.
    """
    topic_filter = f"(topic = '{GAS_TOPIC}' AND measure = 1) OR ({is_one_of('topic', PAIRED_COLUMNS)} AND location IS NOT NULL)"
    timeline = (
        readings.filter(
            f"reading_time IS NOT NULL AND {is_finite('measure')} AND ({topic_filter})"
        )
        .select(*SENSOR_KEY, *TIME_ORDER, "location", "measure")
        .withColumns(expr_columns(is_alarm=f"topic = '{GAS_TOPIC}'"))
    )
    latest_scans, context_exprs = {}, {}
    for topic in PAIRED_COLUMNS:
        latest_col = f"last_{topic}"
        is_recent = f"{latest_col}.reading_time >= {clock.plus_seconds('reading_time', -max_age_seconds)}"
        latest_scans[latest_col] = previous_non_null(
            f"if(topic = '{topic}', struct(measure, reading_time), NULL)"
        )
        context_exprs[topic] = f"if({is_recent}, {latest_col}.measure, NULL)"
        context_exprs[f"{topic}_time"] = (
            f"if({is_recent}, {latest_col}.reading_time, NULL)"
        )
    series = Series.of(
        timeline, ["location"], ["reading_time", "is_alarm", "reading_id"]
    )
    alarms = series.scan(**latest_scans).rows.filter("is_alarm")
    return alarms.select(
        "reading_id", "sensor_id", "location", "reading_time", *named(**context_exprs)
    )


def site_alarm_incidents(
    readings: DataFrame, max_hold_seconds: int = clock.HOUR
) -> DataFrame:
    """Merge each site's alarm intervals into incidents, with distinct and peak concurrent sensor counts.

    A sweep line over start and end events keeps a running count of active alarms. Starts sort before ends at
    the same timestamp, so adjacent intervals merge. The peak is measured after the last event at each timestamp.
    """
    alarms = (
        with_held_until(_select_gas_flags(readings), max_hold_seconds)
        .filter("measure = 1 AND location IS NOT NULL AND held_until > reading_time")
        .withColumns(expr_columns(site="substring_index(location, '/', 1)"))
    )
    endpoints_expr = (
        "stack(2, reading_time, false, held_until, true) AS (instant, is_end)"
    )
    events = checkpoint(
        alarms.selectExpr("site", "sensor_id", "reading_id", endpoints_expr)
    )
    incident_series = (
        Series.of(events, ["site"], ["instant", "is_end", "reading_id"])
        .scan(
            sounding=running_sum("if(is_end, -1, 1)"),
            next_instant=next_non_null("instant"),
        )
        .scan(incident=running_sum("int(sounding = 1 AND NOT is_end)"))
    )
    aggregations = named(
        started_at="min(instant)",
        ended_at="max(instant)",
        n_sensors="count(DISTINCT sensor_id)",
        peak_sensors="max(if(next_instant > instant, sounding, 0))",
    )
    return (
        incident_series.rows.groupBy("site", "incident")
        .agg(*aggregations)
        .drop("incident")
    )
