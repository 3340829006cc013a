"""Message delivery metrics: consumer lag, message loss, latency and payload schema drift."""

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.payload import json_type
from sensorloom.functions.sql import expr_columns, named
from sensorloom.model import SHIFT_HOURS
from sensorloom.operators.messages import MESSAGE_ID_COLUMNS, decode_text, parse_members
from sensorloom.operators.quantiles import exact_quantiles
from sensorloom.operators.readings import SENSOR_KEY
from sensorloom.operators.series import Series, preceding_max
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.broker import PARTITION
from sensorloom.storage import checkpoint


def _infer_time_resolution(df: DataFrame, time_col: str) -> int:
    """Return the coarsest resolution (second, millisecond or microsecond) that fits all timestamps, in microseconds."""
    micros = clock.epoch_micros(time_col)
    resolution_expr = f"CASE 0 WHEN {micros} % {clock.MICROS_PER_SECOND} THEN {clock.MICROS_PER_SECOND} WHEN {micros} % 1000 THEN 1000 ELSE 1 END"
    return (
        df.selectExpr(f"min({resolution_expr})").first()[0] or clock.MICROS_PER_SECOND
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's offset lag at every commit, and flag offset rewinds.

    Messages are pre-aggregated to the resolution of the commit timestamps, then unioned with the commits
    into one timeline per partition. A running maximum over that timeline gives the log end offset.
    """
    consumer_key = ("group_name", *PARTITION)
    committed_offsets = commits.groupBy(*consumer_key, "commit_time").agg(
        *named(next_offset="max(next_offset)")
    )
    commit_events = (
        Series.of(commits, consumer_key, ["commit_time"])
        .over(committed_offsets)
        .with_previous(before="next_offset")
    )
    commit_events = commit_events.withColumns(
        expr_columns(instant=clock.epoch_micros("commit_time"))
    )
    arrival_micros = clock.epoch_micros("arrival_time")
    arrival_ceiling = f"{arrival_micros} + pmod(-{arrival_micros}, {_infer_time_resolution(commits, 'commit_time')})"
    arrivals = messages.groupBy(*PARTITION, *named(instant=arrival_ceiling)).agg(
        *named(msg_offset="max(msg_offset)")
    )
    # Arrivals have a null group_name, so they sort before commits with the same timestamp.
    timeline = checkpoint(arrivals.unionByName(commit_events, allowMissingColumns=True))
    series = Series.of(timeline, PARTITION, ["instant", "group_name"])
    lag_cols = named(
        end_offset="newest + 1",
        offset_lag="greatest(newest + 1 - next_offset, 0)",
        rewound="coalesce(next_offset < before, false)",
    )
    enriched_commits = series.scan(newest=preceding_max("msg_offset")).rows.filter(
        "group_name IS NOT NULL"
    )
    return enriched_commits.select(
        *consumer_key, "commit_time", "next_offset", *lag_cols
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    distinct_messages = messages.select(*MESSAGE_ID_COLUMNS, "arrival_time").distinct()
    series = Series.of(messages, PARTITION, ["msg_offset"]).over(distinct_messages)
    gap_cols = named(
        first_missing="lower + 1",
        last_missing="msg_offset - 1",
        n_missing="msg_offset - lower - 1",
        time_before="lower_time",
        time_after="arrival_time",
    )
    consecutive_pairs = series.with_previous(
        lower="msg_offset", lower_time="arrival_time"
    )
    return consecutive_pairs.select(*PARTITION, *gap_cols).filter("n_missing > 0")


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Profile each topic's top-level payload fields: JSON types, frequency, and first and last seen times."""
    distinct_messages = messages.select(
        *MESSAGE_ID_COLUMNS, "arrival_time", "msg_value"
    ).distinct()
    json_objects = parse_members(decode_text(distinct_messages)).filter(
        "members IS NOT NULL"
    )
    fields = json_objects.selectExpr(
        "topic",
        "arrival_time",
        "posexplode_outer(members) AS (position, field_name, value)",
    )
    # Count each object once: at its first field, or at the null row that an empty object produces.
    counts = fields.groupBy(
        "topic", "field_name", *named(json_type=json_type("value"))
    ).agg(
        *named(
            n_messages="count(*)",
            n_objects="count_if(coalesce(position, 0) = 0)",
            first_seen="min(arrival_time)",
            last_seen="max(arrival_time)",
        )
    )
    counts = checkpoint(counts)
    totals = counts.groupBy("topic").agg(*named(total="sum(n_objects)"))
    return lookup_join(
        counts.filter("field_name IS NOT NULL"), totals, ["topic"]
    ).selectExpr(
        "topic",
        "field_name",
        "json_type",
        "n_messages",
        "n_messages / total AS share",
        "first_seen",
        "last_seen",
        "count_if(json_type <> 'null') OVER (PARTITION BY topic, field_name) > 1 AS mixed_types",
    )


def _shift_key(time_expr: str) -> str:
    """Build a SQL expression that maps a timestamp to a chronologically sortable (date, shift start hour) struct."""
    when_clauses = " ".join(
        f"WHEN hour({time_expr}) < {hours.stop} THEN {hours.start}"
        for hours in SHIFT_HOURS.values()
    )
    return f"nvl2({time_expr}, struct(date({time_expr}) AS dt, CASE {when_clauses} END AS hr), NULL)"


def misfiled_readings(readings: DataFrame) -> DataFrame:
    """Count the readings per shift that a query by arrival partition correctly includes, wrongly includes or misses."""
    shift_keys = named(
        filed=_shift_key(clock.to_site_time("arrival_time")),
        due=_shift_key("reading_time"),
    )
    shift_pair_counts = readings.groupBy("topic", *shift_keys).agg(*named(n="count(*)"))
    conditions = {
        "n_filed": "slot = filed",
        "n_right": "due = filed",
        "n_from_earlier": "slot = filed AND due < filed",
        "n_from_later": "slot = filed AND due > filed",
        "n_untimed": "due IS NULL",
        "n_missed": "slot <> filed",
    }
    return (
        shift_pair_counts.withColumns(
            expr_columns(
                slot="explode(if(due <> filed, array(filed, due), array(filed)))"
            )
        )
        .groupBy("topic", *named(dt="slot.dt", shift=clock.shift_for_hour("slot.hr")))
        .agg(
            *named(
                **{
                    name: f"sum(if({condition}, n, 0))"
                    for name, condition in conditions.items()
                }
            )
        )
    )


def sensor_clock_offsets(
    readings: DataFrame, tolerance_seconds: float = 60
) -> DataFrame:
    """Compute exact delay percentiles per sensor. Slow delivery affects the tail; clock skew shifts the median."""
    delays = readings.dropna(subset=["sensor_id", "reading_time"]).withColumns(
        expr_columns(
            delay=clock.seconds_between(
                "reading_time", clock.to_site_time("arrival_time")
            )
        )
    )
    clock_status_expr = f"""CASE WHEN median_delay < -{tolerance_seconds} THEN 'ahead'
        WHEN median_delay > {tolerance_seconds} THEN 'behind' ELSE 'ok' END"""
    series = Series.of(
        delays.select(*SENSOR_KEY, "delay", "reading_id"),
        SENSOR_KEY,
        ["delay", "reading_id"],
    )
    quantiles = exact_quantiles(series, median_delay=0.5, p95_delay=0.95, max_delay=1)
    return quantiles.withColumnRenamed("n", "n_readings").withColumns(
        expr_columns(clock=clock_status_expr)
    )
