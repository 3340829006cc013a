"""Queries that build the datasets for dashboard panels."""

from datetime import datetime

from pyspark.sql import DataFrame

from sensorloom.functions.clock import time_literal
from sensorloom.functions.sql import (
    clamp,
    expr_columns,
    is_finite,
    literal,
    named,
    case_when,
)
from sensorloom.functions.text import fold_spelling, normalise_text
from sensorloom.operators.messages import filter_topics, parse_documents
from sensorloom.operators.readings import (
    HOUR_START,
    SENSOR_KEY,
    SHIFT,
    filter_valid_readings,
)
from sensorloom.operators.skew import lookup_join
from sensorloom.storage import checkpoint

# Width of a heatmap value band for each topic, in that topic's unit.
BAND_WIDTHS = {"temperature": 2, "humidity": 5, "pressure": 1, "light": 50, "sound": 5}
MAX_BAND_INDEX = 100

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def shift_summary(readings: DataFrame) -> DataFrame:
    """Aggregate readings per sensor, day and shift, including the mean for the same shift on the previous day."""
    aggregations = named(
        n_readings="count(*)",
        mean_measure="avg(measure)",
        sd_measure="stddev_samp(measure)",
        min_measure="min(measure)",
        max_measure="max(measure)",
        last_measure="max_by(measure, struct(reading_time, reading_id))",
    )
    window_clause = "OVER (PARTITION BY topic, sensor_id, shift ORDER BY dt)"
    previous_day_mean = (
        f"if(lag(dt) {window_clause} = dt - 1, lag(mean_measure) {window_clause}, NULL)"
    )
    shift_stats = (
        filter_valid_readings(readings)
        .groupBy(*SENSOR_KEY, *named(dt="date(reading_time)", shift=SHIFT))
        .agg(*aggregations)
    )
    return shift_stats.withColumns(expr_columns(mean_day_before=previous_day_mean))


def location_rollup(readings: DataFrame) -> DataFrame:
    """Roll up readings by room, site and fleet, ignoring case, surrounding spaces and Unicode form in locations."""
    raw_location_stats = (
        readings.filter(is_finite("measure"))
        .groupBy(*SENSOR_KEY, "location")
        .agg(
            *named(
                n="count(*)",
                total="sum(measure)",
                low="min(measure)",
                high="max(measure)",
            )
        )
    )
    rooms = raw_location_stats.withColumn(
        "room", normalise_text("location")
    ).withColumns(expr_columns(room="coalesce(nullif(trim(room), ''), 'unknown')"))
    grains_expr = "stack(3, 'room', room, 'site', substring_index(room, '/', 1), 'fleet', 'all') AS (grain, place)"
    aggregations = named(
        n_readings="sum(n)",
        n_sensors="count(DISTINCT sensor_id)",
        mean_measure="sum(total) / sum(n)",
        min_measure="min(low)",
        max_measure="max(high)",
    )
    return (
        rooms.selectExpr("*", grains_expr)
        .groupBy("topic", "grain", "place")
        .agg(*aggregations)
    )


def loudest_locations(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` loudest locations per day and shift, ranked by energy-averaged sound level (``leq``)."""
    sound_readings = readings.filter(
        "topic = 'sound' AND measure BETWEEN 0 AND 200"
    ).dropna(subset=["location", "reading_time"])
    levels = sound_readings.groupBy(
        "location", *named(dt="date(reading_time)", shift=SHIFT)
    ).agg(
        *named(
            leq="round(10 * log10(avg(pow(10, measure / 10))), 4)",
            peak="max(measure)",
            n_readings="count(*)",
        )
    )
    rank_cols = named(
        place_no="row_number() OVER (PARTITION BY dt, shift ORDER BY leq DESC, location)"
    )
    return levels.select(
        "dt", "shift", *rank_cols, "location", "leq", "peak", "n_readings"
    ).filter(f"place_no <= {top_n}")


def measure_heatmap(readings: DataFrame) -> DataFrame:
    """Count readings by topic, hour and value band, with each band's share of the hourly total."""
    width_expr = case_when(
        "topic", {topic: str(width) for topic, width in BAND_WIDTHS.items()}
    )
    band_expr = f"int(floor({clamp(f'measure / {width_expr}', -MAX_BAND_INDEX, MAX_BAND_INDEX)}))"
    band_counts = (
        filter_topics(readings, BAND_WIDTHS)
        .filter(f"reading_time IS NOT NULL AND {is_finite('measure')}")
        .groupBy("topic", *named(hour_start=HOUR_START, band=band_expr))
        .agg(*named(n_readings="count(*)"))
    )
    partition_clause = "PARTITION BY topic, hour_start"
    return band_counts.withColumns(
        expr_columns(
            share=f"n_readings / sum(n_readings) OVER ({partition_clause})",
            cumulative_share=f"sum(n_readings) OVER ({partition_clause} ORDER BY band) / sum(n_readings) OVER ({partition_clause})",
        )
    )


def chart_downsample(readings: DataFrame) -> DataFrame:
    """Apply M4 downsampling for line charts: keep the first, last, minimum and maximum reading per sensor and hour."""
    point_expr = "struct(reading_time, reading_id, measure)"
    agg_exprs = {
        "is_first": f"min({point_expr})",
        "is_last": f"max({point_expr})",
        "is_min": f"min(struct(measure, {point_expr} AS point)).point",
        "is_max": f"min(struct(-measure, {point_expr} AS point)).point",
    }
    hourly_extremes = (
        filter_valid_readings(readings)
        .groupBy(*SENSOR_KEY, *named(hour_start=HOUR_START))
        .agg(*named(**agg_exprs))
    )
    points = hourly_extremes.withColumns(
        expr_columns(point=f"explode(array_distinct(array({', '.join(agg_exprs)})))")
    )
    flag_cols = named(
        **{flag: f"{flag}.reading_id = point.reading_id" for flag in agg_exprs}
    )
    return points.select(
        "point.reading_id",
        *SENSOR_KEY,
        "hour_start",
        "point.reading_time",
        "point.measure",
        *flag_cols,
    )


def search_readings(
    readings: DataFrame, word: str, start: datetime, end: datetime, top_n: int = 100
) -> DataFrame:
    """Return each topic's latest readings in [start, end) whose location contains ``word``, with ``total_hits``.

    Matching ignores case and Unicode form but is accent-sensitive. Each distinct location is tokenised
    only once per topic.
    """
    in_range = readings.filter(
        f"reading_time >= {time_literal(start)} AND reading_time < {time_literal(end)}"
    )
    tokens_expr = f"regexp_extract_all(text, {literal(_WORD_PATTERN)}, 0)"
    location_counts = (
        in_range.groupBy("topic", "location")
        .count()
        .withColumn("text", normalise_text("location"))
    )
    matched_locations = checkpoint(
        location_counts.filter(
            f"array_contains({tokens_expr}, {literal(fold_spelling(word))})"
        ).drop("text")
    )
    rank_cols = named(
        hit_no="row_number() OVER (PARTITION BY topic ORDER BY reading_time DESC, reading_id DESC)"
    )
    latest_hits = (
        lookup_join(in_range, matched_locations, ["topic", "location"], "inner")
        .select(
            "topic", *rank_cols, "reading_id", "sensor_id", "location", "reading_time"
        )
        .filter(f"hit_no <= {top_n}")
    )
    return latest_hits.join(
        matched_locations.groupBy("topic").agg(*named(total_hits="sum(count)")), "topic"
    )


def hourly_index_panel(documents: DataFrame) -> DataFrame:
    """Compute a search index's document count, sensor count and measure statistics per source topic and local hour."""
    readings = parse_documents(documents)
    aggregations = named(
        n_docs="count(*)",
        n_sensors="count(DISTINCT sensor_id)",
        mean_measure="avg(measure)",
        min_measure="min(measure)",
        max_measure="max(measure)",
    )
    return readings.groupBy(*named(source_topic="topic", hour_start=HOUR_START)).agg(
        *aggregations
    )
