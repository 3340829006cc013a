"""Approximate aggregations using bounded-size sketches, and stratified sampling for previews."""

import math

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, is_finite, named
from sensorloom.operators.readings import SENSOR_KEY, filter_valid_readings

# Merge sketches in two stages so that no single task receives one from every input split.
_MERGE_BUCKET_EXPR = "spark_partition_id() % 256"


def approx_measure_quantiles(readings: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each topic, per day and over ``all`` days.

    At the default size, a KLL sketch keeps the rank error near 0.001 regardless of the row count.
    """
    quantile_exprs = {
        f"p{percent}": f"kll_sketch_get_quantile_double(sketch, {percent / 100})"
        for percent in (50, 95, 99)
    }
    return (
        readings.filter(f"reading_time IS NOT NULL AND {is_finite('measure')}")
        .withColumns(expr_columns(dt="date(reading_time)", lane=_MERGE_BUCKET_EXPR))
        .groupBy("topic", "dt", "lane")
        .agg(
            *named(
                n="count(*)", sketch=f"kll_sketch_agg_double(measure, {sketch_size})"
            )
        )
        .withColumns(expr_columns(period="explode(array(string(dt), 'all'))"))
        .groupBy("topic", "period")
        .agg(
            *named(
                n_readings="sum(n)",
                sketch=f"kll_merge_agg_double(sketch, {sketch_size})",
            )
        )
        .select("topic", "period", "n_readings", *named(**quantile_exprs))
    )


class ActiveSensors:
    """Stores one HyperLogLog sketch of sensor IDs per topic and site-local hour.

    With ``precision`` 14, a sketch takes at most 16 KB and has a standard error of 0.8 percent.
    """

    def __init__(self, spark: SparkSession, root: str, precision: int = 14):
        self._spark = spark
        self._root = root
        self._precision = precision

    def summarise(self, readings: DataFrame) -> None:
        """Build hourly sketches and overwrite their date partitions. The input must cover complete days."""
        local_arrival_expr = clock.to_site_time("arrival_time")
        sketches_df = (
            readings.filter("sensor_id IS NOT NULL")
            .groupBy(
                "topic",
                *named(
                    dt=f"date({local_arrival_expr})", hr=f"hour({local_arrival_expr})"
                ),
            )
            .agg(
                *named(
                    n_rows="count(*)",
                    sketch=f"hll_sketch_agg(xxhash64(sensor_id), {self._precision})",
                )
            )
        )
        storage.replace_partitions(sketches_df, self._root, ["dt"])

    def read(self) -> DataFrame:
        """Merge the stored sketches into row counts and active sensor estimates per hour, per day and over ``all`` days."""
        schema = "topic string, dt date, hr int, n_rows bigint, sketch binary"
        return (
            storage.read_folder(self._spark, self._root, schema)
            .withColumns(
                expr_columns(
                    period=f"explode(array({clock.hour_label('dt', 'hr')}, string(dt), 'all'))"
                )
            )
            .groupBy("topic", "period")
            .agg(
                *named(
                    n_rows="sum(n_rows)",
                    active_sensors="hll_sketch_estimate(hll_union_agg(sketch))",
                )
            )
        )


def approx_heavy_senders(
    readings: DataFrame, min_share: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """Find sensors that sent at least ``min_share`` of all rows, in one pass with frequent-item sketches.

    The count error is at most ``max_error`` times the total row count, so sensors up to twice this
    error below ``min_share`` may appear as false positives.
    """
    max_items_tracked = math.ceil(4 / max_error)
    threshold = min_share - max_error
    partial_sketches_df = (
        readings.filter("sensor_id IS NOT NULL")
        .select(
            *named(
                sensor="concat(length(topic), ':', topic, sensor_id)",
                lane=_MERGE_BUCKET_EXPR,
            )
        )
        .groupBy("lane")
        .agg(
            *named(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(sensor, {max_items_tracked})",
            )
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(1 / (threshold - max_error))})"
    # Group by a constant so empty input yields no rows; a global aggregate would have no sketch to read.
    merged_df = partial_sketches_df.groupBy(*named(scope="'all'")).agg(
        *named(total_rows="sum(n)", top=top_k_expr)
    )
    key_part_cols = expr_columns(
        size="int(substring_index(sensor, ':', 1))",
        names="substr(sensor, instr(sensor, ':') + 1)",
    )
    return (
        merged_df.selectExpr("inline(top) AS (sensor, est_rows)", "total_rows")
        .filter(f"est_rows >= {threshold}D * total_rows")
        .withColumns(key_part_cols)
        .selectExpr(
            "left(names, size) AS topic",
            "substr(names, size + 1) AS sensor_id",
            "est_rows",
            "total_rows",
        )
    )


def sample_per_sensor(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Randomly sample up to ``size`` readings per sensor, with weights that sum to its reading count.

    Selecting the readings with the smallest hashes makes the sample independent of row order, and each
    input split shuffles at most ``size`` rows per sensor.
    """
    valid_df = filter_valid_readings(readings).select(
        *SENSOR_KEY, "reading_id", "reading_time", "measure"
    )
    sensor_window = "PARTITION BY topic, sensor_id"
    hash_rank_expr = f"row_number() OVER ({sensor_window} ORDER BY xxhash64(reading_id, {seed}), reading_id)"
    sampled_df = valid_df.withColumns(expr_columns(lot=hash_rank_expr)).filter(
        f"lot <= {size}"
    )
    return sampled_df.join(
        valid_df.groupBy(*SENSOR_KEY).agg(*named(n_readings="count(*)")),
        list(SENSOR_KEY),
    ).selectExpr(
        *SENSOR_KEY,
        f"row_number() OVER ({sensor_window} ORDER BY reading_id) AS pick_no",
        "reading_id",
        "reading_time",
        "measure",
        "n_readings",
        f"n_readings / least(n_readings, {size}) AS weight",
    )
