"""Incrementally updated tables for live dashboards. Late and out-of-order rows are never dropped.

Each batch is reduced to one row per key and added to a ``CompactedState``, so its cost scales with its own size.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named
from sensorloom.maintenance.increments import (
    HOUR_MERGE_AGGREGATES,
    HOUR_KEY,
    HOUR_SCHEMA,
    aggregate_hourly,
    with_means,
)
from sensorloom.model import GAS_TOPIC
from sensorloom.operators.messages import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_ID_SCHEMA,
    decode_text,
    filter_topics,
    parse_payloads,
)
from sensorloom.operators.readings import CLOCK_IS_PLAUSIBLE, IS_COMPLETE, SENSOR_KEY
from sensorloom.operators.samples import PAIR_IS_VALID, get_latest_valid_samples
from sensorloom.operators.shifts import SHIFT_KEY
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.merged_table import newest_rows
from sensorloom.streaming.runner import MicroBatchJob
from sensorloom.streaming.state import CompactedState, IdDeduplicator, hour_bucket_expr


def _parse_complete_readings(messages: DataFrame) -> DataFrame:
    return parse_payloads(decode_text(filter_topics(messages))).filter(IS_COMPLETE)


def _make_aggregator(
    keys: Sequence[str], **aggregates: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(*named(**aggregates))


class LastValidSamples(MicroBatchJob):
    """Maintain the latest valid sample per device from a stream of samples."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """device_id bigint, sample_id bigint, sample_time timestamp_ntz, temperature double,
            humidity double, gas_status int, light double, sound double"""
        keep_latest = partial(
            newest_rows, keys=["device_id"], order=["sample_time", "sample_id"]
        )
        self._table = CompactedState(spark, f"{folder}/table", schema, keep_latest)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(get_latest_valid_samples(batch), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class LatestReadings(MicroBatchJob):
    """Maintain the latest reading per sensor from a stream of messages."""

    _ORDER = ("reading_time", "arrival_time", "msg_partition", "msg_offset")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """topic string, sensor_id string, reading_time timestamp_ntz, measure double,
            location string, arrival_time timestamp_ntz, msg_partition bigint, msg_offset bigint"""
        keep_latest = partial(newest_rows, keys=SENSOR_KEY, order=self._ORDER)
        self._table = CompactedState(spark, f"{folder}/table", schema, keep_latest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = _parse_complete_readings(stream).filter(CLOCK_IS_PLAUSIBLE)
        return readings.select(*SENSOR_KEY, *self._ORDER, "measure", "location")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(newest_rows(batch, SENSOR_KEY, self._ORDER), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("msg_partition", "msg_offset")


class HourlyStats(MicroBatchJob):
    """Aggregate deduplicated messages per sensor and event-time hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = IdDeduplicator(
            spark, f"{folder}/seen", MESSAGE_ID_SCHEMA, hour_bucket_expr("arrival_time")
        )
        self._table = CompactedState(
            spark,
            f"{folder}/table",
            HOUR_SCHEMA,
            _make_aggregator(HOUR_KEY, **HOUR_MERGE_AGGREGATES),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream).select(
            *MESSAGE_ID_COLUMNS, "arrival_time", "msg_value"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self._seen.first_deliveries(batch, batch_id) as deduplicated:
            self._table.add(
                aggregate_hourly(_parse_complete_readings(deduplicated), batch_id),
                batch_id,
            )

    def read(self) -> DataFrame:
        return with_means(self._table.read()).drop("first_load", "last_load")


class SlidingAlarmRate(MicroBatchJob):
    """Compute the gas alarm rate per registered location over sliding windows from a stream of readings.

    The registry is reloaded from ``registry_path`` for every batch, so changes apply to subsequent batches only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry_path: str,
        length: str = "15 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        self._registry_path = registry_path
        self._length = length
        self._slide = slide
        schema = """listed_location string, window_start timestamp_ntz, window_end timestamp_ntz,
            n_readings bigint, n_alarms bigint"""
        keys = ["listed_location", "window_start", "window_end"]
        merge_counts = _make_aggregator(
            keys, n_readings="sum(n_readings)", n_alarms="sum(n_alarms)"
        )
        self._table = CompactedState(spark, f"{folder}/table", schema, merge_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        gas_readings = stream.filter(
            f"topic = '{GAS_TOPIC}' AND reading_time IS NOT NULL AND measure IN (0, 1)"
        )
        return gas_readings.select("sensor_id", "reading_time", "measure")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        registry = filter_topics(
            self.spark.read.parquet(self._registry_path), [GAS_TOPIC]
        )
        sensor_locations = registry.groupBy("sensor_id").agg(
            *named(location="min_by(location, device_id)")
        )
        window = F.window("reading_time", self._length, self._slide)
        counts = (
            lookup_join(batch, sensor_locations, ["sensor_id"])
            .groupBy(*named(listed_location="coalesce(location, 'unlisted')"), window)
            .agg(*named(n_readings="count(*)", n_alarms="count_if(measure = 1)"))
            .withColumns(
                expr_columns(window_start="window.start", window_end="window.end")
            )
        )
        self._table.add(counts.drop("window"), batch_id)

    def read(self) -> DataFrame:
        """Return the windows with at least one alarm."""
        return (
            self._table.read()
            .filter("n_alarms > 0")
            .withColumns(expr_columns(alarm_rate="n_alarms / n_readings"))
        )


class DeviceSessions(MicroBatchJob):
    """Sessionize samples per device. An inactivity gap longer than ``gap_seconds`` ends a session.

    Samples in the same ``gap_seconds`` time bucket always share a session. They are pre-aggregated into one span
    before the shuffle, so a device that polls continuously does not cause skew.
    """

    _SPAN = {
        "started_at": "min(started_at)",
        "ended_at": "max(ended_at)",
        "n_samples": "sum(n_samples)",
        "n_failed": "sum(n_failed)",
        "n_alarms": "sum(n_alarms)",
    }

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = clock.HOUR):
        super().__init__(spark, folder)
        self._gap = gap_seconds
        self._seen = IdDeduplicator(
            spark, f"{folder}/seen", "sample_id bigint", hour_bucket_expr("sample_time")
        )
        schema = """device_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_samples bigint,
            n_failed bigint, n_alarms bigint"""
        self._table = CompactedState(spark, f"{folder}/table", schema, self._join_spans)

    def prepare(self, stream: DataFrame) -> DataFrame:
        flags = named(failed=f"NOT {PAIR_IS_VALID}", alarm="gas_pin = 0")
        return stream.select("sample_id", "device_id", "sample_time", *flags)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        aggregates = named(
            started_at="min(sample_time)",
            ended_at="max(sample_time)",
            n_samples="count(*)",
            n_failed="count_if(failed)",
            n_alarms="count_if(alarm)",
        )
        with self._seen.first_deliveries(batch, batch_id) as deduplicated:
            spans = deduplicated.groupBy(
                "device_id", *named(slot=clock.floor_time("sample_time", self._gap))
            ).agg(*aggregates)
            self._table.add(spans, batch_id)

    def _join_spans(self, spans: DataFrame) -> DataFrame:
        window = "PARTITION BY device_id ORDER BY started_at, ended_at"
        max_previous_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            spans.withColumns(
                expr_columns(
                    opens=f"started_at > {clock.plus_seconds(max_previous_end, self._gap)}"
                )
            )
            .withColumns(expr_columns(session=f"count_if(opens) OVER ({window})"))
            .groupBy("device_id", "session")
            .agg(*named(**self._SPAN))
            .drop("session")
        )

    def read(self) -> DataFrame:
        return self._table.read()


class ShiftTotals(MicroBatchJob):
    """Maintain running totals per topic, day and shift from a stream of archived payloads."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "topic string, dt date, shift string, n_lines bigint, n_measures bigint, total double"
        merge_totals = _make_aggregator(
            SHIFT_KEY,
            n_lines="sum(n_lines)",
            n_measures="sum(n_measures)",
            total="sum(total)",
        )
        self._table = CompactedState(spark, f"{folder}/table", schema, merge_totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_payloads(stream).select(
            "topic", "dt", *named(shift=clock.shift_for_hour("hr")), "measure"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        aggregates = named(
            n_lines="count(*)", n_measures="count(measure)", total="sum(measure)"
        )
        self._table.add(batch.groupBy(*SHIFT_KEY).agg(*aggregates), batch_id)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .withColumns(expr_columns(mean_measure="try_divide(total, n_measures)"))
            .drop("total")
        )
