"""Order-sensitive monitors. Their input streams must deliver batches in arrival order.

Rows within a batch may be unordered. Each monitor prepends its previous state to the batch as ordinary
rows and processes them together, so results do not depend on batch boundaries.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, is_finite, named
from sensorloom.model import GAS_TOPIC
from sensorloom.operators.readings import CLOCK_IS_PLAUSIBLE, SENSOR_KEY, get_time_range
from sensorloom.operators.series import (
    Series,
    preceding_max,
    following_max,
    running_sum,
    series_sum,
)
from sensorloom.sources.batch_output import BatchOutput
from sensorloom.sources.merged_table import newest_rows
from sensorloom.sources.tables import SCHEMAS
from sensorloom.streaming.runner import MicroBatchJob
from sensorloom.streaming.state import DoubleBufferedState

ARRIVAL_ORDER = ("arrival_time", "reading_id")


class OutOfOrderBatchError(RuntimeError):
    """Raised when a batch contains a row that arrived before a row in an earlier batch."""


class OrderedMonitor(MicroBatchJob):
    """Base class for jobs that fail on out-of-order batches, with state unchanged, to avoid incorrect results."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._reached = DoubleBufferedState(
            spark, f"{folder}/reached", "newest timestamp_ntz"
        )

    @abstractmethod
    def advance(self, batch: DataFrame, batch_id: int, now: str) -> None:
        """Process a batch that passed the ordering check. ``now`` is the latest arrival time as a SQL literal."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (watermark,) = self._reached.before(batch_id).first() or [None]
        with storage.cached(batch):
            min_arrival, max_arrival = get_time_range(batch, "arrival_time")
            if min_arrival and watermark and min_arrival < watermark:
                raise OutOfOrderBatchError(
                    f"batch {batch_id} goes back to {min_arrival}, but arrivals had reached {watermark}"
                )
            now = clock.time_literal(max_arrival or watermark)
            self.advance(batch, batch_id, now)
        self._reached.leave(self.spark.sql(f"SELECT {now} AS newest"), batch_id)


class DedupeMessages(OrderedMonitor):
    """Drop messages whose payload was seen on the same topic at most ``horizon_seconds`` earlier.

    Only the first of the identical payloads in a ``horizon_seconds`` time bucket can be new, so bursts of
    duplicates are collapsed before the shuffle. Payloads are tracked by SHA-256 digest until they expire.
    """

    def __init__(
        self, spark: SparkSession, folder: str, horizon_seconds: int = clock.HOUR
    ):
        super().__init__(spark, folder)
        self._horizon = horizon_seconds
        self.recent = DoubleBufferedState(
            spark,
            f"{folder}/recent",
            "topic string, digest binary, last_seen timestamp_ntz",
        )
        schema = "topic string, msg_partition bigint, msg_offset bigint, arrival_time timestamp_ntz, msg_value binary"
        self._kept = BatchOutput(spark, f"{folder}/kept", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("msg_key").withColumns(
            expr_columns(digest="unhex(sha2(msg_value, 256))")
        )

    def advance(self, batch: DataFrame, batch_id: int, now: str) -> None:
        first_message = (
            "min(struct(arrival_time, msg_partition, msg_offset, msg_value))"
        )
        buckets = (
            batch.groupBy(
                "topic",
                "digest",
                *named(slot=clock.floor_time("arrival_time", self._horizon)),
            )
            .agg(*named(message=first_message, last_seen="max(arrival_time)"))
            .unionByName(self.recent.before(batch_id), allowMissingColumns=True)
        )
        window = "OVER (PARTITION BY topic, digest ORDER BY slot NULLS FIRST)"
        window_columns = expr_columns(
            seen_before=f"lag(last_seen) {window}",
            is_latest=f"lead(slot) {window} IS NULL",
        )
        with storage.cached(buckets.withColumns(window_columns)) as df:
            is_new = f"coalesce(message.arrival_time > {clock.plus_seconds('seen_before', self._horizon)}, true)"
            self._kept.append(
                df.filter(f"message IS NOT NULL AND {is_new}").select(
                    "topic", "message.*"
                ),
                batch_id,
            )
            expiry_cutoff = clock.plus_seconds(now, -self._horizon)
            self.recent.leave(
                df.filter(f"is_latest AND last_seen >= {expiry_cutoff}"), batch_id
            )

    def read(self) -> DataFrame:
        return self._kept.read()


class HeatAlerts(OrderedMonitor):
    """Raise a sensor's alert at ``raise_at`` and clear it at the lower ``clear_at``. Hysteresis prevents flapping."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raise_at: float = 30.0,
        clear_at: float = 28.0,
    ):
        super().__init__(spark, folder)
        if clear_at >= raise_at:
            raise ValueError("an alert must clear below the temperature that raises it")
        self._raise_at = float(raise_at)
        self._clear_at = float(clear_at)
        schema = """reading_id bigint, sensor_id string, alert_no bigint, transition string,
            arrival_time timestamp_ntz, measure double"""
        self._last_change = DoubleBufferedState(spark, f"{folder}/last_change", schema)
        self._changes = BatchOutput(spark, f"{folder}/changes", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        target_state = f"""CASE WHEN measure >= {self._raise_at}D THEN 'raised'
                            WHEN measure <= {self._clear_at}D THEN 'cleared' END"""
        return (
            stream.filter(
                f"topic = 'temperature' AND sensor_id IS NOT NULL AND {is_finite('measure')}"
            )
            .select(
                "sensor_id", *ARRIVAL_ORDER, "measure", *named(transition=target_state)
            )
            .filter("transition IS NOT NULL")
        )

    def advance(self, batch: DataFrame, batch_id: int, now: str) -> None:
        previous_state = self._last_change.before(batch_id)
        combined = batch.unionByName(
            previous_state, allowMissingColumns=True
        ).withColumns(expr_columns(is_new="alert_no IS NULL"))
        order = ["is_new", *ARRIVAL_ORDER]
        candidates = Series.of(combined, ["sensor_id"], order).with_previous(
            before="transition"
        )
        with storage.cached(
            candidates.filter("NOT is_new OR transition <> coalesce(before, 'cleared')")
        ) as changes:
            alert_count = running_sum("coalesce(alert_no, int(transition = 'raised'))")
            numbered = (
                Series.of(changes, ["sensor_id"], order).scan(n_raised=alert_count).rows
            )
            appended = self._changes.append(
                numbered.filter("is_new").withColumns(
                    expr_columns(alert_no="n_raised")
                ),
                batch_id,
            )
        latest_changes = newest_rows(
            previous_state.union(appended), ["sensor_id"], ["alert_no", *ARRIVAL_ORDER]
        )
        self._last_change.leave(latest_changes, batch_id)

    def read(self) -> DataFrame:
        return self._changes.read()


class LateReadings(OrderedMonitor):
    """Route readings more than ``tolerance_seconds`` behind their sensor's high watermark to a side output."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_seconds: int = 10 * clock.MINUTE,
    ):
        super().__init__(spark, folder)
        self._tolerance = tolerance_seconds
        self._marks = DoubleBufferedState(
            spark,
            f"{folder}/marks",
            "topic string, sensor_id string, mark timestamp_ntz",
        )
        schema = f"{SCHEMAS['sensor_readings']}, high_mark timestamp_ntz, seconds_behind double, output string"
        self._routed = BatchOutput(spark, f"{folder}/routed", schema)

    def advance(self, batch: DataFrame, batch_id: int, now: str) -> None:
        watermarks = self._marks.before(batch_id)
        watermark_column = expr_columns(
            mark=f"if(sensor_id IS NOT NULL AND {CLOCK_IS_PLAUSIBLE}, reading_time, NULL)"
        )
        combined = batch.withColumns(watermark_column).unionByName(
            watermarks, allowMissingColumns=True
        )
        classified = (
            Series.of(combined, SENSOR_KEY, ARRIVAL_ORDER)
            .scan(high_mark=preceding_max("mark"))
            .rows.filter("reading_id IS NOT NULL")
            .withColumns(
                expr_columns(
                    seconds_behind=clock.seconds_between("reading_time", "high_mark")
                )
            )
            .withColumns(
                expr_columns(
                    output=f"if(seconds_behind > {self._tolerance}, 'late', 'main')"
                )
            )
        )
        routed = self._routed.append(classified, batch_id, split_by="output")
        all_watermarks = (
            routed.withColumns(watermark_column)
            .select(watermarks.columns)
            .union(watermarks)
        )
        self._marks.leave(
            all_watermarks.groupBy(*SENSOR_KEY).agg(*named(mark="max(mark)")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the side output: late readings and the high watermark each one lags behind."""
        return self._routed.read().filter("output = 'late'").drop("output")

    def on_time(self) -> DataFrame:
        """Return the main output: all rows that are not late, including those with no sensor ID or timestamp."""
        return (
            self._routed.read()
            .filter("output = 'main'")
            .drop("output", "high_mark", "seconds_behind")
        )


class SilentSensors(OrderedMonitor):
    """Detect ended and ongoing sensor inactivity gaps longer than ``limit_seconds``."""

    def __init__(
        self, spark: SparkSession, folder: str, limit_seconds: int = clock.HOUR
    ):
        super().__init__(spark, folder)
        self._limit = limit_seconds
        schema = """topic string, sensor_id string, last_heard timestamp_ntz, resumed_at timestamp_ntz,
            silent_seconds double"""
        self._quiet_since = DoubleBufferedState(spark, f"{folder}/quiet_since", schema)
        self._ended = BatchOutput(spark, f"{folder}/ended", schema)
        self._is_silence = f"sensor_id IS NOT NULL AND silent_seconds > {limit_seconds}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the sensor key and arrival time. Rows with no sensor ID are kept, as they advance the watermark."""
        return stream.select(*SENSOR_KEY, "arrival_time")

    def advance(self, batch: DataFrame, batch_id: int, now: str) -> None:
        # A gap over the limit cannot fit in a bucket of that length, so only each bucket's first and last arrivals matter.
        spans = (
            batch.groupBy(
                *SENSOR_KEY, *named(slot=clock.floor_time("arrival_time", self._limit))
            )
            .agg(
                *named(first_heard="min(arrival_time)", last_heard="max(arrival_time)")
            )
            .unionByName(
                self._quiet_since.before(batch_id).select(*SENSOR_KEY, "last_heard"),
                allowMissingColumns=True,
            )
        )
        next_arrival = "lead(first_heard) OVER (PARTITION BY topic, sensor_id ORDER BY slot NULLS FIRST)"
        with storage.cached(
            spans.withColumns(expr_columns(resumed_at=next_arrival))
        ) as activity:
            gap_end = f"coalesce(resumed_at, {now})"
            gaps = activity.withColumns(
                expr_columns(
                    silent_seconds=clock.seconds_between("last_heard", gap_end)
                )
            )
            self._ended.append(
                gaps.filter(f"resumed_at IS NOT NULL AND {self._is_silence}"), batch_id
            )
            self._quiet_since.leave(gaps.filter("resumed_at IS NULL"), batch_id)

    def lasting(self) -> DataFrame:
        """Return the currently silent sensors, with each gap measured up to the latest arrival time."""
        return self._quiet_since.current().filter(self._is_silence)

    def read(self) -> DataFrame:
        return self._ended.read().union(self.lasting())


class AlarmNoise(OrderedMonitor):
    """For each gas alarm, aggregate the sound readings that arrived from its location within ``tolerance_seconds``.

    A stream-stream join would emit every alarm-sound pair at a busy location. This job uses running counts
    instead, and keeps state only for alarms whose window is still open and sounds that could still match an alarm.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_seconds: int = 60):
        super().__init__(spark, folder)
        self._reach = tolerance_seconds
        alarm_schema = "reading_id bigint, location string, arrival_time timestamp_ntz"
        self.waiting = DoubleBufferedState(
            spark, f"{folder}/waiting", f"{alarm_schema}, level double"
        )
        self._settled = BatchOutput(
            spark,
            f"{folder}/settled",
            f"{alarm_schema}, n_sounds bigint, peak_sound double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the alarm and sound streams. ``level`` is null for alarms."""
        valid_readings = stream.filter(
            f"location IS NOT NULL AND {is_finite('measure')}"
        )
        columns = ("reading_id", "location", "arrival_time")
        alarms = valid_readings.filter(
            f"topic = '{GAS_TOPIC}' AND measure = 1"
        ).selectExpr(*columns, "double(NULL) AS level")
        sounds = valid_readings.filter("topic = 'sound'").selectExpr(
            *columns, "measure AS level"
        )
        return alarms.union(sounds)

    def advance(self, batch: DataFrame, batch_id: int, now: str) -> None:
        events = batch.unionByName(self.waiting.before(batch_id))
        is_open = f"arrival_time >= {clock.plus_seconds(now, -self._reach)}"
        can_match = f"arrival_time >= {clock.plus_seconds(now, -2 * self._reach)}"
        self._settled.append(self._match(events).filter(f"NOT {is_open}"), batch_id)
        self.waiting.leave(
            events.filter(f"if(level IS NULL, {is_open}, {can_match})"), batch_id
        )

    def _match(self, events: DataFrame) -> DataFrame:
        """Compute the sound count and peak level within each alarm's window.

        Time is bucketed into blocks one window long, and each alarm is shifted to the end of its window. The window
        then covers the current block up to the alarm, plus the rest of the previous block, whose sounds are
        replicated into the current block and flagged as ``lent``.
        """
        tolerance_micros = self._reach * clock.MICROS_PER_SECOND
        shifted_time = f"({clock.epoch_micros('arrival_time')} + if(is_alarm, {tolerance_micros}, 0))"
        bucketed = (
            events.withColumns(expr_columns(is_alarm="level IS NULL"))
            .withColumns(
                expr_columns(offset=f"pmod({shifted_time}, {2 * tolerance_micros + 1})")
            )
            .withColumns(
                expr_columns(
                    lent="explode(if(is_alarm, array(false), array(false, true)))"
                )
            )
            .withColumns(
                expr_columns(
                    block=f"({shifted_time} - offset) div {2 * tolerance_micros + 1} + int(lent)"
                )
            )
        )
        scanned = Series.of(
            bucketed, ["location", "block"], ["offset", "is_alarm", "reading_id"]
        ).scan(
            n_lent=series_sum("int(lent)"),
            gained=running_sum(
                "CASE WHEN is_alarm THEN 0 WHEN lent THEN -1 ELSE 1 END"
            ),
            own_peak=preceding_max("if(lent, NULL, level)"),
            lent_peak=following_max("if(lent, level, NULL)"),
        )
        sound_stats = named(
            n_sounds="n_lent + gained", peak_sound="greatest(own_peak, lent_peak)"
        )
        return scanned.rows.filter("is_alarm").select(
            "reading_id", "location", "arrival_time", *sound_stats
        )

    def read(self) -> DataFrame:
        """Return the finalized alarms, plus partial results for alarms whose window is still open."""
        return self._settled.read().union(self._match(self.waiting.current()))
