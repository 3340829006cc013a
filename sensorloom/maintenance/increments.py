"""Tables that are loaded incrementally instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions.sql import expr_columns, named
from sensorloom.model import LOGGED_TOPICS
from sensorloom.operators.messages import parse_topic_logs, parse_payloads
from sensorloom.operators.readings import (
    HOUR_START,
    IS_COMPLETE,
    SENSOR_KEY,
    filter_valid_readings,
)
from sensorloom.sources.batch_output import BatchOutput
from sensorloom.sources.merged_table import (
    MergedTable,
    make_aggregate_merge,
    partition_by_day,
)
from sensorloom.sources.tables import SCHEMAS
from sensorloom.streaming.state import IdDeduplicator, hour_bucket_expr

HOUR_KEY = (*SENSOR_KEY, "hour_start")
HOUR_SCHEMA = """topic string, sensor_id string, hour_start timestamp_ntz, n_readings bigint, total double,
    min_measure double, max_measure double, first_load int, last_load int"""
HOUR_MERGE_AGGREGATES = {
    "n_readings": "sum(n_readings)",
    "total": "sum(total)",
    "min_measure": "min(min_measure)",
    "max_measure": "max(max_measure)",
    "first_load": "min(first_load)",
    "last_load": "max(last_load)",
}

# Hour bucket of a log line's timestamp, or 0 if the timestamp is truncated or malformed.
_LINE_HOUR = (
    f"coalesce({hour_bucket_expr('try_cast(left(line_text, 19) AS timestamp_ntz)')}, 0)"
)


def aggregate_hourly(readings: DataFrame, load_number: int) -> DataFrame:
    """Aggregate valid readings into ``HOUR_SCHEMA`` rows that can be merged using ``HOUR_MERGE_AGGREGATES``."""
    aggregates = named(
        n_readings="count(*)",
        total="sum(measure)",
        min_measure="min(measure)",
        max_measure="max(measure)",
        first_load=str(load_number),
        last_load=str(load_number),
    )
    return (
        filter_valid_readings(readings)
        .groupBy(*SENSOR_KEY, *named(hour_start=HOUR_START))
        .agg(*aggregates)
    )


def with_means(hourly_totals: DataFrame) -> DataFrame:
    """Replace ``total`` with ``mean_measure`` in ``HOUR_SCHEMA`` rows."""
    return hourly_totals.withColumns(
        expr_columns(total="total / n_readings")
    ).withColumnRenamed("total", "mean_measure")


class HourlyRollup:
    """Hourly aggregates per sensor. Late-arriving readings update their hour without rereading earlier loads."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(
            spark,
            root,
            HOUR_SCHEMA,
            partition_by_day("hour_start"),
            make_aggregate_merge(HOUR_KEY, **HOUR_MERGE_AGGREGATES),
        )
        self._seen = IdDeduplicator(
            spark, f"{root}/seen", "reading_id bigint", hour_bucket_expr("arrival_time")
        )

    def load(self, readings: DataFrame, load_number: int) -> None:
        """Merge in valid readings, skipping ids already seen, so a load can be rerun with or without new rows."""
        batch_id = self._table.n_loads()
        self._table.merge(
            aggregate_hourly(self._seen.unseen(readings, batch_id), load_number),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per sensor and hour, with the first and last load that contributed to it."""
        return with_means(self._table.read())


class LoggedReadings:
    """A typed table parsed from the text logs, with one row per sensor and second (last write wins)."""

    _KEY = (*SENSOR_KEY, "reading_time")
    _FIGURES = {
        "line_id": "max(line_id)",
        "location": "max_by(location, line_id)",
        "measure": "max_by(measure, line_id)",
        "n_lines": "sum(n_lines)",
    }

    def __init__(self, spark: SparkSession, root: str):
        schema = """topic string, sensor_id string, reading_time timestamp_ntz, line_id bigint,
            location string, measure double, n_lines bigint"""
        merge_fn = make_aggregate_merge(self._KEY, **self._FIGURES)
        self._table = MergedTable(
            spark, f"{root}/table", schema, partition_by_day("reading_time"), merge_fn
        )
        self._seen = IdDeduplicator(spark, f"{root}/seen", "line_id bigint", _LINE_HOUR)
        self.quarantine = BatchOutput(spark, f"{root}/quarantine", SCHEMAS["log_lines"])

    def load(self, lines: DataFrame) -> None:
        """Skip lines whose ids were already seen, then upsert complete readings and quarantine the rest."""
        batch_id = self._table.n_loads()
        columns = (
            *self._KEY,
            "line_id",
            "location",
            "measure",
            f"if({IS_COMPLETE}, NULL, line_text) AS line_text",
        )
        payloads = parse_topic_logs(self._seen.unseen(lines, batch_id), LOGGED_TOPICS)
        with storage.cached(parse_payloads(payloads).selectExpr(*columns)) as parsed:
            self.quarantine.append(
                parsed.filter("line_text IS NOT NULL").withColumnRenamed(
                    "topic", "log_name"
                ),
                batch_id,
            )
            accepted = parsed.filter("line_text IS NULL").selectExpr(
                "*", "1 AS n_lines"
            )
            self._table.merge(
                accepted.groupBy(*self._KEY).agg(*named(**self._FIGURES)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the readings, each with the number of log lines that reported it."""
        return self._table.read()
