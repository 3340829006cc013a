"""Union, reconcile and backfill two lossy copies of the topics: the hour folders and the text logs."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, matches, named
from sensorloom.model import (
    DAY_PATTERN,
    HOUR_PATTERN,
    LOGGED_TOPICS,
    MEASURE_FIELDS,
    get_sensor_topic,
)
from sensorloom.operators.messages import (
    ENVELOPE_COLUMNS,
    decode_text,
    filter_topics,
    parse_topic_logs,
    parse_payloads,
)
from sensorloom.operators.readings import union_readings
from sensorloom.sources.archive import ARCHIVE_PARTITION_COLUMNS
from sensorloom.sources.hour_folders import extract_payloads

RECONCILIATION_KEY = ("topic", "sensor_id", "wire_time")


def _with_reconciliation_key(payloads: DataFrame) -> DataFrame:
    """Parse payloads and keep those with a sensor ID and timestamp, which survive re-serialisation unlike raw text."""
    return parse_payloads(payloads).filter(
        "sensor_id IS NOT NULL AND wire_time IS NOT NULL"
    )


def union_sources(
    sensor: str, files: DataFrame, lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Union one sensor type's readings from all three sources, tagged by ``origin``, without deduplicating."""
    topic = get_sensor_topic(sensor)
    sources = {
        "archive": extract_payloads(files, [topic]),
        "log": parse_topic_logs(lines, [topic]).filter("payload IS NOT NULL"),
        "topic": decode_text(filter_topics(messages, [topic])),
    }
    parts = [
        df.withColumns(expr_columns(origin=f"'{origin}'"))
        for origin, df in sources.items()
    ]
    payloads = union_readings(
        files.sparkSession, parts, "origin string, topic string, payload string"
    )
    return parse_payloads(payloads).selectExpr(
        "origin",
        "reading_time",
        *ENVELOPE_COLUMNS,
        f"measure AS {MEASURE_FIELDS[topic]}",
    )


def reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find readings whose counts differ between the archive and the logs, using a single aggregation."""
    archived = extract_payloads(files, LOGGED_TOPICS).selectExpr(
        "topic", "payload", "true AS archived"
    )
    logged = parse_topic_logs(lines, LOGGED_TOPICS).selectExpr(
        "topic", "payload", "false AS archived"
    )
    status = "CASE WHEN n_archive = 0 THEN 'log_only' WHEN n_log = 0 THEN 'archive_only' ELSE 'count_differs' END"
    return (
        _with_reconciliation_key(archived.union(logged))
        .groupBy(*RECONCILIATION_KEY)
        .agg(*named(n_archive="count_if(archived)", n_log="count_if(NOT archived)"))
        .filter("n_archive <> n_log")
        .withColumns(expr_columns(status=status))
    )


class RepairableArchive:
    """An hour-partitioned archive of the logged topics' payloads that supports backfilling missing readings."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def read(self) -> DataFrame:
        """Return all stored payloads with their reconciliation key, where present, and ``backfilled`` flag."""
        schema = "topic string, dt date, hr int, sensor_id string, wire_time string, payload string, backfilled boolean"
        return storage.read_folder(self._spark, self._root, schema)

    def create(self, files: DataFrame) -> None:
        """Create the archive from the hour folders."""
        self._write(
            parse_payloads(extract_payloads(files, LOGGED_TOPICS)),
            backfilled=False,
            mode="errorifexists",
        )

    def backfill(self, lines: DataFrame) -> None:
        """Append each logged reading missing from the archive to the hour partition of its first log line."""
        with_hour = lines.filter(
            matches("left(line_text, 13)", f"{DAY_PATTERN}T{HOUR_PATTERN}")
        ).withColumns(
            expr_columns(
                dt=clock.parse_day("left(line_text, 10)"),
                hr="try_cast(substr(line_text, 12, 2) AS int)",
            )
        )
        missing = (
            _with_reconciliation_key(
                parse_topic_logs(with_hour.filter("dt IS NOT NULL"), LOGGED_TOPICS)
            )
            .groupBy(*RECONCILIATION_KEY)
            .agg(*named(line="min(struct(line_id, dt, hr, payload))"))
            .join(
                self.read().select(*RECONCILIATION_KEY).distinct(),
                list(RECONCILIATION_KEY),
                "left_anti",
            )
            .select(*RECONCILIATION_KEY, "line.*")
        )
        self._write(missing, backfilled=True, mode="append")

    def _write(self, df: DataFrame, backfilled: bool, mode: str) -> None:
        output = df.selectExpr(
            *RECONCILIATION_KEY, "dt", "hr", "payload", f"{backfilled} AS backfilled"
        )
        with storage.partitioned_write_settings(self._spark):
            storage.rebalance_for_write(
                output, ARCHIVE_PARTITION_COLUMNS
            ).write.parquet(self._root, mode, list(ARCHIVE_PARTITION_COLUMNS))

    def report(self) -> DataFrame:
        """Count original, backfilled and total readings per hour partition, excluding rows with null keys."""
        aggregates = named(
            n_before="count_if(NOT backfilled)",
            n_added="count_if(backfilled)",
            n_after="count(*)",
        )
        return (
            self.read()
            .dropna(subset=list(RECONCILIATION_KEY))
            .groupBy(*ARCHIVE_PARTITION_COLUMNS)
            .agg(*aggregates)
        )
