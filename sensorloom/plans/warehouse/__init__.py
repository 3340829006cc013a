"""Loading, refreshing, cleaning and exporting stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.clock import time_literal
from sensorloom.functions.sql import literal, named
from sensorloom.maintenance import cleaning
from sensorloom.maintenance.increments import HourlyRollup, LoggedReadings
from sensorloom.maintenance.log_repair import RepairedLogs
from sensorloom.maintenance.retention import TieredReadings
from sensorloom.operators.messages import parse_payloads
from sensorloom.sources import warehouse
from sensorloom.sources.json_export import export_readings
from sensorloom.sources.logs import restore_logs
from sensorloom.sources.replay import split_at
from sensorloom.sources.tables import read_table, stream_table
from sensorloom.storage import new_scratch_path
from sensorloom.streaming.consumers import log_topics


def load_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the three warehouse tables with the current contents of the text logs.

    Each line becomes a row of time, topic and payload, all as strings. Truncated lines are kept, with nulls for
    missing fields. Without ``location``, the tables go to scratch space, which is only suitable for trial runs.
    """
    folder = new_scratch_path(spark, "warehouse")
    restore_logs(read_table(spark, data_dir, "log_lines"), f"{folder}/logs")
    warehouse.load_warehouse(
        spark, f"{folder}/logs", location=location or f"{folder}/tables"
    )
    return warehouse.scan_tables(spark)


def preview_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Preview up to ten rows per table from the warehouse at ``location``, or from a newly loaded one if omitted.

    An empty table appears as a single row numbered 0.
    """
    if location:
        return warehouse.StoredWarehouse(spark, location).preview()
    load_warehouse(spark, data_dir)
    return warehouse.preview_tables(spark)


def topics_to_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load messages into the warehouse via the text logs and aggregate them by day.

    Returns one row per table and site-local date, with the row count, payload bytes and mean measure.
    """
    folder = new_scratch_path(spark, "warehouse")
    stream = stream_table(spark, data_dir, "topic_messages")
    log_topics(stream, f"{folder}/logs", f"{folder}/checkpoint").awaitTermination()
    warehouse.load_warehouse(
        spark, f"{folder}/logs", location=location or f"{folder}/tables"
    )
    aggregations = named(
        n_rows="count(*)",
        payload_bytes="sum(octet_length(payload))",
        n_measures="count(measure)",
        mean_measure="avg(measure)",
    )
    parsed_df = parse_payloads(warehouse.scan_tables(spark))
    return parsed_df.groupBy("table_name", *named(dt="date(left(log_time, 10))")).agg(
        *aggregations
    )


def recover_log_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconstruct messages from the text logs, reassembling multiline bodies.

    Returns one row per message and one per orphaned line. Both are stored in a new folder.
    """
    repaired_logs = RepairedLogs(
        spark, folder or new_scratch_path(spark, "repaired-logs")
    )
    repaired_logs.create(read_table(spark, data_dir, "log_lines"))
    return repaired_logs.records().union(repaired_logs.strays())


def merge_warehouse_increments(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads_from: Sequence[str] = ("2025-07-24T18",),
) -> DataFrame:
    """Incrementally upsert log lines into a typed table.

    The logs are split into batches at ``loads_from``. The last write wins for each sensor and second, and
    incomplete lines are quarantined. Rerunning on the same folder merges only new lines.
    """
    table = LoggedReadings(spark, folder or new_scratch_path(spark, "logged-readings"))
    lines = read_table(spark, data_dir, "log_lines")
    for batch_df in split_at(
        lines, "line_text", [literal(boundary) for boundary in loads_from]
    ):
        table.load(batch_df)
    return table.read()


def refresh_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    loads_from: Sequence[str] = ("2025-07-24", "2025-07-26"),
) -> DataFrame:
    """Incrementally refresh each sensor's hourly aggregates, reading each batch only once.

    The readings are split into batches by arrival time at ``loads_from``. A late-arriving reading updates its
    event-time hour, however old. Rerunning on the same folder merges only new readings.
    """
    rollup = HourlyRollup(spark, folder or new_scratch_path(spark, "hourly-rollup"))
    readings = read_table(spark, data_dir, "sensor_readings")
    for batch_id, batch_df in enumerate(
        split_at(
            readings,
            "arrival_time",
            [time_literal(boundary) for boundary in loads_from],
        ),
        1,
    ):
        rollup.load(batch_df, batch_id)
    return rollup.read()


def expire_old_readings(
    spark: SparkSession, data_dir: str, before: str = "2025-07-24"
) -> DataFrame:
    """Downsample readings before a cutoff date to hourly aggregates to save space.

    Returns one row per topic and site-local arrival hour. The aggregates are the same whether computed from
    a rollup or from raw rows.
    """
    store = TieredReadings.scratch(spark)
    store.add(read_table(spark, data_dir, "sensor_readings"))
    store.expire(date.fromisoformat(before))
    return store.hourly()


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings that devices resent under new IDs, and store the result.

    Keeps the earliest arrival along with its copy count. A reading is flagged ``conflicting`` if the sensor
    sent a different value for the same timestamp.
    """
    output_path = new_scratch_path(spark, "clean-readings")
    deduplicated_df = cleaning.dedupe_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    deduplicated_df.write.parquet(output_path)
    return (
        spark.read.schema(deduplicated_df.schema)
        .parquet(output_path)
        .drop("location", "device_type", "measure")
    )


def export_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as JSON lines for downstream systems, one folder per topic.

    The measure is written under a topic-specific field name. Nulls and non-finite numbers are omitted.
    """
    exported_df = export_readings(
        read_table(spark, data_dir, "sensor_readings"),
        new_scratch_path(spark, "export"),
    )
    return exported_df.select("reading_id", "topic", "field_names", "doc")
