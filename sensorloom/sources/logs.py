"""Text logs: rows of ``log_name`` and ``line_text`` stored as UTF-8 files, partitioned by log name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom import storage
from sensorloom.functions.sql import is_one_of
from sensorloom.sources.streams import resume_ingest

SHARED_LOG = "all"


def write_log(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    per_topic: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of lines exactly once, either to per-topic logs or to ``SHARED_LOG``."""
    log_lines = lines.selectExpr(
        "line_text", "log_name" if per_topic else f"'{SHARED_LOG}' AS log_name"
    )
    writer = (
        log_lines.writeStream.format("text")
        .partitionBy("log_name")
        .option("path", root)
    )
    return resume_ingest(writer, checkpoint, every)


def restore_logs(lines: DataFrame, root: str) -> None:
    """Write a DataFrame of lines to a new folder as text logs."""
    lines.select("line_text", "log_name").write.partitionBy("log_name").text(root)


def scan_log(
    spark: SparkSession, root: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read the given topics' logs, or all logs, as one row per line. LF is the only line separator."""
    lines = storage.read_lines(spark, root, "log_name string, line_text string")
    return lines if topics is None else lines.filter(is_one_of("log_name", topics))
