"""Recover messages that unescaped line breaks have split across multiple log lines.

A head line starts with a timestamp and its own log name. A record extends from its head line until the
payload is a JSON object or the next head line is reached. Orphan lines belong to no record and get status ``stray``.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions.payload import is_json_object
from sensorloom.functions.sql import expr_columns, literal, named, prevent_inlining
from sensorloom.model import LOG_SEPARATOR
from sensorloom.operators.readings import union_readings
from sensorloom.operators.series import (
    Series,
    previous_non_null,
    running_sum,
    series_min,
)
from sensorloom.operators.skew import lookup_join

_SCHEMA = "log_name string, line_id bigint, n_lines bigint, log_time string, status string, payload string"
_LOG_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?"
)
_NON_BRACE_PATTERN = r'"(?:[^"\\]++|\\.)*+"?|[^{}"]++'
_CONCAT_PAYLOAD_EXPR = (
    r"array_join(sort_array(collect_list(struct(line_id, payload))).payload, '\n')"
)


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``log_time``, ``payload`` and ``is_whole`` from head lines. Other lines use their full text as payload."""
    time_expr = f"regexp_extract(line_text, {literal(_LOG_TIME_PATTERN)}, 0)"
    prefix = f"concat_ws({literal(LOG_SEPARATOR)}, time, log_name, '')"
    return (
        lines.withColumns(expr_columns(time=prevent_inlining(time_expr)))
        .withColumns(
            expr_columns(
                log_time=f"if(time <> '' AND startswith(line_text, {prefix}), time, NULL)"
            )
        )
        .withColumns(
            expr_columns(
                payload=f"nvl2(log_time, substr(line_text, length({prefix}) + 1), line_text)"
            )
        )
        .withColumns(
            expr_columns(
                is_whole=f"log_time IS NOT NULL AND {is_json_object('payload')}"
            )
        )
        .drop("time", "line_text")
    )


def _find_fragments(lines: DataFrame) -> DataFrame:
    """Return lines that are not complete records, with the ``head_id`` of the open record, if any."""
    head_expr = "struct(if(is_whole, NULL, line_id) AS id)"
    pruned = lines.withColumns(expr_columns(payload="if(is_whole, NULL, payload)"))
    ordered = Series.of(pruned, ["log_name"], ["line_id"]).scan(
        head=previous_non_null(f"nvl2(log_time, {head_expr}, NULL)")
    )
    fragments = ordered.rows.filter("NOT is_whole").withColumns(
        expr_columns(head_id="nvl2(log_time, line_id, head.id)")
    )
    return fragments.drop("head", "is_whole")


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Group fragments that have a ``head_id`` into records and orphan lines.

    JSON strings cannot span lines, so braces can be counted per line. A payload can only become a valid object
    on the first line that closes all braces, so it is enough to parse once, up to that line.
    """
    braces = f"regexp_replace(payload, {literal(_NON_BRACE_PATTERN)}, '')"
    with_braces = fragments.withColumns(expr_columns(braces=braces))
    depth_delta = "2 * length(replace(braces, '}')) - length(braces)"
    with_depth = (
        Series.of(with_braces, ["head_id"], ["line_id"])
        .scan(depth=running_sum(depth_delta))
        .scan(closed_at=series_min("if(depth <= 0 AND braces <> '', line_id, NULL)"))
    )
    lines = storage.checkpoint(with_depth.rows.drop("braces", "depth"))
    candidates = (
        lines.filter("line_id <= closed_at")
        .groupBy("head_id")
        .agg(*named(text=_CONCAT_PAYLOAD_EXPR))
    )
    valid_objects = candidates.filter(is_json_object("text")).selectExpr(
        "head_id", "true AS is_object"
    )
    status = "CASE WHEN is_object IS NULL THEN 'not_object' WHEN line_id <= closed_at THEN 'rejoined' ELSE 'stray' END"
    classified = lookup_join(lines, valid_objects, ["head_id"]).withColumns(
        expr_columns(status=status)
    )
    records = classified.groupBy(
        "log_name",
        "status",
        *named(first_line="if(status = 'stray', line_id, head_id)"),
    )
    aggregates = named(
        n_lines="count(*)", log_time="max(log_time)", payload=_CONCAT_PAYLOAD_EXPR
    )
    return records.agg(*aggregates).withColumnRenamed("first_line", "line_id")


class RepairedLogs:
    """Repaired records under ``root/part=records`` and quarantined orphan lines under ``root/part=strays``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def create(self, lines: DataFrame) -> None:
        """Repair log lines and write them to a new folder. Only the text of damaged records is shuffled."""
        classified = storage.materialize_to_parquet(_classify_lines(lines))
        fragments = storage.checkpoint(_find_fragments(classified))
        complete = classified.filter("is_whole").withColumns(
            expr_columns(n_lines="1L", status="'whole'")
        )
        orphans = fragments.filter("head_id IS NULL").withColumns(
            expr_columns(n_lines="1L", status="'stray'")
        )
        parts = [
            complete,
            orphans,
            _reassemble_records(fragments.filter("head_id IS NOT NULL")),
        ]
        partition_column = expr_columns(
            part="if(status = 'stray', 'strays', 'records')"
        )
        union_readings(self._spark, parts, _SCHEMA).withColumns(
            partition_column
        ).write.parquet(self._root, partitionBy="part")

    def records(self) -> DataFrame:
        """Return the messages with line breaks preserved. ``status`` is whole, rejoined or not_object."""
        return storage.read_folder(self._spark, f"{self._root}/part=records", _SCHEMA)

    def strays(self) -> DataFrame:
        """Return the orphan lines, which belong to no message."""
        return storage.read_folder(self._spark, f"{self._root}/part=strays", _SCHEMA)
