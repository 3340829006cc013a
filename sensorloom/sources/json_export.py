"""Export results as JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, finite_or_null, identifier, named
from sensorloom.model import MEASURE_FIELDS
from sensorloom.operators.messages import ENVELOPE_COLUMNS, filter_topics

# Each open text writer needs only a small buffer. This limit covers every topic and shift for a week.
_MAX_OPEN_FOLDERS = 128


def _json_object_expr(fields: Sequence[str]) -> str:
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"


def export_json(df: DataFrame, path: str | None = None) -> DataFrame:
    """Serialize each row to a JSON ``doc``, omitting null fields. Also write to a new folder if ``path`` is set."""
    documents = df.selectExpr(
        f"{_json_object_expr([identifier(name) for name in df.columns])} AS doc"
    )
    if path is None:
        return documents
    documents.write.text(path)
    return storage.read_lines(df.sparkSession, path, "doc string")


def with_reading_json(readings: DataFrame) -> DataFrame:
    """Filter to the five known topics and add each reading's JSON ``doc`` and its non-null ``field_names``."""
    field_exprs = {"timestamp": clock.format_wire_time("reading_time")} | {
        name: name for name in ENVELOPE_COLUMNS
    }
    for topic, field in MEASURE_FIELDS.items():
        field_exprs[field] = f"if(topic = '{topic}', {finite_or_null('measure')}, NULL)"
    non_null_names = ", ".join(f"nvl2({name}, '{name}', NULL)" for name in field_exprs)
    doc_cols = named(
        field_names=f"concat_ws(',', {non_null_names})",
        doc=_json_object_expr(list(field_exprs)),
    )
    return (
        filter_topics(readings)
        .withColumns(expr_columns(**field_exprs))
        .select(*readings.columns, *doc_cols)
    )


def export_readings(
    readings: DataFrame, root: str, partition_cols: Sequence[str] = ("topic",)
) -> DataFrame:
    """Write readings as JSON Lines partitioned by ``partition_cols``, and return them with ``doc``.

    Each line is written directly to its partition's file, so task memory does not grow with the row count.
    """
    exported = with_reading_json(readings)
    with storage.open_folders(readings.sparkSession, _MAX_OPEN_FOLDERS):
        storage.replace_partitions(
            exported.select("doc", *partition_cols), root, partition_cols, "text"
        )
    return exported
