"""The hourly archive: messages partitioned by ``topic=/dt=/hr=``, with schema-on-read payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom import storage
from sensorloom.functions.sql import named
from sensorloom.functions.text import to_single_line
from sensorloom.model import SHIFT_HOURS, ShiftRequest
from sensorloom.operators.shifts import query_shift_readings
from sensorloom.sources.commit_log import COMMIT_LOG_FOLDER, list_committed_files
from sensorloom.sources.streams import resume_ingest

ARCHIVE_PARTITION_COLUMNS = ("topic", "dt", "hr")

_DATA_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "arrival_time",
    "time_basis",
    "is_valid",
    "payload",
    "damaged_text",
)
_SCHEMAS = {
    "parquet": """topic string, dt date, hr int, msg_partition bigint, msg_offset bigint,
        arrival_time timestamp_ntz, time_basis string, is_valid boolean, payload string, damaged_text string""",
    "text": "topic string, dt date, hr int, payload string",
}


def _validate_format(fmt: str) -> None:
    if fmt not in _SCHEMAS:
        raise ValueError(
            f"an archive is kept as {' or '.join(_SCHEMAS)}, not as {fmt!r}"
        )


def write_archive(
    filed: DataFrame,
    root: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_records: int = 5_000_000,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of hour-bucketed messages exactly once, as Parquet or ``"text"`` (one payload per line).

    A file is closed at the end of each micro-batch or after ``max_records`` rows.
    """
    _validate_format(fmt)
    data_columns = (
        _DATA_COLUMNS if fmt == "parquet" else named(payload=to_single_line("payload"))
    )
    output_df = storage.rebalance_for_write(
        filed.select(*ARCHIVE_PARTITION_COLUMNS, *data_columns),
        ARCHIVE_PARTITION_COLUMNS,
    )
    writer = output_df.writeStream.format(fmt).partitionBy(*ARCHIVE_PARTITION_COLUMNS)
    with storage.partitioned_write_settings(filed.sparkSession):
        return resume_ingest(
            writer.options(path=root, maxRecordsPerFile=max_records), checkpoint, every
        )


def detect_archive_format(spark: SparkSession, root: str) -> str | None:
    """Infer the archive format from one partition's files, or return None if ``root`` is not an archive."""
    folder = root
    for column in ARCHIVE_PARTITION_COLUMNS:
        names = storage.list_folder(spark, folder)
        partition_dirs = [name for name in names if name.startswith(f"{column}=")]
        if not partition_dirs:
            return "parquet" if folder != root or COMMIT_LOG_FOLDER in names else None
        folder = f"{folder}/{partition_dirs[0]}"
    return (
        "text"
        if any(name.endswith(".txt") for name in storage.list_folder(spark, folder))
        else "parquet"
    )


def scan_archive(
    spark: SparkSession, root: str, fmt: str = "parquet", files: list[str] | None = None
) -> DataFrame:
    """Read all committed rows, or only the given ``files``. Filters on ``topic``, ``dt`` and ``hr`` prune partitions."""
    _validate_format(fmt)
    read_fn = storage.read_folder if fmt == "parquet" else storage.read_lines
    return read_fn(spark, root, _SCHEMAS[fmt], files=files)


def query_shift(
    spark: SparkSession,
    root: str,
    sensor: str,
    day: str,
    shift: str,
    zone: str | None = None,
    drop_invalid: bool = False,
    ordered: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Return the readings for one sensor type, day and shift using a partition-pruned scan and a projection.

    ``ordered`` sorts by hour, then by partition and offset if the format stores them. Regardless of the
    archive's age, planning only needs enough memory for a small commit log or the shift's file names.
    """
    request = ShiftRequest.parse(sensor, day, shift)
    partition_dirs = [
        f"topic={request.topic}/dt={request.day}/hr={hour}"
        for hour in SHIFT_HOURS[request.shift]
    ]
    archived_df = scan_archive(
        spark, root, fmt, list_committed_files(spark, root, partition_dirs)
    )
    sort_columns = tuple(
        c
        for c in ("hr", "msg_partition", "msg_offset")
        if ordered and c in archived_df.columns
    )
    return query_shift_readings(archived_df, request, zone, drop_invalid, sort_columns)
