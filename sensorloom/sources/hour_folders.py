"""Hourly folders of JSON Lines files, laid out by stream writers as ``<topic>/<yyyy-MM-dd>--<HH>/``.

In-progress files are prefixed with a dot or an underscore but contain valid readings. Spark's file sources
always skip these files, and they collect every file's status on the driver. ``read_files`` and
``stream_payloads`` therefore list and read on the executors using Arrow file systems. Python only handles
raw bytes; decoding, splitting and parsing stay in Spark.

A *files* DataFrame has ``file_path``, relative to the root, and ``file_bytes``, null if unreadable. When
a file is split across several rows, ``first_byte`` gives their order.
"""

import io
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, literal, matches, named
from sensorloom.functions.text import non_blank_lines, has_content, lenient_utf8
from sensorloom.model import DAY_PATTERN, HOUR_PATTERN, TOPICS, ShiftRequest
from sensorloom.operators.shifts import query_shift_readings
from sensorloom.session import setting

SPLIT_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**16
_WHOLE_FILE_BYTES = 2**62
_IS_FINISHED = "left(substring_index(file_path, '/', -1), 1) NOT IN ('.', '_')"

_HOUR_FILE_PATTERN = f"(?:{'|'.join(TOPICS)})/{DAY_PATTERN}--{HOUR_PATTERN}/[^/]+"
_PATH_TRAVERSAL_PATTERN = r"(^|/)\.{0,2}(/|\z)"
_SPLIT_DDL = "file_path string, first_byte bigint, stop bigint"
_SPLIT_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("first_byte", pa.int64()), ("stop", pa.int64())]
)
_FILE_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("first_byte", pa.int64()),
        ("file_bytes", pa.binary()),
    ]
)


def under(files: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Filter to files under the given folders, using a predicate that can be pushed down to the scan."""
    predicates = [
        f"startswith(file_path, {literal(folder + '/')})" for folder in folders
    ]
    return files.filter(" OR ".join(predicates) or "false")


def parse_file_partitions(
    files: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Filter to files directly inside a valid hour folder and parse ``topic``, ``dt`` and ``hr`` from the path."""
    folder_expr = "split_part(file_path, '/', 2)"
    derived_cols = expr_columns(
        topic="substring_index(file_path, '/', 1)",
        dt=clock.parse_day(f"left({folder_expr}, 10)"),
        hr=f"try_cast(right({folder_expr}, 2) AS int)",
        first_byte="first_byte" if "first_byte" in files.columns else "0L",
    )
    hour_files = under(files, topics).filter(matches("file_path", _HOUR_FILE_PATTERN))
    return hour_files.withColumns(derived_cols).filter("dt IS NOT NULL")


FILE_LINES = non_blank_lines(lenient_utf8("file_bytes"))


def split_lines(files: DataFrame) -> DataFrame:
    """Explode files into one ``payload`` row per non-blank line. ``line_no`` numbers those lines from 0."""
    return files.selectExpr(
        "*", f"posexplode({FILE_LINES}) AS (line_no, payload)"
    ).drop("file_bytes")


def extract_payloads(files: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Return every payload in the given topics' hour folders, with its partition columns."""
    return split_lines(parse_file_partitions(files, topics))


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _entries(filesystem: arrow_fs.FileSystem, folder: str) -> list[arrow_fs.FileInfo]:
    try:
        return filesystem.get_file_info(
            arrow_fs.FileSelector(folder, allow_not_found=True)
        )
    except NotADirectoryError:
        return []


def _list_hour_folders(uri: str) -> list[str]:
    filesystem, root = _resolve_filesystem(uri)
    return [
        f"{topic}/{entry.base_name}"
        for topic in TOPICS
        for entry in _entries(filesystem, f"{root}/{topic}")
    ]


def _iter_folder_batches(
    uri: str, ticks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in ticks:
        yield pa.record_batch(
            {"folder": pa.array(_list_hour_folders(uri), pa.string())}
        )


def _list_splits(
    uri: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            splits = [
                {
                    "file_path": f"{folder}/{entry.base_name}",
                    "first_byte": start,
                    "stop": min(start + piece_bytes, entry.size),
                }
                for entry in _entries(filesystem, f"{root}/{folder}")
                if entry.is_file
                for start in range(0, entry.size or 1, piece_bytes)
            ]
            yield pa.RecordBatch.from_pylist(splits, _SPLIT_SCHEMA)


def _read_split(
    filesystem: arrow_fs.FileSystem, path: str, start: int, stop: int
) -> bytes | None:
    """Read the complete lines that start in the byte range ``[start, stop)``. Return None if unreadable."""
    try:
        with io.BufferedReader(filesystem.open_input_file(path)) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            data = file.read(max(stop - file.tell(), 0))
            return data + file.readline() if data and not data.endswith(b"\n") else data
    except OSError as error:
        logging.getLogger(__name__).warning(
            "skipping unreadable file %s: %s", path, error
        )
        return None


def _read_splits(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for split in batch.to_pylist():
            data = _read_split(
                filesystem,
                f"{root}/{split['file_path']}",
                split["first_byte"],
                split["stop"],
            )
            buffer.append(split | {"file_bytes": data})
            buffered_bytes += len(data or b"")
            if buffered_bytes >= SPLIT_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _FILE_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _FILE_SCHEMA)


def _read_splits_distributed(splits: DataFrame, uri: str, n_tasks: int) -> DataFrame:
    repartitioned = splits.repartition(n_tasks, "file_path", "first_byte")
    return repartitioned.mapInArrow(
        partial(_read_splits, uri),
        "file_path string, first_byte bigint, file_bytes binary",
    )


def read_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    include_hidden: bool = True,
    piece_bytes: int = SPLIT_BYTES,
    task_bytes: int = TASK_BYTES,
    only: str = "true",
) -> DataFrame:
    """Read the given folders, or all hour folders, into a files DataFrame. Missing folders are ignored.

    Large files are split into several rows at line boundaries so they can be read in parallel. Uses roughly
    one task per ``task_bytes``, and at least one per core. ``only`` is a SQL predicate on ``file_path``.
    """
    uri = storage.get_qualified_uri(spark, root)
    if folders is None:
        folders = _list_hour_folders(uri)
    splits = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    ).mapInArrow(partial(_list_splits, uri, piece_bytes), _SPLIT_DDL)
    splits = splits.filter(only)
    splits = storage.checkpoint(
        splits if include_hidden else splits.filter(_IS_FINISHED)
    )
    cost_bytes = (
        splits.selectExpr(f"sum(stop - first_byte + {_OPEN_COST_BYTES})").first()[0]
        or 0
    )
    return _read_splits_distributed(
        splits,
        uri,
        max(cost_bytes // task_bytes + 1, spark.sparkContext.defaultParallelism),
    )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    filesystem.create_dir(f"{root}/_incoming")
    for batch in batches:
        for path, data in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            temp_path = f"{root}/_incoming/{uuid.uuid4().hex}"
            target_path = f"{root}/{path}"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(data.as_buffer())
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(temp_path, target_path)
        yield batch.select(["file_path"])


def restore_files(files: DataFrame, root: str) -> None:
    """Write each row of a files DataFrame as a file under ``root``.

    Each file is written atomically, so task retries are safe with concurrent readers. Unreadable
    files and paths that would escape the root are skipped.
    """
    valid_files = files.filter(
        f"file_bytes IS NOT NULL AND file_path NOT RLIKE {literal(_PATH_TRAVERSAL_PATTERN)}"
    )
    write_batches = partial(
        _write_files, storage.get_qualified_uri(files.sparkSession, root)
    )
    written_paths = valid_files.select("file_path", "file_bytes").mapInArrow(
        write_batches, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def query_shift(
    spark: SparkSession, root: str, sensor: str, day: str, shift: str, **options
) -> DataFrame:
    """Return the readings for one sensor type, day and shift, scanning only that shift's folders.

    ``options`` are passed to ``query_shift_readings``.
    """
    request = ShiftRequest.parse(sensor, day, shift)
    return query_shift_readings(
        extract_payloads(read_files(spark, root, request.folders)), request, **options
    )


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle checksums with full retry on mismatch. Use when starting ``stream_payloads`` on a cluster.

    A listing recomputed after executor loss may find more files, so Spark must recompute everything downstream.
    """
    conf_prefix = "spark.sql.shuffle.orderIndependentChecksum"
    with (
        setting(spark, f"{conf_prefix}.enabled", "true"),
        setting(spark, f"{conf_prefix}.enableFullRetryOnMismatch", "true"),
    ):
        yield


def stream_payloads(
    spark: SparkSession, root: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Stream completed files through ``extract_payloads`` as they arrive, regardless of folder age.

    On every trigger, the executors list the folders and read the files whose paths are not yet in the state
    store. A micro-batch therefore runs even without new files: to catch up, start the stream without a trigger
    interval instead of blocking on ``processAllAvailable``.
    """
    storage.make_folder(spark, root)
    uri = storage.get_qualified_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).select("value")
    folders = ticks.mapInArrow(
        partial(_iter_folder_batches, uri), "folder string"
    ).repartition(parallelism, "folder")
    files = folders.mapInArrow(
        partial(_list_splits, uri, _WHOLE_FILE_BYTES), _SPLIT_DDL
    )
    new_files = (
        parse_file_partitions(files.filter(_IS_FINISHED))
        .select("file_path", "stop")
        .dropDuplicates(["file_path"])
    )
    offsets = new_files.withColumns(
        expr_columns(
            first_byte=f"explode(sequence(0, greatest(stop - 1, 0), {piece_bytes}))"
        )
    )
    splits = offsets.withColumns(
        expr_columns(stop=f"least(first_byte + {piece_bytes}, stop)")
    )
    return extract_payloads(_read_splits_distributed(splits, uri, parallelism))
