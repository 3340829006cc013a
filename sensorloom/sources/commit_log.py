"""Look up a subset of the files committed by a long-running streaming file sink.

A file sink records completed files in a commit log, and only those are visible to readers. Spark loads the whole
log on the driver before partition pruning, so a single-shift query would need more memory the longer the stream runs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorloom import storage
from sensorloom.functions.sql import literal, is_one_of
from sensorloom.operators.skew import BROADCAST_BYTES
from sensorloom.sources.hour_folders import read_files

COMMIT_LOG_FOLDER = "_spark_metadata"

_COMPACT_SUFFIX = ".compact"


def _list_active_log_files(spark: SparkSession, root: str) -> list[str]:
    """List the latest compacted log file, which covers all earlier batches, and the batch files after it."""
    names = storage.list_folder(spark, f"{root}/{COMMIT_LOG_FOLDER}")
    batch_ids = {
        name: int(stem)
        for name in names
        if (stem := name.removesuffix(_COMPACT_SUFFIX)).isdecimal()
    }
    latest_compact_id = max(
        (
            batch_id
            for name, batch_id in batch_ids.items()
            if name.endswith(_COMPACT_SUFFIX)
        ),
        default=0,
    )
    return [
        f"{COMMIT_LOG_FOLDER}/{name}"
        for name, batch_id in batch_ids.items()
        if batch_id >= latest_compact_id
    ]


def list_committed_files(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> list[str] | None:
    """List the committed files in ``folders``, or return None if the log is small enough for Spark to load.

    All paths are relative to ``root``. Tasks scan the log in chunks, and only matching paths are collected.
    An unreadable chunk raises an error, so the result is never incomplete.
    """
    log_files = _list_active_log_files(spark, root)
    if sum(
        storage.get_file_size(spark, f"{root}/{log_file}") for log_file in log_files
    ) <= BROADCAST_BYTES.of(spark):
        return None
    chunks_df = read_files(
        spark, root, [COMMIT_LOG_FOLDER], only=is_one_of("file_path", log_files)
    )
    text_expr = (
        "coalesce(string(file_bytes), raise_error(concat('cannot read ', file_path)))"
    )
    path_pattern = literal(f'/((?:{"|".join(map(re.escape, folders))})/[^/"]+)"')
    return [
        name
        for (name,) in chunks_df.selectExpr(
            f"explode(regexp_extract_all({text_expr}, {path_pattern}))"
        ).collect()
    ]
