"""Shared storage helpers for scratch paths, checkpoints, and reading and writing partitioned tables."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from sensorloom.session import setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of ``checkpoint`` for iterative self-joins.

    A checkpoint retains its plan's size estimate. A self-join squares that estimate on every iteration, until
    computing it takes longer than the job itself. Reading from Parquet resets the estimate to the file size.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across several writes, and unpersist it on exit."""
    if not rows.is_cached:
        with setting(
            rows.sparkSession,
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
            "true",
        ):
            rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, resolved against Spark's Hadoop configuration."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, that can be scanned without a Python worker."""
    empty_df = empty_table(spark, schema)
    if not rows:
        return empty_df
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), empty_df.columns), empty_df.schema
    ).coalesce(1)


def _load(reader: DataFrameReader, path: str, files: list[str] | None) -> DataFrame:
    return (
        reader.load([f"{path}/{file}" for file in files], basePath=path)
        if files
        else reader.load(path)
    )


def read_folder(
    spark: SparkSession, path: str, schema: str, files: list[str] | None = None
) -> DataFrame:
    """Read a Parquet table with its columns in schema order. Return an empty DataFrame if it does not exist.

    If ``files`` is given (relative to ``path``), read only those files and skip the directory listing.
    """
    empty_df = empty_table(spark, schema)
    if files == [] or not exists(spark, path):
        return empty_df
    return _load(spark.read.format("parquet").schema(schema), path, files).select(
        empty_df.columns
    )


def read_lines(
    spark: SparkSession,
    path: str,
    schema: str,
    line_end: str = "\n",
    files: list[str] | None = None,
) -> DataFrame:
    """Read text files like ``read_folder``. The last column holds the line; the others are partition columns."""
    empty_df = empty_table(spark, schema)
    if files == [] or not exists(spark, path):
        return empty_df
    lines = _load(
        spark.read.format("text")
        .schema(empty_df.schema[-1:])
        .option("lineSep", line_end),
        path,
        files,
    )
    if not set(empty_df.columns) <= set(lines.columns):
        return empty_df
    return lines.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in empty_df.dtypes)
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return rows.to(empty_table(rows.sparkSession, schema).schema)


def rebalance_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small output files. Skewed partitions are split."""
    return rows.hint("rebalance", *columns)


def partitioned_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Limit AQE partition coalescing. Use when starting a write to hundreds of output partitions.

    Opening files dominates the cost rather than data volume, so small tasks must not be coalesced.
    """
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )


@contextmanager
def open_folders(spark: SparkSession, most: int) -> Iterator[None]:
    """Enable concurrent output writers, so tasks keep one file open per partition instead of sorting their rows.

    A task that reaches ``most`` writers falls back to sorting the remaining rows. Planned writes are disabled so
    Spark chooses the strategy at execution time; otherwise another thread's write could end up with neither.
    """
    with (
        setting(spark, "spark.sql.optimizer.plannedWrite.enabled", "false"),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most)),
    ):
        yield


def replace_partitions(
    rows: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet", **options
) -> None:
    """Idempotently replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.save(
        path,
        fmt,
        "overwrite",
        list(columns),
        partitionOverwriteMode="dynamic",
        **options,
    )
