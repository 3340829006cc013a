"""DataFrame helpers shared by the operators for joining results to rows and materialising intermediate tables."""

import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.session import setting
from sensorloom.storage import new_scratch_path

ROW_KEY = ("row_id", "text_hash")

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex[:16]}"


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns used to join results back to their input rows.

    The key is never null and includes the id, so a heavily duplicated text does not become a hot key.
    Rows share a key only if both id and text are equal, in which case they should get the same result.
    """
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip((F.col(id_column), to_utf8_bytes(text_column)), ROW_KEY)
    ]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing input columns with the same names."""
    struct_column = temp_column_name()
    df = df.withColumn(struct_column, struct_expr)
    field_names = df.schema[struct_column].dataType.names
    return df.drop(*field_names).select("*", f"{struct_column}.*").drop(struct_column)


def filter_preserving_columns(
    df: DataFrame,
    required_columns: list[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_func`` to ``required_columns`` and return the matching rows with their original columns."""
    struct_column = temp_column_name()
    return filter_func(
        df.select(*required_columns, F.struct("*").alias(struct_column))
    ).select(f"{struct_column}.*")


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of half-open spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def join_by_row_key(
    df: DataFrame, join_key: list[Column], results_df: DataFrame, result_column: str
) -> DataFrame:
    """Left join results as one struct column, null for unmatched rows. Results must be unique by ``ROW_KEY``."""
    key_aliases = [temp_column_name() for _ in ROW_KEY]
    packed_df = results_df.select(
        *ROW_KEY, F.struct(*results_df.drop(*ROW_KEY).columns)
    ).toDF(*key_aliases, result_column)
    return (
        df.withColumns(dict(zip(key_aliases, join_key)))
        .join(packed_df, key_aliases, "left")
        .drop(*key_aliases)
    )


def dedupe_by_row_key(
    df: DataFrame, join_key: list[Column], keys_df: DataFrame
) -> DataFrame:
    """Deduplicate rows by ``ROW_KEY``, keeping only the keys present in ``keys_df``.

    Each task deduplicates locally before the shuffle, so a heavily duplicated row does not become a hot key.
    An inner join is used because Spark would push a semi join down below that step.
    """
    key_aliases = [temp_column_name() for _ in ROW_KEY]
    row_number_column = temp_column_name()
    keyed_df = df.withColumns(dict(zip(key_aliases, join_key)))
    numbered_df = keyed_df.withColumn(
        row_number_column,
        F.row_number().over(Window.partitionBy(*key_aliases).orderBy(*key_aliases)),
    )
    distinct_keys_df = keys_df.select(*ROW_KEY).distinct().toDF(*key_aliases)
    return (
        numbered_df.filter(F.col(row_number_column) == 1)
        .join(distinct_keys_df.hint("merge"), key_aliases)
        .drop(*key_aliases, row_number_column)
    )


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back, so the result survives executor loss.

    Shuffle file cleanup is enabled for the write, since the upstream shuffle files are not needed afterwards.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a ``materialise`` wrapper that writes to a new scratch directory, which is deleted on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield lambda df: materialise(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
