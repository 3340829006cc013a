"""Mitigate data skew by splitting hot keys into slices and using broadcast or salted joins."""

import uuid
from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, identifier, named, prevent_inlining
from sensorloom.storage import cached, checkpoint


class ConfigLimit(NamedTuple):
    """An integer limit that can be overridden in the Spark session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


MIN_SLICE_ROWS = ConfigLimit("spark.sensorloom.minSliceRows", 20_000)
MAX_SLICE_ROWS = ConfigLimit("spark.sensorloom.maxSliceRows", 2_000_000)
BROADCAST_BYTES = ConfigLimit("spark.sensorloom.broadcastBytes", 64 * 2**20)
STREAM_LANES = ConfigLimit("spark.sensorloom.streamLanes", 16)

SLICE_COLUMN = "_slice"
IS_HOT_COLUMN = "_is_hot"
IS_SPLIT_COLUMN = "_is_cut"

MAX_SPLIT_POINTS = 100_000
_SAMPLES_PER_SLICE = 24
_SLICES_PER_CORE = 16
_ROW_OVERHEAD_BYTES = 48
_SALTING_COLUMNS = ("_salt", "_points", "_cut_key")


@dataclass(frozen=True)
class SplitPoints:
    """Range boundaries that split a table's hot keys into slices small enough for one task.

    ``points`` holds a sorted array of ordering values for each hot key. The slice size increases if the count
    would exceed ``MAX_SPLIT_POINTS``, so ``points`` can be broadcast regardless of the table's size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    points: DataFrame
    most_per_key: int

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``_points``: the split points for each row's key, or null if the key is not hot."""
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _cut_key.{key}" for key in self.keys)
        )
        return df.join(F.broadcast(self.points), join_condition, "left").drop(
            "_cut_key"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices, adding ``IS_HOT_COLUMN``, ``IS_SPLIT_COLUMN`` and ``SLICE_COLUMN``.

        The slice index is the number of split points at or before the row, found by binary search with one
        projection per bit. ``prevent_inlining`` stops Spark from collapsing these projections into an
        exponentially large expression.
        """
        sort_key = f"struct({', '.join(self.order)})"
        df = self.attach(df).withColumns(
            expr_columns(**{IS_HOT_COLUMN: "_points IS NOT NULL", SLICE_COLUMN: "0"})
        )
        for bit in reversed(range(self.most_per_key.bit_length())):
            is_at_or_after_split = (
                f"get(_points, {SLICE_COLUMN} + {2**bit - 1}) <= {sort_key}"
            )
            df = df.withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"if({is_at_or_after_split}, {SLICE_COLUMN} + {2**bit}, {SLICE_COLUMN})"
                ),
            )
        is_split_point = (
            f"{SLICE_COLUMN} > 0 AND get(_points, {SLICE_COLUMN} - 1) <=> {sort_key}"
        )
        return (
            df.withColumn(IS_SPLIT_COLUMN, F.expr(is_split_point))
            .drop("_points")
            .withColumn(SLICE_COLUMN, F.expr(prevent_inlining(SLICE_COLUMN)))
        )


def compute_slice_size(spark: SparkSession, total_rows: int) -> int:
    """Return the target row count per slice, aiming for several slices per core within the configured limits."""
    balanced_size = total_rows // (
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    clamped_size = min(
        max(balanced_size, MIN_SLICE_ROWS.of(spark)), MAX_SLICE_ROWS.of(spark)
    )
    return max(clamped_size, total_rows // MAX_SPLIT_POINTS)


def _sampling_rate(slice_size: int) -> float:
    return min(_SAMPLES_PER_SLICE / slice_size, 1.0)


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Find split points for hot keys in one scan of the key and ordering columns. Return None if no key is hot.

    The initial sampling rate suits the minimum slice size. The sample is used to estimate the table's row
    count, then downsampled for the resulting slice size. Sampling only affects how work is partitioned:
    results are the same for any split points.
    """
    spark = df.sparkSession
    max_rate = _sampling_rate(compute_slice_size(spark, 0))
    keyed_df = df.select(
        *named(
            _cut_key=f"struct({', '.join(keys)})", point=f"struct({', '.join(order)})"
        )
    )
    with cached(keyed_df.sample(fraction=max_rate, seed=0)) as sample_df:
        estimated_rows = round(sample_df.count() / max_rate)
        slice_size = compute_slice_size(spark, estimated_rows)
        if estimated_rows <= slice_size:
            return None
        points_df = checkpoint(
            sample_df.sample(fraction=_sampling_rate(slice_size) / max_rate, seed=1)
            .withColumns(
                expr_columns(
                    rank="row_number() OVER (PARTITION BY _cut_key ORDER BY point)"
                )
            )
            .filter(f"rank % {min(_SAMPLES_PER_SLICE, slice_size)} = 0")
            .groupBy("_cut_key")
            .agg(*named(_points="sort_array(collect_set(point))"))
        )
    max_points_per_key = points_df.selectExpr("max(size(_points))").first()[0]
    return (
        SplitPoints(keys, order, points_df, max_points_per_key)
        if max_points_per_key
        else None
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and hot-key rows. The second element is None if no key is hot."""
    split_points = find_split_points(df, keys, keys)
    if split_points is None:
        return df, None
    tagged_df = split_points.attach(df)
    return tagged_df.filter("_points IS NULL").drop("_points"), tagged_df.filter(
        "_points IS NOT NULL"
    ).drop("_points")


def _row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns that is deterministic across task retries.

    Maps and variants are cast to strings because Spark cannot hash them directly.
    """

    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col(identifier(name))
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.xxhash64(*(to_hashable(name, dtype) for name, dtype in df.dtypes))


class Lookup:
    """A materialised lookup table with few rows per key, for joins to skewed data. Its size is estimated once."""

    def __init__(self, table: DataFrame):
        self.table = table
        estimated_bytes = table.selectExpr(
            f"sum({_ROW_OVERHEAD_BYTES} + octet_length(string(struct(*))))"
        ).first()[0]
        self.fits_broadcast = (estimated_bytes or 0) <= BROADCAST_BYTES.of(
            table.sparkSession
        )

    def updated(self, table: DataFrame) -> "Lookup":
        """Return a lookup for a newer version of the table, reusing the size estimate.

        The new version must have the same keys and fixed-width values.
        """
        updated_lookup = copy(self)
        updated_lookup.table = table
        return updated_lookup

    def join(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Left or inner join ``df`` to the lookup table, broadcasting the table if it is small enough.

        Otherwise, hot keys are salted across several buckets and only their lookup rows are replicated to
        each bucket. Streams cannot be sampled, so every key gets ``STREAM_LANES`` salt buckets. In all cases,
        the other columns of ``df`` are preserved regardless of name or type.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(on), how)
        temp_aliases = {
            name: f"_{uuid.uuid4().hex}"
            for name in df.columns
            if name.lower() in _SALTING_COLUMNS
        }
        joined_df = self._salted_join(df.withColumnsRenamed(temp_aliases), on, how)
        return joined_df.withColumnsRenamed(
            {alias: name for name, alias in temp_aliases.items()}
        )

    def _salted_join(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        lookup_df = self.table
        salted_df = df.withColumn("_salt", _row_hash(df))
        if df.isStreaming:
            num_buckets_expr = str(STREAM_LANES.of(df.sparkSession))
        elif split_points := find_split_points(salted_df, on, ["_salt"]):
            num_buckets_expr = "coalesce(array_size(_points), 0) + 1"
            salted_df = split_points.attach(salted_df)
            lookup_df = split_points.attach(lookup_df)
        else:
            return df.join(lookup_df, list(on), how)
        salted_df = salted_df.withColumns(
            expr_columns(_salt=f"int(pmod(_salt, {num_buckets_expr}))")
        ).drop("_points")
        replicated_df = lookup_df.withColumns(
            expr_columns(_salt=f"explode(sequence(0, {num_buckets_expr} - 1))")
        ).drop("_points")
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Checkpoint ``lookup_df``, estimate its size and join it to ``df``. See ``Lookup``."""
    return Lookup(checkpoint(lookup_df)).join(df, on, how)
