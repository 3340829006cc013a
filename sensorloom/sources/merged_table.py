"""Upserts into a plain partitioned Parquet table, each load applied exactly once."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom import storage
from sensorloom.functions.sql import expr_columns, named

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column: its name, data type, and the SQL expression deriving it from a row's key."""

    column: str
    kind: str
    expression: str


def partition_by_day(time_col: str) -> Partitioning:
    """Partition by day, so that a load rewrites only the affected days."""
    return Partitioning("day", "date", f"date({time_col})")


def partition_by_hash(keys: Sequence[str], n_buckets: int = 16) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for current-state tables."""
    return Partitioning("bucket", "int", f"pmod(hash({', '.join(keys)}), {n_buckets})")


def make_aggregate_merge(keys: Sequence[str], **aggregations: str) -> MergeFunction:
    """Build a merge function that aggregates existing and incoming rows by key."""
    return (
        lambda existing, changes: existing.unionByName(changes)
        .groupBy(*keys)
        .agg(*named(**aggregations))
    )


def newest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, using partial aggregation."""
    value_cols = [column for column in rows.columns if column not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        *named(newest=f"max(struct({', '.join([*order, *value_cols])}))")
    )
    return latest.select(*keys, "newest.*")


@dataclass(frozen=True)
class MergedTable:
    """A single-writer table under ``root/current``. ``combine(existing, changes)`` returns the merged rows.

    A merge reads only the affected partitions. Their new contents are fully staged before any partition
    is overwritten, and both steps write a commit marker. A duplicate load is therefore skipped, and an
    interrupted load is recovered from the staged copy rather than from a partially overwritten table.
    """

    spark: SparkSession
    root: str
    schema: str
    partitioning: Partitioning
    combine: MergeFunction

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read("current").drop(self.partitioning.column)

    def create(self, rows: DataFrame) -> None:
        """Initialize a new table with ``rows``. If not called, the first merge starts from an empty table."""
        self._write(rows, "current", "errorifexists")

    def n_loads(self) -> int:
        """Recover any interrupted load, then return the number of applied loads."""
        self._publish_staged()
        return len(storage.list_folder(self.spark, f"{self.root}/applied"))

    def merge(self, changes: DataFrame, load: int | str) -> None:
        """Upsert ``changes``, unless a load with the same ID has already been applied."""
        if not re.fullmatch(r"[\w-]+", str(load)):
            raise ValueError(
                f"a load is named by letters, digits, '_' and '-', not {load!r}"
            )
        self._publish_staged()
        if storage.exists(self.spark, f"{self.root}/applied/{load}"):
            return
        with storage.cached(changes):
            self._write(
                self.combine(self._partitions_of(changes), changes),
                "staged",
                "overwrite",
            )
        storage.make_folder(self.spark, f"{self.root}/staged/_load/{load}")
        self._publish_staged()

    def _partitions_of(self, changes: DataFrame) -> DataFrame:
        existing = self._read("current")
        if storage.exists(self.spark, f"{self.root}/current"):
            affected_partitions = (
                changes.selectExpr(self.partitioning.expression).distinct().collect()
            )
            existing = existing.filter(
                F.col(self.partitioning.column).isin(
                    [row[0] for row in affected_partitions]
                )
            )
        return existing.drop(self.partitioning.column)

    def _write(self, rows: DataFrame, folder: str, mode: str) -> None:
        partition_col = self.partitioning.column
        output_df = storage.conform_to_schema(rows, self.schema).withColumns(
            expr_columns(**{partition_col: self.partitioning.expression})
        )
        storage.rebalance_for_write(output_df, [partition_col]).write.parquet(
            f"{self.root}/{folder}", mode, partition_col
        )

    def _read(self, folder: str) -> DataFrame:
        schema = f"{self.schema}, {self.partitioning.column} {self.partitioning.kind}"
        return storage.read_folder(self.spark, f"{self.root}/{folder}", schema)

    def _publish_staged(self) -> None:
        for load in storage.list_folder(self.spark, f"{self.root}/staged/_load"):
            commit_marker = f"{self.root}/applied/{load}"
            if not storage.exists(self.spark, commit_marker):
                storage.replace_partitions(
                    self._read("staged"),
                    f"{self.root}/current",
                    [self.partitioning.column],
                )
                storage.make_folder(self.spark, commit_marker)
