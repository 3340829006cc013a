"""State stores for micro-batch jobs. All of them are idempotent under batch replay."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import named
from sensorloom.operators.skew import Lookup

_FOLD_EVERY = 8


@dataclass(frozen=True)
class DoubleBufferedState:
    """A state snapshot passed from each batch to the next.

    Writes alternate between two folders, so a batch never overwrites its input and evicted rows use no storage.
    """

    spark: SparkSession
    root: str
    schema: str

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.root}/{batch_id % 2}"

    def _mark_of(self, batch_id: int) -> str:
        return f"{self._folder_of(batch_id)}/_left_by/{batch_id}"

    def before(self, batch_id: int) -> DataFrame:
        """Return the state written by the previous batch, or an empty DataFrame for the first batch."""
        if batch_id and not storage.exists(self.spark, self._mark_of(batch_id - 1)):
            raise RuntimeError(
                f"{self.root} does not hold the state that batch {batch_id - 1} left"
            )
        return storage.read_folder(
            self.spark, self._folder_of(batch_id - 1), self.schema
        )

    def leave(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit the state for the next batch to read."""
        storage.conform_to_schema(df, self.schema).write.parquet(
            self._folder_of(batch_id), "overwrite"
        )
        storage.make_folder(self.spark, self._mark_of(batch_id))

    def current(self) -> DataFrame:
        """Return the latest committed state."""
        markers = [
            name
            for slot in (0, 1)
            for name in storage.list_folder(
                self.spark, f"{self._folder_of(slot)}/_left_by"
            )
        ]
        return self.before(max(map(int, markers), default=-1) + 1)


@dataclass(frozen=True)
class CompactedState:
    """Incremental state with tiered compaction, where ``fold`` reduces any subset of rows to one row per key.

    A batch writes only its own rows. Every 8th batch compacts the previous seven into its folder, every 64th also
    compacts the previous seven compacted folders, and so on. The live folder counts per level are thus the octal
    digits of the batch count, so reads open few folders and write amplification is logarithmic. A batch never
    overwrites a live folder, and obsolete folders are reused.
    """

    spark: SparkSession
    root: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def _live_folders(self, n_batches: int) -> list[str]:
        """Return the folders containing the first ``n_batches`` batches, newest first."""
        folders, level = [], 0
        while n_batches:
            n_batches, n_slots = divmod(n_batches, _FOLD_EVERY)
            folders += [
                f"{self.root}/{level}-{slot}" for slot in reversed(range(n_slots))
            ]
            level += 1
        return folders

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        folders = storage.list_folder(self.spark, self.root)
        markers = (
            name
            for folder in folders
            for name in storage.list_folder(
                self.spark, f"{self.root}/{folder}/_through"
            )
        )
        return max(map(int, markers), default=-1) + 1

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, overwriting any previous attempt at the same batch."""
        live_folders = self._live_folders(batch_id)
        if live_folders and not storage.exists(
            self.spark, f"{live_folders[0]}/_through/{batch_id - 1}"
        ):
            raise RuntimeError(
                f"{self.root} does not hold the rows that batch {batch_id - 1} left"
            )
        target, *retained_folders = self._live_folders(batch_id + 1)
        df = storage.conform_to_schema(df, self.schema)
        if folders_to_compact := [
            folder for folder in live_folders if folder not in retained_folders
        ]:
            df = storage.conform_to_schema(
                self.fold(df.union(self._rows_in(folders_to_compact))), self.schema
            )
        df.write.parquet(target, "overwrite")
        storage.make_folder(self.spark, f"{target}/_through/{batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows stored by earlier batches, without applying the final ``fold``."""
        return self._rows_in(self._live_folders(batch_id))

    def read(self) -> DataFrame:
        """Return a snapshot with one row per key. Do not reuse it after further batches have run."""
        return storage.conform_to_schema(
            self.fold(self.before(self.n_batches())), self.schema
        )


def hour_bucket_expr(time_column: str) -> str:
    """Build an hourly ``stretch`` expression for ``IdDeduplicator``. Duplicates must share the timestamp."""
    return (
        f"{clock.epoch_micros(time_column)} div {clock.HOUR * clock.MICROS_PER_SECOND}"
    )


class IdDeduplicator:
    """Deduplicate rows against a persistent table of seen IDs, no matter how late duplicates arrive.

    ``ids`` is the schema of the ID columns, the last of which must be an integer. ``stretch`` is a SQL expression
    for a bucket number that duplicates share, such as their hour. Seen IDs are sorted by bucket on compaction, and
    a batch reads only the buckets it has rows in. No state stays in executor memory and no watermark drops rows.

    Duplicates are detected with one bitmap per block of 64 consecutive IDs. Only blocks with more rows than set
    bits (see ``_crowded``) can contain duplicates, so only their rows need to be compared.
    """

    def __init__(self, spark: SparkSession, root: str, ids: str, stretch: str):
        self._ids = storage.empty_table(spark, ids).columns
        self._stretch = stretch
        self._ledger = CompactedState(
            spark, root, f"{ids}, stretch bigint", lambda df: df.orderBy("stretch")
        )
        *prefix_columns, sequence_column = self._ids
        self._block = F.xxhash64(*prefix_columns, F.shiftright(sequence_column, 6))
        self._bit = f"coalesce(shiftleft(1L, int({sequence_column} & 63)), 0)"

    def _entries(self, batch: DataFrame) -> DataFrame:
        return batch.select(*self._ids, *named(stretch=self._stretch))

    def _crowded(self, entries: DataFrame) -> DataFrame:
        collision_count = named(surplus=f"count(*) - bit_count(bit_or({self._bit}))")
        return (
            entries.groupBy(self._block.alias("_block"))
            .agg(*collision_count)
            .filter("surplus > 0")
            .select("_block")
        )

    def _by_block(self, df: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
        return df.join(blocks, self._block == F.col("_block"), how)

    def _without_copies(
        self, df: DataFrame, duplicate_blocks: Lookup | None
    ) -> DataFrame:
        if duplicate_blocks is None:
            return df
        if not duplicate_blocks.fits_broadcast:
            return df.dropDuplicates(self._ids)
        unique, candidates = (
            self._by_block(df, F.broadcast(duplicate_blocks.table), how)
            for how in ("anti", "semi")
        )
        return unique.union(candidates.dropDuplicates(self._ids))

    def _without_earlier(
        self, batch: DataFrame, entries: DataFrame, batch_id: int
    ) -> DataFrame:
        if batch_id == 0:
            return batch
        buckets = [
            row.stretch for row in entries.select("stretch").distinct().collect()
        ]
        seen_lookup = Lookup(
            self._ledger.before(batch_id)
            .filter(F.col("stretch").isin(buckets))
            .select(*self._ids)
        )
        if not seen_lookup.fits_broadcast:
            duplicate_blocks = self._crowded(
                seen_lookup.table.union(entries.select(*self._ids))
            )
            seen_lookup = Lookup(
                self._by_block(seen_lookup.table, duplicate_blocks, "semi")
            )
        seen_ids = (
            F.broadcast(seen_lookup.table)
            if seen_lookup.fits_broadcast
            else seen_lookup.table
        )
        return batch.join(seen_ids, self._ids, "left_anti")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record the IDs of a duplicate-free batch and return the rows not seen in earlier batches.

        The batch is shuffled only if the seen IDs it could match are too large to broadcast.
        """
        entries = self._entries(batch)
        self._ledger.add(entries, batch_id)
        return self._without_earlier(batch, entries, batch_id)

    @contextmanager
    def first_deliveries(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Like ``unseen``, but also deduplicate within the batch.

        Only the IDs are cached, so the batch is rescanned to produce the result. Only rows in blocks that may
        contain duplicates are shuffled, unless there are too many such blocks to broadcast.
        """
        with storage.cached(self._entries(batch)) as entries, storage.cached(
            self._crowded(entries)
        ) as blocks:
            duplicate_blocks = Lookup(blocks) if blocks.count() else None
            self._ledger.add(self._without_copies(entries, duplicate_blocks), batch_id)
            yield self._without_earlier(
                self._without_copies(batch, duplicate_blocks), entries, batch_id
            )
