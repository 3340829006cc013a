"""Resume consumer groups from their committed offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named, is_one_of
from sensorloom.operators.messages import MESSAGE_ID_COLUMNS
from sensorloom.operators.skew import lookup_join
from sensorloom.sources.broker import PARTITION, get_end_offsets
from sensorloom.sources.tables import SCHEMAS

_DELIVERY_SCHEMA = """group_name string, topic string, msg_partition bigint, msg_offset bigint,
    arrival_time timestamp_ntz, msg_value binary, run int"""


def start_positions(
    commits: DataFrame, messages: DataFrame, start_at_end: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``position`` and ``end_offset`` for every partition of its subscribed topics.

    The latest commit is used, even if it rewinds the offset. Without a commit, a group starts at the earliest
    offset (a null position), or at the end offset if it is listed in ``start_at_end``.
    """
    latest_commits = commits.groupBy("group_name", *PARTITION).agg(
        *named(saved="max(struct(commit_time, next_offset))")
    )
    subscriptions = latest_commits.select("group_name", "topic").distinct()
    position_expr = f"coalesce(saved.next_offset, if({is_one_of('group_name', start_at_end)}, end_offset, NULL))"
    return (
        subscriptions.join(get_end_offsets(messages), "topic")
        .join(latest_commits, ["group_name", *PARTITION], "left")
        .select(
            "group_name",
            *PARTITION,
            "end_offset",
            "saved.commit_time",
            *named(position=position_expr),
        )
    )


class ConsumerGroups:
    """Stores deliveries under ``root/deliveries/group_name=`` and committed offsets under ``root/commits``."""

    def __init__(
        self, spark: SparkSession, root: str, start_at_end: Sequence[str] = ()
    ):
        self._spark = spark
        self._start_at_end = start_at_end
        self._deliveries = f"{root}/deliveries"
        self._commits = f"{root}/commits"

    def deliveries(self) -> DataFrame:
        """Return all messages delivered so far, each with the ``run`` that delivered it."""
        stored = storage.read_folder(self._spark, self._deliveries, _DELIVERY_SCHEMA)
        return stored.withColumns(expr_columns(group_name="coalesce(group_name, '')"))

    def resume(self, commits: DataFrame, messages: DataFrame) -> DataFrame:
        """Deliver each group's pending messages, commit its new offsets, and return this run's messages.

        A run is complete only once its offsets are committed. An interrupted run is retried with the same
        run number and overwrites its partial output.
        """
        commit_paths = [
            f"{self._commits}/{name}"
            for name in storage.list_folder(self._spark, self._commits)
        ]
        completed_paths = [
            path
            for path in commit_paths
            if storage.exists(self._spark, f"{path}/_SUCCESS")
        ]
        run = len(completed_paths)
        if completed_paths:
            commits = commits.unionByName(
                self._spark.read.schema(SCHEMAS["consumer_commits"]).parquet(
                    *completed_paths
                )
            )
        positions = storage.checkpoint(
            start_positions(commits, messages, self._start_at_end)
        )

        pending = (
            lookup_join(messages, positions, PARTITION, "inner")
            .filter("coalesce(msg_offset >= position, true)")
            .select(
                "group_name",
                *MESSAGE_ID_COLUMNS,
                "arrival_time",
                "msg_value",
                *named(run=str(run)),
            )
        )
        storage.replace_partitions(
            pending.distinct(), self._deliveries, ["group_name", "run"]
        )

        now = clock.from_epoch_micros("unix_micros(current_timestamp())")
        commit_columns = named(
            next_offset="greatest(position, end_offset)",
            commit_time=f"greatest(commit_time, {now})",
        )
        positions.select("group_name", *PARTITION, *commit_columns).write.parquet(
            f"{self._commits}/{run}", "overwrite"
        )
        return self.deliveries().filter(f"run = {run}").drop("run")
