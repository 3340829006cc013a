"""Tiered retention: roll up expired raw readings into hourly summaries and query both tiers."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.functions.sql import (
    expr_columns,
    finite_or_null,
    identifier,
    literal,
    named,
)
from sensorloom.sources.archive import ARCHIVE_PARTITION_COLUMNS

_FIGURES = {
    "n_rows": "count(*)",
    "n_measures": "count(value)",
    "mean_measure": "avg(value)",
    "min_measure": "min(value)",
    "max_measure": "max(value)",
}
_SUMMARY_SCHEMA = """topic string, dt date, hr int, n_rows bigint, n_measures bigint, mean_measure double,
    min_measure double, max_measure double"""


def _summarise(raw: DataFrame) -> DataFrame:
    return (
        raw.withColumns(expr_columns(value=finite_or_null("measure")))
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(*named(**_FIGURES))
    )


class TieredReadings:
    """Raw readings in the catalog table ``<database>.raw_readings``, with summaries of expired days.

    Expiry drops table partitions and never deletes paths directly. With a caller-supplied folder the
    table is external, so expired files remain until storage lifecycle rules remove them. Only a
    ``scratch`` store uses a managed table, in a new folder, so the catalog deletes its files immediately.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self._spark = spark
        self._database = identifier(database)
        self._folder = folder
        self._table = f"{self._database}.raw_readings"
        self._table_options = {"path": f"{folder}/raw_readings"}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TieredReadings":
        """Create a temporary store for this run, with a new database and folder."""
        store = cls(
            spark,
            f"retention_{uuid.uuid4().hex}",
            storage.new_scratch_path(spark, "retention"),
        )
        store._table_options = {}
        return store

    def add(self, readings: DataFrame) -> None:
        """Append readings, partitioned by site-local arrival date and sorted by topic and hour.

        Summarised days are closed to writes. If any reading arrived on such a day, the whole batch is rejected.
        """
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {literal(self._folder)}"
        )
        arrival = clock.to_site_time("arrival_time")
        with_hour = readings.withColumns(
            expr_columns(hr=f"hour({arrival})", dt=f"date({arrival})")
        )
        if (closed_days := self._summarised_days()) and (
            late_row := with_hour.filter(with_hour.dt.isin(closed_days)).first()
        ):
            raise ValueError(f"{late_row.dt} has expired and takes no more readings")
        output = storage.rebalance_for_write(
            with_hour, ["dt", "topic"]
        ).sortWithinPartitions("dt", "topic", "hr")
        output.write.saveAsTable(
            self._table, "parquet", "append", "dt", **self._table_options
        )

    def raw(self) -> DataFrame:
        """Return the raw readings that have not expired."""
        return self._spark.table(self._table)

    def _raw_days(self) -> list[date]:
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        return [date.fromisoformat(row[0].removeprefix("dt=")) for row in partitions]

    def _summarised_days(self) -> list[date]:
        names = storage.list_folder(self._spark, f"{self._folder}/summaries")
        return [
            date.fromisoformat(name.removeprefix("dt="))
            for name in names
            if name.startswith("dt=")
        ]

    def expire(self, cutoff_date: date) -> None:
        """Summarise days before the cutoff, dropping their raw partitions only after the summaries are written."""
        expired_days = [day for day in self._raw_days() if day < cutoff_date]
        if not expired_days:
            return
        summaries = _summarise(self.raw().filter(f"dt < DATE '{cutoff_date}'"))
        storage.replace_partitions(summaries, f"{self._folder}/summaries", ["dt"])
        partitions = ", ".join(f"PARTITION (dt = '{day}')" for day in expired_days)
        self._spark.sql(f"ALTER TABLE {self._table} DROP IF EXISTS {partitions}")

    def hourly(self) -> DataFrame:
        """Return hourly aggregates tagged with their source ``tier``. Raw data takes precedence over summaries."""
        summaries = storage.read_folder(
            self._spark, f"{self._folder}/summaries", _SUMMARY_SCHEMA
        )
        expired = summaries.filter(~summaries.dt.isin(self._raw_days()))
        summary_tier = expired.selectExpr(
            *ARCHIVE_PARTITION_COLUMNS,
            "'summary' AS tier",
            "0L AS raw_rows_left",
            *_FIGURES,
        )
        raw_tier = _summarise(self.raw()).selectExpr(
            *ARCHIVE_PARTITION_COLUMNS, "'raw'", "n_rows AS raw_rows_left", *_FIGURES
        )
        return summary_tier.union(raw_tier)
