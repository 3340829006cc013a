"""The warehouse: a catalog database with one table per text log."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions.sql import expr_columns, identifier, literal, named
from sensorloom.model import LOGGED_TOPICS, BadRequest
from sensorloom.operators.messages import parse_log
from sensorloom.operators.report import preview
from sensorloom.sources.logs import scan_log

DATABASE = "kafka_data"

_COLUMNS = "log_time string, topic string, payload string"


def save_tables(
    df: DataFrame,
    database: str = DATABASE,
    tables: Sequence[str] = LOGGED_TOPICS,
    location: str | None = None,
) -> None:
    """Create the database if needed and overwrite each table with the rows matching its ``table_name``.

    Data is written to ``location`` if given, otherwise to the database's location in the catalog.
    """
    location_clause = f" LOCATION {literal(location)}" if location else ""
    df.sparkSession.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location_clause}"
    )
    for table in tables:
        writer = df.filter(f"table_name = {literal(table)}").drop("table_name").write
        if location:
            writer = writer.option("path", f"{location}/{table}")
        writer.saveAsTable(
            f"{identifier(database)}.{identifier(table)}", "parquet", "overwrite"
        )


def load_warehouse(
    spark: SparkSession,
    log_root: str,
    database: str = DATABASE,
    topics: Sequence[str] = LOGGED_TOPICS,
    location: str | None = None,
) -> None:
    """Rebuild each topic's table from its text log, one row per line."""
    parsed_logs = parse_log(scan_log(spark, log_root, topics)).drop("line_text")
    save_tables(
        parsed_logs.withColumnRenamed("log_name", "table_name"),
        database,
        topics,
        location,
    )


def list_tables(spark: SparkSession, database: str = DATABASE) -> list[str]:
    """Return the sorted table names in the database, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {identifier(database)}").filter(
        "NOT isTemporary"
    )
    return sorted(row.tableName for row in tables_df.collect())


def scan_table(spark: SparkSession, table: str, database: str = DATABASE) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(f"{identifier(database)}.{identifier(table)}")


def _union_tables(empty_df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.withColumns(expr_columns(table_name=literal(table)))
        for table, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
        empty_df,
    )


def scan_tables(
    spark: SparkSession, tables: Sequence[str] = LOGGED_TOPICS, database: str = DATABASE
) -> DataFrame:
    """Union the given tables, tagging each row with its ``table_name``."""
    empty_df = storage.empty_table(spark, f"table_name string, {_COLUMNS}")
    return _union_tables(
        empty_df, {table: scan_table(spark, table, database) for table in tables}
    )


def table_sizes(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Return the row count of every table in the database."""
    row_counts = {
        table: scan_table(spark, table, database).selectExpr("count(*) AS n_rows")
        for table in list_tables(spark, database)
    }
    return _union_tables(
        storage.empty_table(spark, "table_name string, n_rows bigint"), row_counts
    )


def _build_previews(
    spark: SparkSession, tables: dict[str, DataFrame], n: int
) -> DataFrame:
    placeholder = spark.range(0, 1, 1, 1).selectExpr("0 AS row_no")
    previews = {
        table: placeholder if df.isEmpty() else preview(df, n)
        for table, df in tables.items()
    }
    return _union_tables(
        storage.empty_table(spark, f"table_name string, row_no int, {_COLUMNS}"),
        previews,
    )


def preview_tables(
    spark: SparkSession, database: str = DATABASE, n: int = 10
) -> DataFrame:
    """Return up to ``n`` rows per table. An empty table appears as one row of nulls with ``row_no`` 0."""
    return _build_previews(
        spark,
        {
            table: scan_table(spark, table, database)
            for table in list_tables(spark, database)
        },
        n,
    )


@dataclass(frozen=True)
class StoredWarehouse:
    """Warehouse tables read directly from storage, so any process can use them without a catalog or server."""

    spark: SparkSession
    location: str

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        if not storage.exists(self.spark, self.location):
            raise BadRequest(
                "bad_location", f"no warehouse was loaded at {self.location}"
            )
        names = (
            name
            for name in storage.list_folder(self.spark, self.location)
            if name[0] not in "._"
        )
        return {
            name: storage.read_folder(self.spark, f"{self.location}/{name}", _COLUMNS)
            for name in names
        }

    def preview(self, n: int = 10) -> DataFrame:
        """Return up to ``n`` rows per table, in the same format as ``preview_tables``."""
        return _build_previews(self.spark, self.tables(), n)

    def lag_behind(self, log_root: str) -> DataFrame:
        """Report each table's row count, payload bytes, unloaded line count, and latest loaded and logged times."""
        time_expr = "try_cast(log_time AS timestamp_ntz)"
        aggregations = named(
            n_rows="count_if(is_loaded)",
            payload_bytes="coalesce(sum(if(is_loaded, octet_length(payload), 0)), 0)",
            loaded_until=f"max(if(is_loaded, {time_expr}, NULL))",
            n_unloaded="count_if(NOT is_loaded) - count_if(is_loaded)",
            logged_until=f"max(if(is_loaded, NULL, {time_expr}))",
        )

        def compute_lag(name: str, df: DataFrame) -> DataFrame:
            log_df = parse_log(scan_log(self.spark, log_root, [name])).selectExpr(
                "log_time", "payload", "false"
            )
            return (
                df.selectExpr("log_time", "payload", "true AS is_loaded")
                .union(log_df)
                .agg(*aggregations)
            )

        schema = """table_name string, n_rows bigint, payload_bytes bigint, loaded_until timestamp_ntz,
            n_unloaded bigint, logged_until timestamp_ntz"""
        lag_by_table = {
            name: compute_lag(name, df) for name, df in self.tables().items()
        }
        return _union_tables(storage.empty_table(self.spark, schema), lag_by_table)
