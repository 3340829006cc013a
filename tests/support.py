"""Shared test data builders and assertion helpers."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from sensorloom.model import MEASURE_FIELDS
from sensorloom.operators import skew
from sensorloom.sources.replay import ReplaySource
from sensorloom.sources.tables import SCHEMAS, table_path
from sensorloom.storage import create_small_table
from sensorloom.streaming.runner import MicroBatchJob

BASE_TIME = datetime(2025, 7, 24)


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the skew thresholds so that small tables trigger key slicing and salted joins."""
    limits = {skew.MIN_SLICE_ROWS: 1, skew.MAX_SLICE_ROWS: 7, skew.BROADCAST_BYTES: 0}
    for limit, value in limits.items():
        spark.conf.set(limit.name, value)
    try:
        yield
    finally:
        for limit in limits:
            spark.conf.unset(limit.name)


def time_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_small_table(spark, list(rows), SCHEMAS[table_name])


def make_reading(
    reading_id,
    time,
    measure,
    sensor="s1",
    topic="temperature",
    location="north/lab",
    arrival=None,
):
    """Build a ``sensor_readings`` row, with no arrival delay by default."""
    return (
        reading_id,
        topic,
        sensor,
        location,
        "probe",
        time,
        measure,
        arrival or (time or BASE_TIME) + timedelta(hours=5),
    )


def message(offset, body, topic="temperature", arrival=BASE_TIME, partition=0):
    """Build a ``topic_messages`` row."""
    return (
        offset,
        topic,
        partition,
        arrival,
        None,
        body.encode() if isinstance(body, str) else body,
    )


def make_device_sample(
    sample_id,
    time,
    device=1,
    temperature=20.0,
    humidity=50.0,
    pin=1,
    light=100.0,
    sound=40.0,
):
    """Build a ``device_samples`` row."""
    return sample_id, device, time, temperature, humidity, pin, light, sound


def payload(
    time: datetime, measure, sensor="s1", topic="temperature", **extra_fields
) -> str:
    """Build the JSON payload that a device sends for a reading."""
    envelope = {
        "timestamp": f"{time:%Y-%m-%dT%H:%M:%S}Z",
        "sensor_id": sensor,
        "location": "north/lab",
    }
    return json.dumps(
        envelope
        | {MEASURE_FIELDS[topic]: measure, "device_type": "probe"}
        | extra_fields
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, optionally selecting SQL expressions first."""
    arrow_table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, including value types. Floats are compared with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the input tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage this thread ran in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages += map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )


def remove_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    latest_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(latest_batch_id), f".{latest_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_batches_with_replay(
    job: MicroBatchJob, table_name: str, *batches: Iterable[tuple]
) -> DataFrame:
    """Run a job over batches of an input table, simulating a crash after each batch so that it is replayed."""
    source = ReplaySource(f"{job.folder}/inbox", table(job.spark, table_name, []))
    for rows in batches:
        source.deliver(table(job.spark, table_name, rows))
        job.start(source.stream).awaitTermination()
        remove_last_commit(f"{job.folder}/checkpoint")
    job.start(source.stream).awaitTermination()
    return job.read()


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas, replacing infinite values with NaN."""
    return pd.read_parquet(table_path(data_dir, table_name)).replace(
        [math.inf, -math.inf], math.nan
    )


def read_valid_readings(data_dir: str) -> pd.DataFrame:
    """Return the readings that have a sensor ID, a timestamp and a finite measure."""
    return read_pandas_table(data_dir, "sensor_readings").dropna(
        subset=["sensor_id", "reading_time", "measure"]
    )


def compute_temperature_profiles(data_dir: str) -> pd.DataFrame:
    """Compute the mean temperature by hour of day for each sensor with readings in all 24 hours."""
    readings = read_valid_readings(data_dir).query("topic == 'temperature'")
    return (
        readings.groupby(["sensor_id", readings.reading_time.dt.hour])
        .measure.mean()
        .unstack()
        .dropna()
    )


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run a check for the ``name`` parameter of every selected test that uses the calling fixture.

    Checks run concurrently because Spark planning and scheduling dominate the runtime on small tables.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}
