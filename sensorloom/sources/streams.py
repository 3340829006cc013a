"""Helpers for reading file streams and starting or resuming streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sensorloom import storage


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType, **options
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    if storage.is_file(spark, path):
        # The file stream source only accepts folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, "parquet", schema, **options)


def resume_ingest(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query from its checkpoint, or from the beginning if there is none.

    With a ``trigger_interval`` such as ``"1 minute"``, it keeps running. Otherwise it processes
    all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
