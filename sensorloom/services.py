"""Entry points for deployed systems: long-running consumers and queries over their output.

None of them requires the input tables. A ``broker`` is ``kafka://host:port`` or a folder, and an ``index`` is an
``http(s)://`` URL or a folder. A consumer processes new data at the trigger interval ``every`` until stopped,
and resumes from its ``checkpoint`` on restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom import storage
from sensorloom.model import BadRequest, ShiftRequest
from sensorloom.sources import archive, hour_folders, warehouse
from sensorloom.sources.broker import open_broker, read_topics
from sensorloom.sources.search_index import open_index
from sensorloom.sources.streams import stream_parquet
from sensorloom.sources.tables import SCHEMAS
from sensorloom.streaming import consumers

DEFAULT_TRIGGER_INTERVAL = "1 minute"


def _subscribe(
    spark: SparkSession, broker: str, checkpoint: str, start: str
) -> DataFrame:
    return read_topics(
        spark,
        open_broker(spark, broker),
        start=start,
        bookmark=f"{checkpoint}/bookmark",
    )


def run_publisher(
    spark: SparkSession,
    samples: str,
    registry: str,
    broker: str,
    checkpoint: str,
    every: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Continuously publish device samples that arrive as Parquet files in a folder."""
    samples_df = stream_parquet(spark, samples, SCHEMAS["device_samples"])
    registry_df = spark.read.schema(SCHEMAS["device_sensors"]).parquet(registry)
    return consumers.publish_samples(
        samples_df, registry_df, open_broker(spark, broker), checkpoint, every=every
    )


def run_archiver(
    spark: SparkSession,
    broker: str,
    root: str,
    checkpoint: str,
    every: str = DEFAULT_TRIGGER_INTERVAL,
    start: str = "earliest",
) -> StreamingQuery:
    """Continuously archive a broker's five topics, partitioned by site-local arrival hour."""
    return consumers.archive_topics(
        _subscribe(spark, broker, checkpoint, start), root, checkpoint, every=every
    )


def run_logger(
    spark: SparkSession,
    broker: str,
    logs: str,
    checkpoint: str,
    every: str = DEFAULT_TRIGGER_INTERVAL,
    start: str = "earliest",
) -> StreamingQuery:
    """Continuously append a broker's humidity, pressure and temperature messages to their text logs."""
    return consumers.log_topics(
        _subscribe(spark, broker, checkpoint, start), logs, checkpoint, every=every
    )


def run_indexer(
    spark: SparkSession,
    broker: str,
    index: str,
    checkpoint: str,
    every: str = DEFAULT_TRIGGER_INTERVAL,
    start: str = "earliest",
) -> StreamingQuery:
    """Continuously index a broker's five topics for search. Rejected payloads are stored in the checkpoint folder."""
    indexer = consumers.IndexTopics(
        spark, checkpoint, open_index(index, f"{checkpoint}/refused")
    )
    return indexer.start(_subscribe(spark, broker, checkpoint, start), every)


def ask_archive(
    spark: SparkSession, root: str, sensor: str, day: str, shift: str
) -> DataFrame:
    """Run a shift query directly against an archive root or hourly folders of JSON lines."""
    ShiftRequest.parse(sensor, day, shift)
    if not storage.exists(spark, root):
        raise BadRequest("bad_root", f"{root} does not exist")
    if fmt := archive.detect_archive_format(spark, root):
        return archive.query_shift(spark, root, sensor, day, shift, fmt=fmt)
    return hour_folders.query_shift(spark, root, sensor, day, shift)


def fill_warehouse(spark: SparkSession, logs: str, location: str) -> DataFrame:
    """Overwrite the warehouse at ``location`` from the current text logs and return each table's row count."""
    warehouse.load_warehouse(spark, logs, location=location)
    return warehouse.table_sizes(spark)


def show_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """List the tables of a stored warehouse with up to ten rows of each. Read-only."""
    return warehouse.StoredWarehouse(spark, location).preview()


def inspect_warehouse(spark: SparkSession, location: str, logs: str) -> DataFrame:
    """Report how far each table of a stored warehouse lags behind its source log. Read-only."""
    return warehouse.StoredWarehouse(spark, location).lag_behind(logs)


SERVICES = (
    run_publisher,
    run_archiver,
    run_logger,
    run_indexer,
    ask_archive,
    fill_warehouse,
    show_warehouse,
    inspect_warehouse,
)
