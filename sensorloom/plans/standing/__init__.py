"""The three main pipelines with long-running consumers, fed from the tables in two batches (waves).

Each shows that ``sensorloom.services`` can be queried between waves and returns the data stored so far.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom import services
from sensorloom.analytics.dashboards import hourly_index_panel
from sensorloom.functions import clock
from sensorloom.model import TOPICS
from sensorloom.operators.messages import READING_COLUMNS
from sensorloom.operators.samples import samples_to_messages
from sensorloom.sources.broker import assign_new_offsets, open_broker, write_topics
from sensorloom.sources.replay import split_at
from sensorloom.sources.search_index import BulkFileIndex
from sensorloom.sources.tables import read_table
from sensorloom.storage import new_scratch_path, materialize_to_parquet

_TRIGGER_INTERVAL = "250 milliseconds"


def _split_into_waves(
    df: DataFrame, utc_column: str, local_cutoff: str
) -> list[DataFrame]:
    return split_at(
        df, utc_column, [clock.to_utc_time(clock.time_literal(local_cutoff))]
    )


@contextmanager
def _stop_on_exit(consumer: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield consumer
    finally:
        consumer.stop()


def query_standing_archive(
    spark: SparkSession,
    data_dir: str,
    broker: str | None = None,
    root: str | None = None,
    trigger_interval: str = _TRIGGER_INTERVAL,
    second_wave_start: str = "2025-07-24 21:00",
    day: str = "2025-07-24",
    shift: str = "noche",
) -> DataFrame:
    """Query a live archive for one shift across all topics, before and after the shift's last messages arrive.

    Returns one row per wave and reading. ``second_wave_start`` is in site-local time. Results are
    cumulative across waves.
    """
    folder = new_scratch_path(spark, "standing-archive")
    broker, root = broker or f"{folder}/topics", root or f"{folder}/archive"

    def query_topic(wave: int, topic: str) -> DataFrame:
        readings = services.ask_archive(spark, root, topic, day, shift).toDF(
            *READING_COLUMNS
        )
        return readings.selectExpr(f"{wave} AS after_wave", f"'{topic}' AS topic", "*")

    results = []
    messages = read_table(spark, data_dir, "topic_messages")
    with _stop_on_exit(
        services.run_archiver(
            spark, broker, root, f"{folder}/checkpoint", trigger_interval
        )
    ) as archiver:
        for wave, wave_messages in enumerate(
            _split_into_waves(messages, "arrival_time", second_wave_start), 1
        ):
            write_topics(wave_messages, open_broker(spark, broker))
            archiver.processAllAvailable()
            results.append(
                materialize_to_parquet(
                    reduce(
                        DataFrame.union, (query_topic(wave, topic) for topic in TOPICS)
                    )
                )
            )
    return reduce(DataFrame.union, results)


def inspect_standing_warehouse(
    spark: SparkSession,
    data_dir: str,
    broker: str | None = None,
    log_dir: str | None = None,
    warehouse_dir: str | None = None,
    trigger_interval: str = _TRIGGER_INTERVAL,
    second_wave_start: str = "2025-07-24 21:00",
) -> DataFrame:
    """Load the warehouse once while logging continues, then measure each table's lag behind its log.

    Returns one row per table, comparing the loaded data with the current contents of its log.
    """
    folder = new_scratch_path(spark, "standing-warehouse")
    broker = broker or f"{folder}/topics"
    log_dir = log_dir or f"{folder}/logs"
    warehouse_dir = warehouse_dir or f"{folder}/tables"
    first_wave, second_wave = _split_into_waves(
        read_table(spark, data_dir, "topic_messages"), "arrival_time", second_wave_start
    )
    with _stop_on_exit(
        services.run_logger(
            spark, broker, log_dir, f"{folder}/checkpoint", trigger_interval
        )
    ) as logger:
        write_topics(first_wave, open_broker(spark, broker))
        logger.processAllAvailable()
        services.fill_warehouse(spark, log_dir, warehouse_dir)
        write_topics(second_wave, open_broker(spark, broker))
        logger.processAllAvailable()
        return services.inspect_warehouse(spark, warehouse_dir, log_dir)


def samples_to_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    broker: str | None = None,
    index_folder: str | None = None,
    trigger_interval: str = _TRIGGER_INTERVAL,
    second_wave_start: str = "2025-07-24 18:30",
) -> DataFrame:
    """Stream samples through the broker and search index, refreshing a dashboard panel after each wave.

    Returns one row per wave, topic and site-local hour, aggregated over all documents indexed so far.
    Samples are not deduplicated before publishing.
    """
    folder = new_scratch_path(spark, "live-dashboard")
    broker = broker or f"{folder}/topics"
    index = BulkFileIndex(index_folder or f"{folder}/index")
    samples = read_table(spark, data_dir, "device_samples")
    devices = read_table(spark, data_dir, "device_sensors")
    panels = []
    broker_client = open_broker(spark, broker)
    with _stop_on_exit(
        services.run_indexer(
            spark, broker, index.root, f"{folder}/indexer", trigger_interval
        )
    ) as indexer:
        for wave, wave_samples in enumerate(
            _split_into_waves(samples, "sample_time", second_wave_start), 1
        ):
            write_topics(
                assign_new_offsets(
                    samples_to_messages(wave_samples, devices), broker_client
                ),
                broker_client,
            )
            indexer.processAllAvailable()
            panels.append(
                materialize_to_parquet(
                    hourly_index_panel(index.read(spark)).selectExpr(
                        f"{wave} AS after_wave", "*"
                    )
                )
            )
    return reduce(DataFrame.union, panels)
