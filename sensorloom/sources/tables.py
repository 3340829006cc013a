"""The fleet's input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources.streams import stream_parquet

SCHEMAS = {
    "device_samples": """sample_id bigint, device_id bigint, sample_time timestamp_ntz, temperature double,
        humidity double, gas_pin int, light double, sound double""",
    "device_sensors": "device_id bigint, topic string, sensor_id string, location string, device_type string",
    "topic_messages": """msg_offset bigint, topic string, msg_partition bigint, arrival_time timestamp_ntz,
        msg_key binary, msg_value binary""",
    "consumer_commits": """group_name string, topic string, msg_partition bigint, next_offset bigint,
        commit_time timestamp_ntz""",
    "hour_files": "file_path string, modified_time timestamp_ntz, file_bytes binary",
    "log_lines": "line_id bigint, log_name string, line_text string",
    "shift_requests": "request_id bigint, request_time timestamp_ntz, sensor string, fecha string, turno string",
    "sensor_readings": """reading_id bigint, topic string, sensor_id string, location string,
        device_type string, reading_time timestamp_ntz, measure double, arrival_time timestamp_ntz""",
    "sensor_inspections": "inspection_id bigint, topic string, sensor_id string, inspected_on date, verdict string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, without copying its files."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
