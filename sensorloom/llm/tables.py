"""Readers for the corpus tables, each stored as a ``<name>.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.sources.tables import table_path

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB to bound Python worker memory, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2 << 20))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``. See the README for their schemas."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))
