"""Base class for streaming jobs that update tables in micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom.sources.streams import resume_ingest


class MicroBatchJob(ABC):
    """A streaming job that stores its checkpoint, state and results in one folder.

    State is stored in tables and updated with regular DataFrame operations. Unlike a per-key stateful
    function, these can mitigate skew by pre-aggregating or splitting the rows of a high-volume sensor.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the last batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job; see ``resume_ingest``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self.apply)
        return resume_ingest(writer, f"{self.folder}/checkpoint", every)
