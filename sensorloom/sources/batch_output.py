"""An append-only table with idempotent batch writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage


@dataclass(frozen=True)
class BatchOutput:
    """A table stored under ``root`` with one folder per batch."""

    spark: SparkSession
    root: str
    schema: str

    def append(
        self, df: DataFrame, batch_id: int, split_by: str | None = None
    ) -> DataFrame:
        """Write a batch, overwriting any previous attempt with the same ID, and return the stored rows."""
        batch_path = f"{self.root}/batch={batch_id}"
        storage.conform_to_schema(df, self.schema).write.parquet(
            batch_path, "overwrite", split_by
        )
        return storage.read_folder(self.spark, batch_path, self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return storage.read_folder(self.spark, self.root, self.schema)
