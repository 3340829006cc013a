"""Replay historical data through a streaming job in chronological order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorloom import storage
from sensorloom.functions import clock
from sensorloom.operators.readings import get_time_range
from sensorloom.sources.streams import stream_parquet


def split_at(df: DataFrame, column: str, boundaries: Sequence[str]) -> list[DataFrame]:
    """Split rows into ranges of a non-null column at ascending SQL boundary values. Lower bounds are inclusive."""
    lower_bounds = ["true", *(f"{column} >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{column} < {boundary}" for boundary in boundaries), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def split_by_time(df: DataFrame, time_col: str, parts: int) -> list[DataFrame]:
    """Split rows into equal intervals of a non-null time column, oldest first."""
    min_time, max_time = get_time_range(df, time_col)
    if min_time == max_time:
        return [df]
    boundaries = [
        clock.time_literal(min_time + (max_time - min_time) * i / parts)
        for i in range(1, parts)
    ]
    return split_at(df, time_col, boundaries)


class ReplaySource:
    """A folder-backed streaming source that accepts batches with the same schema as ``template_df``."""

    def __init__(self, folder: str, template_df: DataFrame):
        self._folder = folder
        storage.make_folder(template_df.sparkSession, folder)
        self.stream = stream_parquet(
            template_df.sparkSession, folder, template_df.schema
        )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the source. A query started afterwards reads all pending rows in one micro-batch."""
        df.write.parquet(self._folder, "append")


def replay(
    df: DataFrame,
    time_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    parts: int = 2,
) -> None:
    """Replay rows through a query in ``time_col`` order, restarting it from its checkpoint for each batch."""
    source = ReplaySource(storage.new_scratch_path(df.sparkSession, "replay"), df)
    for batch in split_by_time(df, time_col, parts):
        source.deliver(batch)
        start_query(source.stream).awaitTermination()
