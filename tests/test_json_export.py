"""Tests for the output files and memory usage of the JSON export."""

from pathlib import Path

import pytest

from sensorloom.model import TOPICS
from sensorloom.sources.json_export import export_readings
from tests.support import assert_same_rows, time_at, make_reading, stages_run, table


@pytest.mark.parametrize("folders", [["topic"], ["topic", "sensor_id"]])
def test_export_writes_every_row_to_its_partition_without_buffering(
    spark, folder, folders
):
    rows = [
        make_reading(
            n, time_at(seconds=n), float(n), f"s{n % 21}", TOPICS[n % 5], "almacén"
        )
        for n in range(500)
    ]
    with stages_run(spark) as stages:
        exported_df = export_readings(
            table(spark, "sensor_readings", rows), folder, folders
        )
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    written_lines = [
        (topic, line)
        for topic in TOPICS
        for path in Path(folder, f"topic={topic}").rglob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert len(written_lines) == len(rows)
    assert_same_rows(exported_df.select("topic", "doc"), written_lines)
