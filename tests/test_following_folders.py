"""Test that hourly folder streams process each file exactly once and keep file listings on the executors."""

from pathlib import Path

from sensorloom.sources import hour_folders
from sensorloom.streaming.live_tables import ShiftTotals
from tests.support import (
    BASE_TIME,
    remove_last_commit,
    payload,
    collect_rows,
    stages_run,
)


def write_sound_file(folder, file_name, *levels, hour=18):
    path = Path(folder, f"hours/sound/2025-07-24--{hour}", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(payload(BASE_TIME, level, topic="sound") for level in levels)
    )


def run_folder_stream(spark, folder, **options):
    job = ShiftTotals(spark, f"{folder}/job")
    with hour_folders.many_files(spark):
        job.start(
            hour_folders.stream_payloads(spark, f"{folder}/hours", **options)
        ).awaitTermination()
    return collect_rows(job.read(), "n_lines", "mean_measure")


def test_task_result_size_does_not_grow_with_file_count(spark, folder):
    def measure_result_bytes(n_files):
        for n in range(n_files):
            write_sound_file(f"{folder}/{n_files}", f"part-{n}", 10, hour=18 + n % 6)
        with stages_run(spark) as stages:
            assert run_folder_stream(spark, f"{folder}/{n_files}") == [(n_files, 10.0)]
        return sum(stage.resultSize() for stage in stages)

    assert measure_result_bytes(3_000) < 1.5 * measure_result_bytes(100)


def test_files_are_processed_exactly_once_despite_crash_or_overwrite(spark, folder):
    write_sound_file(folder, "a", 1, 2, 3)
    write_sound_file(folder, "empty")
    assert run_folder_stream(spark, folder, piece_bytes=100) == [(3, 2.0)]
    write_sound_file(folder, "a", *range(50))
    write_sound_file(folder, "b", 4)
    assert run_folder_stream(spark, folder, piece_bytes=100) == [(4, 2.5)]
    remove_last_commit(f"{folder}/job/checkpoint")
    write_sound_file(folder, "c", 5)
    for _ in range(2):
        assert run_folder_stream(spark, folder, piece_bytes=100) == [(5, 3.0)]
