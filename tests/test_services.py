"""Tests for long-running consumers, persistent stores and text log recovery. The malformed lines are synthetic."""

import json
import re
from itertools import groupby
from pathlib import Path

import pytest

from sensorloom import __main__ as command_line
from sensorloom import services
from sensorloom.model import BadRequest
from sensorloom.plans import shifts, warehouse
from sensorloom.sources import hour_folders
from sensorloom.sources.broker import (
    FolderBroker,
    KafkaBroker,
    read_topics,
    write_topics,
)
from sensorloom.sources.search_index import HttpIndex
from sensorloom.sources.tables import read_table
from sensorloom.streaming.consumers import archive_topics
from tests.awkward_fleet import write_table
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    message,
    payload,
    make_device_sample,
    collect_rows,
    table,
)

BODY = payload(BASE_TIME, 61.5, topic="sound")


def get_file_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


@pytest.fixture
def broker(spark, folder):
    seeded_broker = FolderBroker(f"{folder}/topics")
    write_topics(
        table(spark, "topic_messages", [message(0, BODY, "sound", time_at(hours=23))]),
        seeded_broker,
    )
    return seeded_broker


@pytest.mark.parametrize("layout", ["parquet", "text", "hour folders"])
def test_queries_each_archive_layout_without_modifying_files(
    spark, folder, broker, layout
):
    root = f"{folder}/archive"
    if layout == "hour folders":
        file_row = "sound/2025-07-24--18/.a", BASE_TIME, BODY.encode()
        hour_folders.restore_files(table(spark, "hour_files", [file_row]), root)
    else:
        archive_topics(
            read_topics(spark, broker), root, f"{folder}/checkpoint", fmt=layout
        ).awaitTermination()
    mtimes_before = get_file_mtimes(root)
    assert collect_rows(
        shifts.query_shift(spark, "no tables needed", root=root), "sound_level"
    ) == [(61.5,)]
    assert services.ask_archive(spark, root, "sound", "2025-07-24", "tarde").isEmpty()
    assert get_file_mtimes(root) == mtimes_before


def test_missing_archive_or_warehouse_raises_error(spark, folder):
    with pytest.raises(BadRequest, match="bad_root"):
        services.ask_archive(spark, f"{folder}/nowhere", "sound", "2025-07-24", "noche")
    with pytest.raises(BadRequest, match="bad_location"):
        services.show_warehouse(spark, f"{folder}/nowhere")


def test_urls_select_kafka_broker_and_http_index(spark, folder, broker, monkeypatch):
    calls = []

    def fake_subscribe(kafka_broker, *args):
        calls.append(kafka_broker.bootstrap_servers)
        return broker.subscribe(*args)

    monkeypatch.setattr(KafkaBroker, "subscribe", fake_subscribe)
    monkeypatch.setattr(
        HttpIndex,
        "write",
        lambda index, docs_df, _: calls.append(
            (index.url, collect_rows(docs_df, "doc_id"))
        ),
    )
    indexer = services.run_indexer(
        spark, "kafka://a:9092,b:9092", "https://search.test", f"{folder}/c", "1 second"
    )
    indexer.processAllAvailable()
    assert indexer.isActive
    indexer.stop()
    assert calls == ["a:9092,b:9092", ("https://search.test", [("sound-0-0",)])]


def test_publisher_processes_polls_added_after_startup(spark, folder):
    polls_dir, registry_dir, topics_dir = (
        f"{folder}/{name}" for name in ("polls", "registry", "topics")
    )
    table(spark, "device_sensors", []).write.parquet(registry_dir)
    table(spark, "device_samples", []).write.parquet(polls_dir)
    publisher = services.run_publisher(
        spark,
        polls_dir,
        registry_dir,
        topics_dir,
        f"{folder}/checkpoint",
        "100 milliseconds",
    )
    publisher.processAllAvailable()
    table(spark, "device_samples", [make_device_sample(1, BASE_TIME)]).write.parquet(
        polls_dir, "append"
    )
    publisher.processAllAvailable()
    publisher.stop()
    assert FolderBroker(topics_dir).snapshot(spark).count() == 5


def test_reads_persisted_warehouse_without_catalog_or_logs(
    spark, folder, awkward_dir, monkeypatch, capsys
):
    warehouse.load_warehouse(spark, awkward_dir, location=folder)
    for name in ("humidity", "pressure", "temperature"):
        spark.sql(f"DROP TABLE kafka_data.{name}")
    mtimes_before = get_file_mtimes(folder)
    assert (
        warehouse.preview_warehouse(spark, "no tables needed", location=folder).count()
        == 30
    )
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(["show_warehouse", folder])
    assert (
        len(
            re.findall(
                r"^\|(humidity|pressure|temperature)",
                capsys.readouterr().out,
                re.MULTILINE,
            )
        )
        == 30
    )
    assert get_file_mtimes(folder) == mtimes_before


def test_read_partition_count_scales_with_input_size(spark, folder):
    files = [
        (f"sound/2025-07-24--18/{n}", BASE_TIME, b"x\n" * 50_000) for n in range(40)
    ]
    hour_folders.restore_files(table(spark, "hour_files", files), folder)
    assert (
        hour_folders.read_files(
            spark, folder, task_bytes=200_000
        ).rdd.getNumPartitions()
        >= 20
    )


def is_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def compute_expected_repaired_rows(lines):
    rows = []
    for log_name, log_lines in groupby(
        sorted(lines, key=lambda line: (line[1], line[0])), key=lambda line: line[1]
    ):
        pending_record = None
        header_pattern = re.compile(
            r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?)"
            + re.escape(f" | {log_name} | "),
            re.ASCII,
        )
        for line_id, _, text in log_lines:
            if header := header_pattern.match(text):
                rows.append(
                    pending_record := [
                        log_name,
                        line_id,
                        1,
                        header[1],
                        "not_object",
                        text[header.end() :],
                    ]
                )
            elif pending_record:
                pending_record[2] += 1
                pending_record[5] += "\n" + text
            else:
                rows.append([log_name, line_id, 1, None, "stray", text])
            if pending_record and is_object(pending_record[5]):
                pending_record[4], pending_record = (
                    "whole" if pending_record[2] == 1 else "rejoined"
                ), None
    return map(tuple, rows)


def test_recovered_fleet_logs_match_reference_implementation(spark, data_dir):
    expected = compute_expected_repaired_rows(
        collect_rows(read_table(spark, data_dir, "log_lines"))
    )
    assert_same_rows(warehouse.recover_log_records(spark, data_dir), expected)


def test_records_end_at_first_complete_object_or_next_header(spark, tmp_path, at_scale):
    header = "2025-07-24T19:05:00 | a.b | "
    texts = ["before any head", header + '{"a": 1} ', "after a whole one"]
    texts += [header + '{"s": "}\\"}",', "", '"n": {}', "}", "}", header, " ", "{}", ""]
    texts += [header + "{} x", "{}", header + "[1,", "2]", header + '{"cut', '"}']
    texts += [
        header + "{",
        header.replace("a.b", "aXb") + "{}",
        header.replace(":00 ", ":00.5 ") + "{}",
    ]
    texts += [header.replace(":00 ", ":00.000001 ")]
    lines = [
        (2 * n, "a.b", text) for n, text in enumerate([*texts, *["tail"] * 30])
    ] + [(7, "other", "}")]
    write_table(tmp_path, "log_lines", lines)
    actual = collect_rows(warehouse.recover_log_records(spark, str(tmp_path)))
    assert_same_rows(actual, compute_expected_repaired_rows(lines))
    assert sorted(row[1:3] for row in actual if row[4] == "rejoined") == [
        (6, 4),
        (16, 3),
    ]
