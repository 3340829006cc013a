"""Tests for topic publishers and consumers, including recovery after restarts."""

import json
from pathlib import Path
from urllib.error import HTTPError

import pytest

from sensorloom import storage
from sensorloom.model import MEASURE_FIELDS, TOPICS
from sensorloom.operators.messages import decode_readings
from sensorloom.plans import ingest, steps
from sensorloom.plans.catalog import load_result_sql
from sensorloom.sources import broker as brokers
from sensorloom.sources.archive import scan_archive
from sensorloom.sources.broker import FolderBroker, read_topics, write_topics
from sensorloom.sources.logs import scan_log
from sensorloom.sources.replay import ReplaySource
from sensorloom.sources.search_index import BulkFileIndex, HttpIndex, write_index
from sensorloom.sources.streams import resume_ingest
from sensorloom.sources.tables import read_table, stream_table
from sensorloom.streaming import consumers
from sensorloom.streaming.document_table import DocumentTable
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    connect_duckdb,
    run_batches_with_replay,
    remove_last_commit,
    message,
    make_device_sample,
    collect_rows,
    table,
)


def test_published_payloads_match_device_samples(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        readings = connection.sql(
            load_result_sql(steps.attach_device_metadata)
        ).fetchall()
    expected = []
    for _, topic, sample_id, time, measure, sensor, location, device_type in readings:
        wire_time = f"{time - (time_at(hours=5) - BASE_TIME):%Y-%m-%dT%H:%M:%S}Z"
        wire_value = (
            int(measure) if topic == "pressure" and measure is not None else measure
        )
        body = {
            "timestamp": wire_time,
            "sensor_id": sensor,
            "location": location,
            MEASURE_FIELDS[topic]: wire_value,
        }
        payload_json = json.dumps(body | {"device_type": device_type})
        expected.append(
            (
                sample_id,
                topic,
                wire_time,
                sensor,
                location,
                device_type,
                measure,
                payload_json,
            )
        )

    def normalise_json(df):
        return [
            (*row[:-1], json.dumps(json.loads(row[-1]))) for row in collect_rows(df)
        ]

    assert_same_rows(
        normalise_json(ingest.publish_samples(spark, awkward_dir)), expected
    )
    assert_same_rows(
        normalise_json(steps.encode_readings(spark, awkward_dir)),
        [(*row[:2], row[-1]) for row in expected],
    )


def test_publisher_restart_loses_no_samples_with_large_registry(
    spark, folder, at_scale
):
    registry_df = table(spark, "device_sensors", [(1, "sound", "s1", "lab", "probe")])
    broker = FolderBroker(f"{folder}/topics")
    source = ReplaySource(f"{folder}/polls", table(spark, "device_samples", []))
    for row in (
        make_device_sample(1, BASE_TIME, temperature=0.0, humidity=0.0),
        make_device_sample(2, BASE_TIME, humidity=None),
    ):
        source.deliver(table(spark, "device_samples", [row]))
        consumers.publish_samples(
            source.stream, registry_df, broker, f"{folder}/checkpoint"
        ).awaitTermination()
    published_df = broker.snapshot(spark)
    assert_same_rows(
        published_df.groupBy("msg_offset", "msg_key").count(),
        [(1, None, 5), (2, None, 3)],
    )
    assert published_df.where("string(msg_value) LIKE '%s1%'").count() == 2
    with pytest.raises(ValueError, match="both a stream and batches"):
        write_topics(published_df, broker)


@pytest.mark.parametrize(
    ("consume", "scan"),
    [(consumers.archive_topics, scan_archive), (consumers.log_topics, scan_log)],
)
def test_consumer_resumes_without_losing_messages_or_rewriting_files(
    spark, folder, consume, scan
):
    broker = FolderBroker(f"{folder}/topics")
    output_dir = f"{folder}/out"
    checkpoint = f"{folder}/checkpoint"
    storage.make_folder(spark, broker.root)
    stream = read_topics(spark, broker)
    previous_mtimes = {}
    for offset in range(2):
        write_topics(
            table(spark, "topic_messages", [message(offset, "{}")] * 2), broker
        )
        consume(stream, output_dir, checkpoint).awaitTermination()
        remove_last_commit(checkpoint)
        current_mtimes = {
            path: path.stat().st_mtime_ns for path in Path(output_dir).rglob("part-*")
        }
        assert previous_mtimes.items() < current_mtimes.items()
        previous_mtimes = current_mtimes
    assert scan(spark, output_dir).count() == 4


def test_start_latest_skips_only_messages_before_first_run(spark, folder):
    broker = FolderBroker(f"{folder}/topics")
    for offset in range(3):
        write_topics(
            table(
                spark,
                "topic_messages",
                [message(offset, f"m{offset}", partition=offset // 2)],
            ),
            broker,
        )
        stream = read_topics(
            spark, broker, start="latest", bookmark=f"{folder}/bookmark"
        )
        consumers.tail_topics(
            stream, TOPICS, f"{folder}/checkpoint", f"{folder}/lines"
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{folder}/lines"),
        [(0, 1, "[temperature] m1"), (1, 2, "[temperature] m2")],
    )


def test_job_rerun_with_same_folder_is_idempotent(spark, folder, awkward_dir):
    first_run_rows = collect_rows(ingest.log_topics(spark, awkward_dir, folder))
    assert_same_rows(ingest.log_topics(spark, awkward_dir, folder), first_run_rows)


def test_streaming_decode_matches_batch_decode(spark, folder, awkward_dir):
    stream = decode_readings(stream_table(spark, awkward_dir, "topic_messages"))
    resume_ingest(
        stream.writeStream.option("path", f"{folder}/out"), f"{folder}/checkpoint"
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{folder}/out"),
        collect_rows(ingest.decode_readings(spark, awkward_dir)),
    )


def test_messages_map_to_and_from_kafka_records(spark):
    record_df = spark.sql(
        """SELECT binary(NULL) AS key, binary('x') AS value, 'sound' AS topic, 3 AS partition,
                          7L AS offset, TIMESTAMP '2025-07-24 00:00:00Z' AS timestamp"""
    )
    received_df = brokers.from_kafka_records(record_df)
    assert collect_rows(received_df, *brokers.MESSAGE_COLUMNS) == [
        ("sound", 3, 7, BASE_TIME, None, b"x")
    ]
    outgoing_df = brokers.to_kafka_records(
        received_df.selectExpr("*", "'a/b' AS origin")
    )
    assert collect_rows(outgoing_df) == [
        ("sound", None, b"x", [{"key": "origin", "value": b"a/b"}])
    ]


def test_each_kafka_partition_is_written_in_order_by_one_task(spark):
    offsets_df = spark.range(60_000).selectExpr("id * 7919 % 60000 AS msg_offset")
    columns = (
        "'sound' AS topic",
        "0L AS msg_partition",
        "NULL AS msg_key",
        "msg_offset AS msg_value",
    )
    records_df = brokers.to_kafka_records(
        offsets_df.selectExpr("*", *columns), ordered_partitions=4
    )
    partitions = (
        records_df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .groupby("partition")
    )
    assert (
        len(partitions) == 4
        and (partitions.task.nunique() == 1).all()
        and partitions.value.is_monotonic_increasing.all()
    )


def parse_json_messages(spark, data_dir, include_all_topics=False):
    for offset, topic, partition, _, _, body in collect_rows(
        read_table(spark, data_dir, "topic_messages").distinct()
    ):
        try:
            document = json.loads((body or b"").decode(errors="ignore"))
        except ValueError:
            continue
        if (include_all_topics or topic in TOPICS) and isinstance(document, dict):
            yield f"{topic}-{partition}-{offset}", document | {"source_topic": topic}


def test_each_json_object_message_is_indexed_once(spark, awkward_dir):
    indexed = collect_rows(ingest.index_topics(spark, awkward_dir))
    expected = dict(parse_json_messages(spark, awkward_dir))
    assert len(indexed) == len(expected)
    for doc_id, topic, sensor, n_fields, doc in indexed:
        document = expected.pop(doc_id)
        expected_sensor = (
            document["sensor_id"]
            if isinstance(document.get("sensor_id"), str)
            else None
        )
        assert (json.loads(doc), topic, sensor, n_fields) == (
            document,
            document["source_topic"],
            expected_sensor,
            len(document),
        )


def test_index_deduplicates_redelivered_and_replayed_messages(spark, folder):
    index = BulkFileIndex(f"{folder}/index")
    action_like_body = '{"index": {"_id": "x"}, "text": "a \\n"}'
    first_batch = [message(0, action_like_body), message(1, "plain text")]
    rejected_df = run_batches_with_replay(
        consumers.IndexTopics(spark, folder, index),
        "topic_messages",
        first_batch,
        [*first_batch, message(2, action_like_body)],
    )
    assert sorted(collect_rows(index.read(spark), "doc_id")) == [
        ("temperature-0-0",),
        ("temperature-0-2",),
    ]
    assert collect_rows(rejected_df) == [("temperature", 0, 1, b"plain text")]
    action, doc = map(
        json.loads,
        next(Path(folder).glob("index/iot/batch=0/part-*")).read_text().splitlines(),
    )
    assert (action, doc["text"]) == (
        {"index": {"_index": "iot", "_id": "temperature-0-0"}},
        "a \n",
    )


def test_bulk_requests_are_bounded_and_only_invalid_documents_are_dead_lettered(
    spark, tmp_path
):
    def echo_id_as_status(url, body):
        statuses = [
            int(json.loads(action)["index"]["_id"]) for action in body.splitlines()[::2]
        ]
        assert url == "http://search.test/_bulk" and len(statuses) <= 2
        (tmp_path / f"request-{statuses[0]}").touch()
        return {
            "items": [
                {"index": {"status": s} | ({"error": "no"} if s >= 400 else {})}
                for s in statuses
            ]
        }

    def index_documents(*statuses):
        documents_df = storage.create_small_table(
            spark, [(str(s), "{}") for s in statuses], "doc_id string, doc string"
        )
        index = HttpIndex(
            "http://search.test/",
            dead_letter_path,
            "iot",
            2,
            echo_id_as_status,
            first_pause=0,
        )
        write_index(documents_df, index)

    dead_letter_path = f"{tmp_path}/refused"
    index_documents(200, 400, 201)
    assert sorted(path.name for path in tmp_path.glob("request-*")) == [
        "request-200",
        "request-201",
    ]
    assert collect_rows(spark.read.parquet(dead_letter_path), "entry") == [
        ('{"index":{"_index":"iot","_id":"400"}}\n{}',)
    ]
    with pytest.raises(Exception, match="could not take a document"):
        index_documents(429)


def test_throttled_requests_and_documents_are_retried(spark, tmp_path):
    def post_with_throttling(url, body):
        ids = [json.loads(action)["index"]["_id"] for action in body.splitlines()[::2]]
        attempt = len(list(tmp_path.glob("request-*")))
        (tmp_path / f"request-{attempt}-{''.join(ids)}").touch()
        if attempt == 0:
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        outcomes = [
            (
                {"status": 429, "error": "busy"}
                if (attempt, i) == (1, "b")
                else {"status": 201}
            )
            for i in ids
        ]
        return {"items": [{"index": outcome} for outcome in outcomes]}

    documents_df = storage.create_small_table(
        spark, [("a", "{}"), ("b", "{}")], "doc_id string, doc string"
    )
    write_index(
        documents_df,
        HttpIndex(
            "http://search.test",
            f"{tmp_path}/refused",
            post=post_with_throttling,
            first_pause=0,
        ),
    )
    assert sorted(path.name for path in tmp_path.glob("request-*")) == [
        "request-0-ab",
        "request-1-ab",
        "request-2-b",
    ]


def test_document_table_evolves_schema_and_infers_types(spark, folder):
    documents = [
        {"level": 1, "gone": None},
        {"level": "high", "link": {"up": True}, "link.up": 2, "Level": [1, "a"]},
        {"link": {"up": False}, "link.up": 3, "Level": [], "doc_id": "mine", "zzz": {}},
    ]
    messages = [
        message(offset, json.dumps(document))
        for offset, document in enumerate(documents)
    ]
    job = DocumentTable(spark, folder)
    result_df = run_batches_with_replay(
        job, "topic_messages", messages[:1], [*messages, message(9, "[1]")]
    ).orderBy("doc_id")
    columns = dict(
        collect_rows(job.mapping(), "concat(path, ':', json_type)", "column_name")
    )
    fields = r"level:number level:string link.up:boolean link\.up:number Level:array doc_id:string zzz:object".split()
    assert sorted(columns) == sorted(fields) and columns["level:number"] == "level"
    assert collect_rows(result_df, *(columns[field] for field in fields)) == [
        (1.0, None, None, None, None, None, None),
        (None, "high", True, 2.0, '[1,"a"]', None, None),
        (None, None, False, 3.0, "[]", "mine", "{}"),
    ]


def test_schema_inference_handles_wide_and_deeply_nested_documents(spark, folder):
    wide_message = message(0, json.dumps({f"noise{n}": n for n in range(1000)}))
    nested_message = message(
        1, '{"a": {"b": {"c": {"d": {"e": 1.5}}}}, "late": true}', topic="foreign"
    )
    job = DocumentTable(spark, folder)
    for batch_id, row in enumerate([wide_message, nested_message]):
        job.apply(table(spark, "topic_messages", [row]), batch_id)
    assert len(job.read().columns) == 3 + 1002
    assert collect_rows(
        job.read(["a.b.c.d.e", "late"]).where("late"), "source_topic", "a_b_c_d_e"
    ) == [("foreign", 1.5)]
    assert collect_rows(job.leaves(), "sum(number_value)") == [
        (sum(range(1000)) + 1.5,)
    ]


def test_document_table_infers_sensor_field_types(spark, data_dir):
    result_df = ingest.evolve_document_table(spark, data_dir)
    expected = [
        (doc_id, document.get("sensor_id"))
        for doc_id, document in parse_json_messages(spark, data_dir, True)
    ]
    assert_same_rows(result_df.select("doc_id", "sensor_id"), expected)
    assert {dict(result_df.dtypes)[field] for field in MEASURE_FIELDS.values()} == {
        "double"
    }
