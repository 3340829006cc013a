"""Tests for the search indexing path: large batches avoid shuffles, and fast paths match the general implementations."""

import pyarrow as pa
import pytest

from sensorloom.functions.documents import read_members
from sensorloom.functions.payload import flat_object_keys
from sensorloom.operators import messages as steps
from sensorloom.operators import skew
from sensorloom.session import setting
from sensorloom.sources.broker import FolderBroker, write_topics
from sensorloom.sources.search_index import BulkFileIndex
from sensorloom.storage import create_small_table
from sensorloom.streaming.consumers import IndexTopics
from sensorloom.streaming.state import IdDeduplicator
from tests.support import BASE_TIME, assert_same_rows, payload, collect_rows, stages_run

# Synthetic test data: JSON values of every type, and deliberately malformed payloads.
JSON_VALUES = [
    '"s1"',
    '""',
    '"é"',
    r'"a\"b"',
    '"12"',
    '"NaN"',
    "12",
    "-1.5e2",
    "1" * 30,
    "null",
    "true",
    "[1]",
    '{"a": 1}',
]
JSON_VALUES += [
    '"2025-07-24T19:05:00Z"',
    '"2025-02-30T19:05:00Z"',
    '{"sensor_id": "inner", "sound_level": 3}',
]
MALFORMED_JSON = [
    '{"a":1}x',
    '{"a":1}}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":"\t"}',
    '{"a":01}',
    '{"a":NaN}',
    r'{"a":"\q"}',
]
MALFORMED_JSON += [
    '{"a":"}',
    '{"a":1,"a":2}',
    r'{"a":1,"\u0061":2}',
    '{"a":1 "b":2}',
    '{"a":1]}',
    '{"a"}',
    '{"a":}',
    "{a:1}",
]


def generate_messages(spark, num_messages):
    columns = (
        "if(id % 2 = 0, 'sound', 'light') AS topic",
        "0L AS msg_partition",
        "id AS msg_offset",
    )
    value_expr = f"binary('{payload(BASE_TIME, 1.0, topic='sound')}') AS msg_value"
    return spark.range(num_messages).selectExpr(
        *columns, f"TIMESTAMP_NTZ '{BASE_TIME}' AS arrival_time", value_expr
    )


def test_indexer_avoids_full_shuffle_with_few_duplicates(spark, folder):
    index = BulkFileIndex(f"{folder}/index")
    with stages_run(spark) as stages:
        IndexTopics(spark, folder, index).apply(
            generate_messages(spark, 50_000).union(generate_messages(spark, 3)), 0
        )
    assert collect_rows(index.read(spark), "count(*)", "count(DISTINCT doc_id)") == [
        (50_000, 50_000)
    ]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5_000


def test_indexer_handles_empty_and_duplicate_batches(spark, folder):
    index = BulkFileIndex(f"{folder}/index")
    job = IndexTopics(spark, folder, index)
    for batch_id, num_messages in enumerate([0, 2, 2, 0]):
        job.apply(generate_messages(spark, num_messages), batch_id)
    assert (index.read(spark).count(), job.read().count()) == (2, 0)


def test_publishing_does_not_sort_messages(spark, folder):
    with stages_run(spark) as stages:
        write_topics(generate_messages(spark, 1_000), FolderBroker(folder))
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert_same_rows(
        FolderBroker(folder).snapshot(spark).groupBy("topic").count(),
        [("light", 500), ("sound", 500)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplicates_ids_across_block_boundaries(spark, folder, broadcast_bytes):
    schema = "name string, id bigint"
    first_ids = [("a", -1), ("a", 0), ("a", 63), ("a", 64), ("b", 63), ("a", 2**63 - 1)]
    second_ids = [("a", 62), ("b", 0), ("a", None), (None, 1), ("a", 500)]
    batches = [
        (first_ids + first_ids[:3], first_ids),
        (second_ids + second_ids[2:4] + first_ids[2:], second_ids),
    ]
    deduplicator = IdDeduplicator(spark, folder, schema, "0L")
    with setting(spark, skew.BROADCAST_BYTES.name, str(broadcast_bytes)):
        for batch_id, (rows, expected) in enumerate(batches):
            with deduplicator.first_deliveries(
                create_small_table(spark, rows, schema), batch_id
            ) as deduplicated_df:
                assert_same_rows(deduplicated_df, expected)


def test_topic_tagging_fast_path_matches_general_path(spark):
    payloads = [
        *(f'{{"a": {value}}}' for value in JSON_VALUES),
        *MALFORMED_JSON,
        "{}",
        '{"source_topic": 1}',
    ]
    rows = [
        ("sound", 0, offset, prefix + body)
        for offset, body in enumerate(payloads)
        for prefix in ("", " ")
    ]
    messages_df = create_small_table(
        spark, rows, f"{steps.MESSAGE_ID_SCHEMA}, payload string"
    )
    assert collect_rows(messages_df, flat_object_keys("payload"))[:2] == [
        (["a"],),
        (None,),
    ]
    documents = collect_rows(steps.tag_source_topic(messages_df), "doc")
    assert documents[::2] == documents[1::2] and documents[::2].count((None,)) == len(
        MALFORMED_JSON
    )


def test_only_irregular_documents_fall_back_to_general_parser():
    regular_doc = payload(BASE_TIME, 2, topic="sound", source_topic="sound")
    irregular_doc = payload(BASE_TIME, "loud", topic="sound")
    rows = pa.Table.from_batches(
        read_members([pa.record_batch({"doc": [irregular_doc, regular_doc]})])
    ).to_pylist()
    expected = [
        ("sound", "2025-07-24T00:00:00Z", "s1", 2.0, None),
        (None, None, None, None, irregular_doc),
    ]
    assert [tuple(row.values()) for row in rows] == expected


@pytest.mark.parametrize("values", [JSON_VALUES, ["1e999", "2"], ["true"]])
def test_parse_documents_matches_parse_payloads(spark, values):
    rows = [
        (topic, f'{{"source_topic":"{topic}", "{field}" : {value}}}')
        for topic in ("sound", "light", "foreign")
        for field in ("timestamp", "sensor_id", "sound_level", "location")
        for value in values
    ]
    documents_df = create_small_table(spark, rows, "topic string, doc string")
    expected_df = steps.parse_payloads(documents_df.withColumnRenamed("doc", "payload"))
    parsed_df = steps.parse_documents(documents_df)
    assert_same_rows(parsed_df, collect_rows(expected_df, *parsed_df.columns))
