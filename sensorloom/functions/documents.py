"""Vectorised parsing of search documents with Arrow's JSON reader."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import compute, json

from sensorloom.model import MEASURE_FIELDS, TOPICS

PARSED_FIELDS_SCHEMA = (
    "_topic string, _time string, _sensor string, _measure double, payload string"
)

_STRING_FIELDS = ("source_topic", "timestamp", "sensor_id")
_NUMERIC_FIELDS = tuple(MEASURE_FIELDS.values())
_DOCUMENT_ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in _STRING_FIELDS]
    + [(name, pa.float64()) for name in _NUMERIC_FIELDS]
)
_PARSED_FIELDS_ARROW_SCHEMA = pa.schema(
    [tuple(column.split()) for column in PARSED_FIELDS_SCHEMA.split(",")]
)

# Matches escape sequences, which parsers may interpret differently, and type mismatches, which would fail the batch.
_FALLBACK_PATTERN = rf'\\|"(?:{"|".join(_STRING_FIELDS)})"\s*:\s*[^"n\s]|"(?:{"|".join(_NUMERIC_FIELDS)})"\s*:\s*[^-0-9n\s]'


def _parse_fields(documents: pa.Array) -> pa.Table:
    lines = pa.ListArray.from_arrays([0, len(documents)], documents)
    buffer = compute.binary_join(lines, "\n")[0].as_buffer()
    parsed = json.read_json(
        pa.BufferReader(buffer),
        json.ReadOptions(use_threads=False, block_size=buffer.size + 1),
        json.ParseOptions(
            explicit_schema=_DOCUMENT_ARROW_SCHEMA, unexpected_field_behavior="ignore"
        ),
    )
    topic_index = compute.index_in(parsed["source_topic"], pa.array(TOPICS))
    measure = compute.choose(topic_index, *parsed.select(_NUMERIC_FIELDS).columns)
    return pa.table(
        [*parsed.select(_STRING_FIELDS).columns, measure, pa.nulls(len(documents))],
        schema=_PARSED_FIELDS_ARROW_SCHEMA,
    )


def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each ``doc`` into a ``PARSED_FIELDS_SCHEMA`` row, passing unparsed documents through as ``payload``."""
    for batch in batches:
        documents = batch["doc"].cast(pa.string())
        needs_fallback = compute.match_substring_regex(
            documents, _FALLBACK_PATTERN
        ).fill_null(True)
        try:
            parsed, unparsed = _parse_fields(
                documents.filter(compute.invert(needs_fallback))
            ), documents.filter(needs_fallback)
        except pa.ArrowInvalid:
            parsed, unparsed = _PARSED_FIELDS_ARROW_SCHEMA.empty_table(), documents
        yield from parsed.to_batches()
        yield pa.record_batch(
            [pa.nulls(len(unparsed))] * (len(_PARSED_FIELDS_ARROW_SCHEMA) - 1)
            + [unparsed],
            schema=_PARSED_FIELDS_ARROW_SCHEMA,
        )
