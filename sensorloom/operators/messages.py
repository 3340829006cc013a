"""Transform broker messages into archive rows, log lines, search documents and typed readings.

All transformations are stateless projections, so batch and streaming inputs produce the same rows.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.documents import PARSED_FIELDS_SCHEMA, read_members
from sensorloom.functions.payload import (
    extract_body,
    is_json,
    parse_variant_object,
    parse_object,
    flat_object_keys,
    is_json_string_field,
)
from sensorloom.functions.sql import (
    expr_columns,
    literal,
    named,
    prevent_inlining,
    is_one_of,
    case_when,
    translate,
)
from sensorloom.functions.text import (
    has_content,
    lenient_utf8,
    to_single_line,
    strict_utf8,
)
from sensorloom.model import (
    LOG_SEPARATOR,
    MEASURE_FIELDS,
    SITE_ZONE,
    TOPICS,
    get_sensor_topic,
)

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
MESSAGE_ID_SCHEMA = "topic string, msg_partition bigint, msg_offset bigint"
DOC_ID_EXPR = f"concat_ws('-', {', '.join(MESSAGE_ID_COLUMNS)})"
ENVELOPE_COLUMNS = ("sensor_id", "location", "device_type")
READING_COLUMNS = ("reading_time", *ENVELOPE_COLUMNS, "measure")

_MAX_EPOCH_SECONDS = 4_000_000_000
_PAYLOAD_FIELDS = ", ".join(
    [f"{name}: string" for name in ("timestamp", *ENVELOPE_COLUMNS)]
    + [f"{name}: double" for name in MEASURE_FIELDS.values()]
)


def filter_topics(messages: DataFrame, topics: Iterable[str] = TOPICS) -> DataFrame:
    """Keep rows whose topic exactly matches one of ``topics``."""
    return messages.filter(is_one_of("topic", topics))


def route_topics(messages: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Filter to the topics in ``routes`` and add each topic's ``destination``."""
    return filter_topics(messages, routes).withColumns(
        expr_columns(destination=translate("topic", routes))
    )


def decode_text(
    messages: DataFrame, strict: bool = False, drop_blank: bool = False
) -> DataFrame:
    """Decode the body as UTF-8 into ``payload``. Invalid bytes are dropped, or fail the job if ``strict``."""
    decode = strict_utf8 if strict else lenient_utf8
    decoded = messages.withColumns(expr_columns(payload=decode("msg_value")))
    return decoded.filter(has_content("payload")) if drop_blank else decoded


def sanitize_json(messages: DataFrame) -> DataFrame:
    """Replace an invalid JSON ``payload`` with ``{}``, preserving the original in ``damaged_text``."""
    validated = messages.withColumns(
        expr_columns(is_valid=prevent_inlining(is_json("payload")))
    )
    return validated.withColumns(
        expr_columns(
            payload="if(is_valid, payload, '{}')",
            damaged_text="if(is_valid, NULL, payload)",
        )
    )


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse each ``payload`` once, using the schema for its ``topic``.

    Adds ``is_object``, the ``READING_COLUMNS``, and the raw timestamp: ``wire_time`` for a string and
    ``epoch_seconds`` for a number. A missing or invalid field becomes null without affecting the others.
    All parsed fields are null unless the payload is a single complete JSON object.
    """
    parsed = df.withColumns(
        expr_columns(
            _json=prevent_inlining(
                parse_object("payload", f"struct<{_PAYLOAD_FIELDS}>")
            )
        )
    )
    parsed = parsed.withColumns(expr_columns(_body=extract_body("_json")))
    parsed = parsed.withColumns(
        expr_columns(
            _text_time=is_json_string_field("payload", "timestamp", "_body.timestamp")
        )
    )
    fields = expr_columns(
        is_object="_body IS NOT NULL",
        wire_time="if(_text_time, _body.timestamp, NULL)",
        epoch_seconds="if(_text_time, NULL, try_cast(_body.timestamp AS double))",
        reading_time=clock.parse_wire_time("_body.timestamp"),
        sensor_id=f"if({is_json_string_field('payload', 'sensor_id', '_body.sensor_id')}, _body.sensor_id, NULL)",
        location="_body.location",
        device_type="_body.device_type",
        measure=case_when(
            "topic",
            {topic: f"_body.{field}" for topic, field in MEASURE_FIELDS.items()},
        ),
    )
    return parsed.withColumns(fields).drop("_json", "_body", "_text_time")


def parse_members(df: DataFrame) -> DataFrame:
    """Add ``members``, a map of all ``payload`` fields, or null if the payload is not a JSON object."""
    parsed = df.withColumns(
        expr_columns(_json=prevent_inlining(parse_variant_object("payload")))
    )
    return parsed.withColumns(expr_columns(members=extract_body("_json"))).drop("_json")


def parse_event_time(readings: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """Add ``event_time_utc`` to parsed payloads, and fill ``reading_time`` from epoch timestamps.

    Devices send local time with a Z suffix, so parsing it as UTC would be off by the zone's offset.
    """
    millis = "bigint(cast(epoch_seconds AS decimal(13, 3)) * 1000)"
    instant = clock.from_epoch_micros(f"{millis} * 1000")
    epoch_time = (
        f"if(epoch_seconds BETWEEN 0 AND {_MAX_EPOCH_SECONDS}, {instant}, NULL)"
    )
    return readings.withColumns(
        expr_columns(
            event_time_utc=f"coalesce({clock.to_utc_time('reading_time', zone)}, {epoch_time})",
            reading_time=f"coalesce(reading_time, {clock.to_site_time(epoch_time, zone)})",
        )
    )


def decode_readings(
    messages: DataFrame, sensor: str | None = None, zone: str = SITE_ZONE
) -> DataFrame:
    """Decode messages of one sensor type, or all five, into typed readings with site-local and UTC times."""
    filtered = filter_topics(
        messages, TOPICS if sensor is None else [get_sensor_topic(sensor)]
    )
    readings = parse_event_time(parse_payloads(decode_text(filtered)), zone)
    return readings.select(
        *MESSAGE_ID_COLUMNS,
        "reading_time",
        "event_time_utc",
        *ENVELOPE_COLUMNS,
        "measure",
    )


def assign_hour_bucket(
    messages: DataFrame, zone: str = SITE_ZONE, time_basis: str = "arrival"
) -> DataFrame:
    """Add the site-local partition columns ``dt`` and ``hr``, and the ``time_basis`` used to derive them.

    ``"arrival"`` uses the broker arrival time. ``"event"`` uses the timestamp in the ``payload``,
    falling back to the arrival time if there is none.
    """
    arrival = clock.to_site_time("arrival_time", zone)
    if time_basis == "arrival":
        df = messages
        bucket_time = arrival
        basis_expr = "'arrival'"
    elif time_basis == "event":
        df = parse_payloads(messages)
        bucket_time = f"coalesce(reading_time, {arrival})"
        basis_expr = "nvl2(reading_time, 'event', 'arrival')"
    else:
        raise ValueError(f"time_basis must be 'arrival' or 'event', not {time_basis!r}")
    return df.select(
        *messages.columns,
        *named(
            time_basis=basis_expr, dt=f"date({bucket_time})", hr=f"hour({bucket_time})"
        ),
    )


def tag_source_topic(messages: DataFrame) -> DataFrame:
    """Add ``doc``, the ``payload`` as single-line JSON with ``source_topic`` set, and its ``doc_id``.

    The ID is built from topic, partition and offset, so reindexing is idempotent. ``doc`` is null
    unless the payload is a JSON object without duplicate keys. The tag is spliced into the text; only
    objects that already have one are deserialised and re-serialised.
    """
    tag = "map('source_topic', cast(topic AS variant))"
    other_fields = "map_filter(from_json(payload, 'map<string, variant>'), (name, value) -> name <> 'source_topic')"
    known_prefix = translate(
        "topic", {topic: f'{{"source_topic":"{topic}"' for topic in TOPICS}
    )
    prefix = f"coalesce({known_prefix}, trim(TRAILING '}}' FROM to_json(struct(topic AS source_topic))))"
    suffix = to_single_line("substr(payload, instr(payload, '{') + 1)")
    doc = f"""CASE WHEN _names IS NULL OR _names <> array_distinct(_names) THEN NULL
        WHEN array_contains(_names, 'source_topic') THEN to_json(map_concat({tag}, {other_fields}))
        ELSE concat({prefix}, if(size(_names) > 0, ',', ''), rtrim({suffix})) END"""
    parsed = parse_object(
        "if(_plain_names IS NULL, payload, NULL)", "map<string, string>"
    )
    return (
        messages.withColumns(
            expr_columns(_plain_names=prevent_inlining(flat_object_keys("payload")))
        )
        .withColumns(expr_columns(_json=prevent_inlining(parsed)))
        .withColumns(
            expr_columns(
                _names=f"coalesce(_plain_names, map_keys({extract_body('_json')}))"
            )
        )
        .select(*messages.columns, *named(doc_id=DOC_ID_EXPR, doc=doc))
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Extract ``topic``, ``reading_time``, ``sensor_id`` and ``measure`` from ``tag_source_topic`` documents.

    The ``doc`` column is parsed in Arrow batches. Documents the batch parser skips fall back to
    ``parse_payloads``; both paths produce the same values.
    """
    batch_parsed = documents.select("doc").mapInArrow(
        read_members, PARSED_FIELDS_SCHEMA
    )
    with_topic = batch_parsed.withColumns(
        expr_columns(
            topic="coalesce(_topic, get_json_object(payload, '$.source_topic'))"
        )
    )
    coalesced_columns = named(
        reading_time=f"coalesce(reading_time, {clock.parse_wire_time('_time')})",
        sensor_id="coalesce(_sensor, sensor_id)",
        measure="coalesce(_measure, measure)",
    )
    return parse_payloads(with_topic).select("topic", *coalesced_columns)


def format_log(messages: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """Format each message as a line for its topic's log: ``<site-local arrival time> | <topic> | <payload>``."""
    fields = [
        clock.format_log_time(clock.to_site_time("arrival_time", zone)),
        "topic",
        to_single_line("payload"),
    ]
    line = f"concat_ws({literal(LOG_SEPARATOR)}, {', '.join(fields)})"
    return messages.select(*named(log_name="topic", line_text=line))


def parse_log(lines: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Split ``line_text`` into ``log_time``, ``topic`` and ``payload``; missing fields are null.

    Splits only on the first two separators, because payloads are logged without escaping.
    """
    separator = literal(rf"\Q{LOG_SEPARATOR}\E")
    names = ["log_time", "topic", "payload"] if keep_payload else ["log_time", "topic"]
    fields = {name: f"get(_fields, {index})" for index, name in enumerate(names)}
    split_lines = lines.withColumns(
        expr_columns(_fields=f"split(line_text, {separator}, 3)")
    )
    return split_lines.withColumns(expr_columns(**fields)).drop("_fields")


def parse_topic_logs(lines: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Parse the given topics' logs. ``topic`` is taken from the log name, since a line may be malformed."""
    return parse_log(lines.filter(is_one_of("log_name", topics))).withColumns(
        expr_columns(topic="log_name")
    )
