"""A schemaless table of JSON documents from the topics, with dynamic field mapping like a search index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.payload import json_type
from sensorloom.functions.sql import (
    expr_columns,
    identifier,
    literal,
    named,
    prevent_inlining,
    is_one_of,
)
from sensorloom.operators.messages import (
    DOC_ID_EXPR,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ID_SCHEMA,
    decode_text,
    parse_members,
)
from sensorloom.sources.batch_output import BatchOutput
from sensorloom.streaming.runner import MicroBatchJob
from sensorloom.streaming.state import CompactedState, IdDeduplicator, hour_bucket_expr

# Maps each JSON type to its Spark type. Arrays and empty objects are stored as JSON text.
_VALUE_TYPES = {
    "string": "string",
    "number": "double",
    "boolean": "boolean",
    "array": "string",
    "object": "string",
}
_METADATA_COLUMNS = ("doc_id", "source_topic", "arrival_time")


def _child_fields_expr(members: str, prefix: str) -> str:
    """Build SQL for an array of each member's ``path``, ``kind``, ``text`` and nested ``members``, if any."""
    path = rf"concat({prefix}, replace(replace(entry.key, '\\', '\\\\'), '.', '\\.'))"
    typed_entry = f"struct({path} AS path, {json_type('entry.value')} AS kind, entry.value AS value)"
    has_children = "child.kind = 'object' AND string(child.value) <> '{}'"
    child = f"""struct(child.path, child.kind, if({has_children}, NULL, string(child.value)) AS text,
        if({has_children}, cast(child.value AS map<string, variant>), NULL) AS members)"""
    return f"transform(transform(map_entries({members}), entry -> {typed_entry}), child -> {child})"


def _leaf_fields_expr(members: str, payload: str) -> str:
    """Build SQL that flattens nested objects into leaf fields by repeatedly applying ``_child_fields_expr``.

    Each step expands one level. The number of opening braces in the payload is an upper bound on its depth.
    """
    children = _child_fields_expr("node.members", "concat(node.path, '.')")
    expanded = f"flatten(transform(nodes, node -> if(node.members IS NULL, array(node), {children})))"
    step = f"if(exists(nodes, node -> node.members IS NOT NULL), {expanded}, nodes)"
    max_depth = f"octet_length({payload}) - octet_length(replace({payload}, '{{'))"
    return f"""aggregate(array_repeat(0, {max_depth} - 1), {_child_fields_expr(members, "''")}, (nodes, level) -> {step})"""


def _get_first_occurrences(fields: DataFrame) -> DataFrame:
    aggregates = named(
        first_batch="min(first_batch)", n_at_first="min_by(n_at_first, first_batch)"
    )
    return fields.groupBy("path", "json_type").agg(*aggregates)


class DocumentTable(MicroBatchJob):
    """Store one row of typed values per distinct JSON object message, from any topic.

    A *field* is identified by its path, at any depth, and its JSON type. Each stored row has one path-to-value
    map per type, so new fields require no rewrite and producers with dynamic field names cannot widen the file
    schema. ``read`` returns the fields as columns, and ``leaves`` returns them as rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = IdDeduplicator(
            spark, f"{folder}/seen", MESSAGE_ID_SCHEMA, hour_bucket_expr("arrival_time")
        )
        maps_schema = ", ".join(
            f"{kind}s map<string, {spark_type}>"
            for kind, spark_type in _VALUE_TYPES.items()
        )
        schema = f"doc_id string, source_topic string, arrival_time timestamp_ntz, {maps_schema}"
        self._rows = BatchOutput(spark, f"{folder}/rows", schema)
        field_schema = (
            "path string, json_type string, first_batch bigint, n_at_first bigint"
        )
        self._fields = CompactedState(
            spark, f"{folder}/fields", field_schema, _get_first_occurrences
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*MESSAGE_ID_COLUMNS, "arrival_time", "msg_value")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with self._seen.first_deliveries(batch, batch_id) as deduplicated:
            appended = self._rows.append(self._typed(deduplicated), batch_id)
        aggregates = named(first_batch=str(batch_id), n_at_first="count(*)")
        self._fields.add(
            self._as_leaves(appended).groupBy("path", "json_type").agg(*aggregates),
            batch_id,
        )

    def leaves(self) -> DataFrame:
        """Return one row per document and field, with the value in a typed column such as ``number_value``."""
        return self._as_leaves(self._rows.read())

    def mapping(self) -> DataFrame:
        """Return the ``column_name`` of each field.

        When normalized names collide, the first field seen keeps the name and the rest get a type and hash suffix.
        """
        base_name = "coalesce(nullif(trim(BOTH '_' FROM regexp_replace(lower(path), '[^a-z0-9]+', '_')), ''), 'field')"
        priority = "struct(first_batch, -n_at_first AS rarity, path, json_type)"
        fields = self._fields.read().withColumns(
            expr_columns(plain=base_name, claim=priority)
        )
        candidates = fields.join(
            fields.groupBy("plain").agg(*named(first_claim="min(claim)")), "plain"
        )
        suffixed_name = "concat_ws('_', plain, json_type, left(sha2(path, 256), 12))"
        name = f"if(claim = first_claim AND NOT {is_one_of('plain', _METADATA_COLUMNS)}, plain, {suffixed_name})"
        return candidates.orderBy("claim").select(
            "path", "json_type", *named(column_name=name)
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return the documents with one column per field in first-seen order, optionally limited to ``paths``."""
        mapping = self.mapping()
        fields = (
            mapping if paths is None else mapping.filter(mapping.path.isin(list(paths)))
        ).collect()
        columns = (
            f"try_element_at({kind}s, {literal(path)}) AS {identifier(name)}"
            for path, kind, name in fields
        )
        return self._rows.read().selectExpr(*_METADATA_COLUMNS, *columns)

    @staticmethod
    def _typed(messages: DataFrame) -> DataFrame:
        members = "map_filter(members, (name, value) -> name <> 'source_topic')"
        objects = parse_members(decode_text(messages)).filter("members IS NOT NULL")
        map_exprs = {
            f"{kind}s": f"""map_from_entries(transform(filter(leaves, leaf -> leaf.kind = '{kind}'),
                leaf -> struct(leaf.path, try_cast(leaf.text AS {spark_type}))))"""
            for kind, spark_type in _VALUE_TYPES.items()
        }
        flattened = objects.withColumns(
            expr_columns(leaves=prevent_inlining(_leaf_fields_expr(members, "payload")))
        )
        return flattened.select(
            "arrival_time",
            *named(doc_id=DOC_ID_EXPR, source_topic="topic", **map_exprs),
        )

    @staticmethod
    def _as_leaves(documents: DataFrame) -> DataFrame:
        def build_leaves_expr(kind: str) -> str:
            values = (
                f"{'entry.value' if column_kind == kind else f'cast(NULL AS {spark_type})'} AS {column_kind}_value"
                for column_kind, spark_type in _VALUE_TYPES.items()
            )
            leaf = (
                f"struct(entry.key AS path, '{kind}' AS json_type, {', '.join(values)})"
            )
            return f"transform(map_entries({kind}s), entry -> {leaf})"

        return documents.selectExpr(
            "doc_id",
            f"inline(concat({', '.join(map(build_leaves_expr, _VALUE_TYPES))}))",
        )
