"""Strict JSON parsing on top of Spark's permissive parser.

``from_json`` stops after the first value and may return partial results for malformed input. To detect this,
the payload is wrapped in an envelope object with a trailing sentinel key, which the parser only reaches after
a complete value. Senders cannot know the sentinel key and the envelope must have exactly two keys, which
prevents JSON injection. If the payload has duplicate keys, the last value is used.
"""

import secrets

from sensorloom.functions.sql import matches

_SENTINEL_KEY = f"end{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches non-string JSON values that have been coerced to a string field.
_NON_STRING_PATTERN = r"(?s)[\[{].*|true|false|[-0-9][-+.0-9eE]*"

# List the characters individually so the regex character class uses a single lookup table.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(32))
_FLAT_OBJECT_PATTERN = rf"\{{[^\[{{}}'{_CONTROL_CHARACTERS}]*\}}"


def _wrap_in_envelope(text: str) -> str:
    return f"""concat('{{"body":', {text}, ',"{_SENTINEL_KEY}":null}}')"""


def _is_envelope_intact(envelope: str) -> str:
    return f"map_keys({envelope}) <=> array('body', '{_SENTINEL_KEY}')"


def parse_object(text: str, body_type: str) -> str:
    """Parse the text as a struct or map inside an envelope. Unwrap the result with ``extract_body``."""
    return f"from_json({_wrap_in_envelope(text)}, 'map<string, {body_type}>', {_STRICT_JSON_OPTIONS})"


def extract_body(envelope: str) -> str:
    """Extract the object from a parsed envelope, returning null unless the input was exactly one object."""
    return f"if({_is_envelope_intact(envelope)}, get(map_values({envelope}), 0), NULL)"


def is_json(text: str) -> str:
    """Check whether the text is a single JSON value of any type."""
    return _is_envelope_intact(parse_object(text, "string"))


def is_json_object(text: str) -> str:
    """Check whether the text is a single JSON object."""
    return rf"({text} RLIKE '\\A\\s*[{{]' AND {is_json(text)})"


def flat_object_keys(text: str) -> str:
    """Return the keys of a flat JSON object, or null for other input. Much cheaper than ``parse_object``.

    A flat object has no nesting, trailing content, single quotes or control characters. This excludes the
    malformed input that ``json_object_keys`` tolerates, so a non-null result implies strictly valid JSON.
    """
    return f"if({matches(text, _FLAT_OBJECT_PATTERN)}, json_object_keys({text}), NULL)"


def is_json_string_field(text: str, field: str, value: str) -> str:
    """Check whether a field parsed as the string ``value`` is also a string in the source JSON.

    The text is only reparsed when the value could have been coerced from another type.
    """
    type_check_expr = (
        f"schema_of_variant(from_json({text}, '{field} variant').{field}) <=> 'STRING'"
    )
    return f"if({matches(value, _NON_STRING_PATTERN)}, {type_check_expr}, {value} IS NOT NULL)"


def parse_variant_object(text: str) -> str:
    """Parse the text like ``parse_object``, with the body as a map of variants. Keys must be unique."""
    return f"try_cast(try_parse_json({_wrap_in_envelope(text)}) AS map<string, map<string, variant>>)"


def json_type(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return f"""CASE left(coalesce(schema_of_variant({variant}), 'VOID'), 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END"""
