"""UTF-8 decoding, line splitting and place name normalisation."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.sql import literal

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def _replace(text: str, *replacements: tuple[str, str]) -> str:
    for old, new in replacements:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def lenient_utf8(data: str) -> str:
    """Decode UTF-8, dropping invalid bytes. Null becomes an empty string.

    Spark replaces invalid bytes with U+FFFD. Any U+FFFD already in the input is escaped first, so it is
    preserved when those replacement characters are removed.
    """
    text = f"string({data})"
    escaped = _replace(text, ("~", "~0"), (_REPLACEMENT_CHAR, "~1"))
    repaired = _replace(
        f"make_valid_utf8({escaped})",
        (_REPLACEMENT_CHAR, ""),
        ("~1", _REPLACEMENT_CHAR),
        ("~0", "~"),
    )
    return f"coalesce(if(is_valid_utf8({text}), {text}, {repaired}), '')"


def strict_utf8(data: str) -> str:
    """Decode UTF-8, failing the job on invalid bytes. Null becomes an empty string."""
    return f"coalesce(validate_utf8(string({data})), '')"


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return rf"{text} RLIKE '\\S'"


def non_blank_lines(text: str) -> str:
    """Split the text on LF or CRLF and drop blank lines."""
    return (
        rf"filter(split(concat({text}, '\n'), '\r?\n'), line -> {has_content('line')})"
    )


def to_single_line(text: str) -> str:
    """Replace each carriage return and line feed with a space."""
    return _replace(text, ("\r", " "), ("\n", " "))


def fold_spelling(text: str) -> str:
    """Normalise a string to Unicode NFC and lowercase it."""
    return unicodedata.normalize("NFC", text).lower()


def _normalise_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalised = pa.array(
        map(fold_spelling, encoded.dictionary.to_pylist()), texts.type
    )
    return normalised.take(encoded.indices)


def normalise_text(column: str) -> Column:
    """Apply ``fold_spelling`` to a column.

    Spark has no built-in NFC normalisation, so an Arrow UDF normalises the distinct values in each batch.
    """
    return F.arrow_udf(_normalise_batch, "string")(column)
