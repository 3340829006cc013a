"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based row index within the partition.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def expr_columns(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def double_array_literal(numbers: Iterable[float]) -> str:
    """Format finite numbers as a SQL array literal of doubles."""
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build an expression for the weighted sum of ``terms``."""
    return " + ".join(
        f"{float(weight)!r}D * {term}"
        for weight, term in zip(weights, terms, strict=True)
    )


def identifier(name: str) -> str:
    """Quote a column, table or database name."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Check whether a string exactly matches one of ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def case_when(value: str, exprs_by_key: Mapping[str, str]) -> str:
    """Map a string value to a SQL expression, returning null if no key matches."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {expression}"
        for key, expression in exprs_by_key.items()
    )
    return f"CASE {value} {branches} END"


def translate(value: str, mapping: Mapping[str, str]) -> str:
    """Map a string value to a string literal, returning null if no key matches."""
    return case_when(value, {key: literal(text) for key, text in mapping.items()})


def matches(text: str, pattern: str) -> str:
    """Check whether a regular expression matches the entire string."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"{text} RLIKE {anchored_pattern}"


def is_finite(number: str) -> str:
    """Check whether a number is neither NaN nor infinite, returning null for null input."""
    return f"abs({number}) < double('inf')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(number)}, {number}, NULL)"


def clamp(number: str, low: float | str, high: float | str) -> str:
    """Clamp a non-null number to the range ``[low, high]``."""
    return f"greatest({low}, least({high}, {number}))"


def prevent_inlining(expression: str) -> str:
    """Prevent the optimiser from inlining an expensive expression.

    Predicates from filters and join keys are pushed down through a plain projection, which re-evaluates
    the expression for every reference. Predicates on a generator's output are not pushed down.
    """
    return f"explode(array({expression}))"
