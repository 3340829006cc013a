"""Format results as display tables and previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from sensorloom.functions import clock
from sensorloom.functions.sql import identifier, is_finite, literal


def format_header(column: str) -> str:
    """Convert a column name to a table header, e.g. ``sensor_id`` to ``Sensor Id``."""
    return " ".join(word[:1].upper() + word[1:] for word in column.split("_"))


def _format_cell_expr(field: StructField) -> str:
    column = identifier(field.name)
    if isinstance(field.dataType, NumericType):
        double_expr = f"double({column})"
        text_expr = f"if({is_finite(double_expr)}, replace(format_string('%.2f', {double_expr}), '-0.00', '0.00'), NULL)"
    elif isinstance(field.dataType, TimestampNTZType):
        text_expr = clock.format_wire_time(column)
    else:
        text_expr = f"string({column})"
    return f"coalesce({text_expr}, '')"


def format_report(df: DataFrame) -> DataFrame:
    """Format columns as strings with readable headers. Numbers get two decimals and missing values are blank."""
    return df.selectExpr(
        *(
            f"{_format_cell_expr(field)} AS {identifier(format_header(field.name))}"
            for field in df.schema
        )
    )


def with_header_row(report: DataFrame) -> DataFrame:
    """Add a header row and an ``is_header`` flag, for output formats without column names."""
    header_df = report.sparkSession.range(0, 1, 1, 1).selectExpr(
        "true", *map(literal, report.columns)
    )
    return report.selectExpr("false AS is_header", "*").union(header_df)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n`` rows, numbered by ``row_no``. Pass ``order_by`` for a deterministic result."""
    limited_df = (df.orderBy(*order_by) if order_by else df).limit(n)
    order_expr = ", ".join(map(identifier, order_by)) or "NULL"
    return limited_df.selectExpr(
        f"row_number() OVER (ORDER BY {order_expr}) AS row_no", "*"
    )
