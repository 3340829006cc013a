"""Exponential smoothing using window functions, so that a long series is processed in parallel."""

import math
import sys

from pyspark.sql import DataFrame

from sensorloom.functions.sql import expr_columns
from sensorloom.operators.series import Series

_LAGS_PER_STEP = 8


def _compute_decayed_sums(
    df: DataFrame, window: str, decay: float, horizon: int
) -> DataFrame:
    """Replace ``_level`` with the sum of the current and preceding levels, weighted by ``decay ** distance``.

    Each iteration multiplies the number of rows covered by ``_LAGS_PER_STEP``, until it reaches
    ``horizon``, where the weights underflow.
    """
    span = 1
    while span < horizon:
        lags = range(span, span * _LAGS_PER_STEP, span)
        terms = [
            f"{decay**lag!r}D * lag(_level, {lag}, 0D) OVER ({window})" for lag in lags
        ]
        df = df.withColumns(expr_columns(_level=" + ".join(["_level", *terms])))
        span *= _LAGS_PER_STEP
    return df


def _carryover_correction_expr(
    decay: float, row_count: str, first_value: str, incoming_level: str
) -> str:
    """Build the SQL correction for the previous slice's final level, decayed over ``row_count`` rows."""
    return (
        f"pow({decay!r}D, {row_count}) * coalesce({incoming_level} - {first_value}, 0)"
    )


def _compute_slice_end_levels(
    weighted_series: Series, decay: float, horizon: int
) -> DataFrame:
    """Compute each hot-key slice's final row number (``last_row``) and corrected level (``last_level``)."""
    window = weighted_series.summary_window
    local_level_expr = f"sum(_level * pow({decay!r}D, _size - seq_no))"
    horizon_window = f"PARTITION BY {', '.join(weighted_series.keys)} ORDER BY last_row RANGE {horizon} PRECEDING"
    last_level_expr = f"""aggregate(collect_list(struct(length, head, level)) OVER ({horizon_window}), double(NULL),
        (entering, part) -> part.level + {_carryover_correction_expr(decay, "part.length", "part.head", "entering")})"""
    return (
        weighted_series.summarise(
            length="count(*)", head="min(_first)", level=local_level_expr
        )
        .withColumns(expr_columns(last_row=f"sum(length) OVER ({window})"))
        .withColumns(expr_columns(last_level=last_level_expr))
    )


def exponential_smoothing(series: Series, value_column: str, alpha: float) -> DataFrame:
    """Add ``seq_no`` and ``smoothed``, where ``smoothed[i] = alpha * value[i] + (1 - alpha) * smoothed[i - 1]``.

    Each slice is first smoothed independently. Because the recurrence is linear, the result is then corrected
    by adding the decayed difference between the previous slice's final level and this slice's first value.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    horizon = math.ceil(math.log(sys.float_info.min) / math.log(decay))
    window = series.slice_window
    initial_columns = expr_columns(
        seq_no=f"bigint(row_number() OVER ({window}))",
        _size=f"count(*) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        _first=f"first({value_column}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        _level=f"{value_column} * if(row_number() OVER ({window}) = 1, 1D, {alpha!r}D)",
    )
    weighted_series = series.shuffled().transform(
        lambda df: df.withColumns(initial_columns)
    )
    local_series = weighted_series.transform(
        lambda df: _compute_decayed_sums(df, window, decay, horizon)
    )
    if not series.has_hot_keys:
        return local_series.rows.selectExpr(
            *series.rows.columns, "seq_no", "_level AS smoothed"
        )
    enriched_series = local_series.carry(
        _compute_slice_end_levels(weighted_series, decay, horizon),
        _rows_before=f"lag(last_row) OVER ({series.summary_window})",
        _entering=f"lag(last_level) OVER ({series.summary_window})",
    )
    return enriched_series.rows.selectExpr(
        *series.rows.columns,
        "seq_no + coalesce(_rows_before, 0) AS seq_no",
        f"_level + {_carryover_correction_expr(decay, 'seq_no', '_first', '_entering')} AS smoothed",
    )
