"""Compute statistics over a trailing time window in linear time, without a self-join.

Spark recomputes a sliding frame for every row, and a range join emits every matching pair. This module
instead buckets time into blocks of the window's length, so that each window is the head of one block plus
the tail of the previous block. Both are running aggregates, and each window partition holds at most two
blocks of a key. Rows are pre-aggregated by timestamp, so block size is bounded when timestamps have a
coarse resolution, such as whole seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorloom.functions.clock import epoch_micros
from sensorloom.functions.sql import expr_columns, named

# Maps each window part to its row filter (original or replicated rows), sort order and frame end.
_WINDOW_PARTS = {
    "head": ("NOT lent", "offset", "1 PRECEDING"),
    "tail": ("lent", "offset DESC", "CURRENT ROW"),
}


def _with_partial_stats(df: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """Add a struct of n, mean, m2, low and high for the head or tail of each row's window.

    Sums are centred on the part's first value to avoid precision loss when the variance is small relative
    to the mean.
    """
    in_part, order, frame_end = _WINDOW_PARTS[part]
    window = f"PARTITION BY block_hash, {', '.join(keys)}, block ORDER BY {order}"
    over_clause = f"OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    df = df.withColumns(
        expr_columns(origin=f"first(if({in_part}, mean, NULL), true) OVER ({window})")
    )
    running_aggs = expr_columns(
        s0=f"coalesce(sum(if({in_part}, n, 0)) {over_clause}, 0)",
        s1=f"sum(if({in_part}, n * (mean - origin), NULL)) {over_clause}",
        s2=f"sum(if({in_part}, m2 + n * (mean - origin) * (mean - origin), NULL)) {over_clause}",
        lowest=f"min(if({in_part}, own_min, NULL)) {over_clause}",
        highest=f"max(if({in_part}, own_max, NULL)) {over_clause}",
    )
    stats_expr = """struct(s0 AS n, origin + try_divide(s1, s0) AS mean,
        greatest(s2 - try_divide(s1 * s1, s0), 0) AS m2, lowest AS low, highest AS high)"""
    return (
        df.withColumns(running_aggs)
        .withColumns(expr_columns(**{part: stats_expr}))
        .drop("origin", *running_aggs)
    )


def trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    window_micros: int,
) -> DataFrame:
    """Compute statistics over the interval ``[t - window_micros, t)`` for each key and timestamp ``t``.

    Returns ``window_n``, ``window_mean``, ``window_sd``, ``window_min`` and ``window_max``, plus ``own_min``
    and ``own_max`` for the values at ``t`` itself. Null values are ignored.
    """
    timestamp_stats = df.groupBy(*keys, time_column).agg(
        *named(
            n=f"count({value_column})",
            mean=f"avg({value_column})",
            m2=f"var_pop({value_column}) * count({value_column})",
            own_min=f"min({value_column})",
            own_max=f"max({value_column})",
        )
    )
    replicated_df = (
        timestamp_stats.withColumns(
            expr_columns(offset=f"pmod({epoch_micros(time_column)}, {window_micros})")
        )
        .withColumns(
            expr_columns(
                block=f"({epoch_micros(time_column)} - offset) div {window_micros}"
            )
        )
        .withColumns(expr_columns(lent="explode(array(false, true))"))
        .filter("n > 0 OR NOT lent")
        .withColumns(expr_columns(block="block + int(lent)"))
        .withColumns(expr_columns(block_hash=f"xxhash64({', '.join(keys)}, block)"))
    )
    for part in _WINDOW_PARTS:
        replicated_df = _with_partial_stats(replicated_df, keys, part)
    count = "(head.n + tail.n)"
    mean_delta = "coalesce(tail.mean - head.mean, 0)"
    tail_weight = f"try_divide(tail.n, {count})"
    m2 = f"head.m2 + tail.m2 + {mean_delta} * {mean_delta} * head.n * {tail_weight}"
    return replicated_df.filter("NOT lent").select(
        *keys,
        time_column,
        "own_min",
        "own_max",
        *named(
            window_n=count,
            window_mean=f"coalesce(head.mean, tail.mean) + {mean_delta} * {tail_weight}",
            window_sd=f"if({count} > 1, sqrt(({m2}) / ({count} - 1)), NULL)",
            window_min="least(head.low, tail.low)",
            window_max="greatest(head.high, tail.high)",
        ),
    )
