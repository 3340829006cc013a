"""Exact quantiles for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.series import Series, running_sum, series_sum
from sensorloom.operators.skew import lookup_join, split_hot_keys
from sensorloom.storage import checkpoint


def exact_quantiles(
    series: Series, weight: str = "1", **probabilities: float
) -> DataFrame:
    """Return one row per key with its count ``n`` and each named quantile of the first ordering column.

    Quantile p lies at position p(n-1) of the sorted values and is interpolated linearly; each row counts
    as ``weight`` values. Spark's ``percentile`` holds a group's values in memory, whereas this ranks
    them in slices and keeps only the rows around each position.
    """
    value_column = series.order[0]
    ranked = series.scan(rank=running_sum(weight), n=series_sum(weight)).rows
    rank_filters, quantiles = [], {}
    for name, probability in probabilities.items():
        position = f"({float(probability)}D * (n - 1))"
        rank_filters.append(
            f"(rank > floor({position}) AND rank - {weight} <= ceil({position}))"
        )
        low, high = (
            f"{agg_func}({value_column}) FILTER (WHERE {rank_filters[-1]})"
            for agg_func in ("min", "max")
        )
        quantiles[name] = f"{low} + ({high} - {low}) * ({position} - floor({position}))"
    return (
        ranked.filter(" OR ".join(rank_filters))
        .groupBy(*series.keys, "n")
        .agg(*named(**quantiles))
    )


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add each group's size ``n``, exact ``median`` and exact median absolute deviation ``mad``.

    Groups that fit in one task need a single shuffle. Hot keys are aggregated to counts per distinct value
    and ranked in slices, so their original rows are never shuffled.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    window = f"OVER (PARTITION BY _group, {', '.join(keys)})"
    with_stats = (
        regular_df.withColumns(expr_columns(_group=f"xxhash64({', '.join(keys)})"))
        .withColumns(
            expr_columns(
                n=f"count(*) {window}", median=f"median({value_column}) {window}"
            )
        )
        .withColumns(expr_columns(mad=f"median(abs({value_column} - median)) {window}"))
        .drop("_group")
    )
    if hot_df is None:
        return with_stats
    counts = checkpoint(
        hot_df.groupBy(*keys, value_column).agg(*named(copies="count(*)"))
    )
    medians = exact_quantiles(
        Series.of(counts, keys, [value_column]), "copies", median=0.5
    ).drop("n")
    deviations = lookup_join(counts, medians, keys).withColumns(
        expr_columns(away=f"abs({value_column} - median)")
    )
    hot_stats = exact_quantiles(
        Series.of(deviations, [*keys, "median"], ["away", value_column]),
        "copies",
        mad=0.5,
    )
    return with_stats.unionByName(lookup_join(hot_df, hot_stats, keys))
