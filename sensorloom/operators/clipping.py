"""Iterative sigma clipping of groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.skew import lookup_join, split_hot_keys
from sensorloom.storage import checkpoint

_RESULT_COLUMN_TYPES = {
    "n_all": "bigint",
    "n_kept": "bigint",
    "passes": "int",
    "mean": "double",
    "sd": "double",
}


@dataclass(frozen=True)
class ClipRule:
    """Clipping parameters. Each pass drops values beyond ``sigmas * sd + margin`` from the mean."""

    sigmas: float
    margin: float
    max_passes: int


def _clip_group(values: np.ndarray, weights: np.ndarray, rule: ClipRule) -> tuple:
    n_all, passes = weights.sum(), 0
    while True:
        n_kept = weights.sum()
        mean = values @ weights / n_kept
        sd = np.sqrt((values - mean) ** 2 @ weights / n_kept)
        is_outlier = np.abs(values - mean) > rule.sigmas * sd + rule.margin
        if passes == rule.max_passes or not is_outlier.any():
            return n_all, n_kept, passes, mean, sd
        values = values[~is_outlier]
        weights = weights[~is_outlier]
        passes = passes + 1


def _clip_small_groups(
    counts: DataFrame, keys: Sequence[str], rule: ClipRule
) -> DataFrame:
    """Run all passes in one pandas UDF, for groups whose distinct values fit in an array."""

    @F.pandas_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
        )
    )
    def clip(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_group(*group, rule) for group in zip(values, weights)],
            columns=list(_RESULT_COLUMN_TYPES),
        )

    groups = counts.groupBy(*keys).agg(
        *named(entries="collect_list(struct(value, copies))")
    )
    return groups.select(
        *keys, clip("entries.value", "entries.copies").alias("result")
    ).select(*keys, "result.*")


def _clip_large_groups(
    counts: DataFrame, keys: Sequence[str], rule: ClipRule
) -> DataFrame:
    """Run one aggregation per pass. A group's retained values form a range, so only its bounds are tracked."""
    bounds = counts.groupBy(*keys).agg(
        *named(
            n_all="sum(copies)",
            centre="sum(copies * value) / sum(copies)",
            low="min(value)",
            high="max(value)",
        )
    )
    # Centre the sums on the previous mean to avoid losing precision when the variance is small and the mean is large.
    mean_offset = "sum(copies * (value - centre)) / sum(copies)"
    aggregates = named(
        n_kept="sum(copies)",
        mean=f"centre + {mean_offset}",
        sd=f"sqrt(greatest(sum(copies * pow(value - centre, 2)) / sum(copies) - pow({mean_offset}, 2), 0))",
        low="min(value)",
        high="max(value)",
    )
    threshold = f"({rule.sigmas} * sd + {rule.margin})"
    next_bounds = named(
        centre="mean",
        low=f"greatest(low, mean - {threshold})",
        high=f"least(high, mean + {threshold})",
    )
    results = []
    for passes in range(rule.max_passes + 1):
        inliers = lookup_join(counts, bounds, keys, "inner").where(
            "value BETWEEN low AND high"
        )
        stats = checkpoint(inliers.groupBy(*keys, "n_all", "centre").agg(*aggregates))
        should_continue = f"{passes < rule.max_passes} AND (low < mean - {threshold} OR high > mean + {threshold})"
        results.append(
            stats.where(f"NOT ({should_continue})").withColumns(
                expr_columns(passes=str(passes))
            )
        )
        bounds = stats.where(should_continue).select(*keys, "n_all", *next_bounds)
        if bounds.isEmpty():
            break
    return reduce(DataFrame.union, results).select(*keys, *_RESULT_COLUMN_TYPES)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_expr: str, rule: ClipRule
) -> DataFrame:
    """Sigma-clip each group and return the ``mean`` and ``sd`` of its retained values.

    ``n_all`` and ``n_kept`` are the counts before and after clipping; ``passes`` counts passes that removed values.
    """
    counts = checkpoint(
        df.groupBy(*keys, *named(value=value_expr)).agg(*named(copies="count(*)"))
    )
    regular_df, hot_df = split_hot_keys(counts, keys)
    clipped = _clip_small_groups(regular_df, keys, rule)
    return (
        clipped
        if hot_df is None
        else clipped.union(_clip_large_groups(hot_df, keys, rule))
    )
