"""Skew-aware window functions over ordered series of any length.

``Window.partitionBy(sensor)`` sends all of a sensor's rows to one task, and one sensor may account for a
third of the table. A ``Series`` splits hot keys into slices and evaluates the window within each slice.
Each hot-key slice is also aggregated into one summary row, and a window over those summaries supplies
the values needed from preceding and following slices. The rows are shuffled once, and the result matches
that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, identifier, named
from sensorloom.operators.skew import (
    IS_SPLIT_COLUMN,
    IS_HOT_COLUMN,
    SLICE_COLUMN,
    SplitPoints,
    find_split_points,
)

_SLICE_HASH_COLUMN = "_slice_hash"
_SLICING_COLUMNS = (IS_HOT_COLUMN, IS_SPLIT_COLUMN, SLICE_COLUMN, _SLICE_HASH_COLUMN)

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over ``value``, defined by four SQL templates so it can be evaluated across slices."""

    value: str
    within: str
    summary: str
    across: str
    combine: str


def previous_non_null(value: str) -> SlicedWindowFunction:
    """Build a window function for the last non-null value before the current row."""
    lag_template = "lag({value}) IGNORE NULLS OVER ({window})"
    last_template = "max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"
    return SlicedWindowFunction(
        value, lag_template, last_template, lag_template, "coalesce({own}, {carried})"
    )


def next_non_null(value: str) -> SlicedWindowFunction:
    """Build a window function for the first non-null value after the current row."""
    lead_template = "lead({value}) IGNORE NULLS OVER ({window})"
    first_template = "min_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"
    return SlicedWindowFunction(
        value,
        lead_template,
        first_template,
        lead_template,
        "coalesce({own}, {carried})",
    )


def _build_window_aggregate(
    function: str, value: str, rows_frame: str, slices_frame: str, combine: str
) -> SlicedWindowFunction:
    agg_template = function + "({value})"
    within, across = (
        f"{agg_template} OVER ({{window}} {frame})"
        for frame in (rows_frame, slices_frame)
    )
    return SlicedWindowFunction(value, within, agg_template, across, combine)


def running_sum(value: str) -> SlicedWindowFunction:
    """Build a cumulative sum of a non-null value, including the current row. Summing ``1`` gives the row number."""
    return _build_window_aggregate(
        "sum",
        value,
        _CUMULATIVE_FRAME,
        _PRECEDING_FRAME,
        "{own} + coalesce({carried}, 0)",
    )


def preceding_max(value: str) -> SlicedWindowFunction:
    """Build a window function for the maximum over all preceding rows."""
    return _build_window_aggregate(
        "max", value, _PRECEDING_FRAME, _PRECEDING_FRAME, "greatest({own}, {carried})"
    )


def following_max(value: str) -> SlicedWindowFunction:
    """Build a window function for the maximum over all following rows.

    The sort order is reversed because Spark evaluates a frame in linear time only if it starts at the first row.
    """
    reverse_max_template = f"max({{value}}) OVER ({{backwards}} {_PRECEDING_FRAME})"
    return SlicedWindowFunction(
        value,
        reverse_max_template,
        "max({value})",
        reverse_max_template,
        "greatest({own}, {carried})",
    )


def series_sum(value: str) -> SlicedWindowFunction:
    """Build a window function for the sum over all rows with the same key."""
    return _build_window_aggregate(
        "sum", value, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "coalesce({carried}, {own})"
    )


def series_min(value: str) -> SlicedWindowFunction:
    """Build a window function for the minimum over all rows with the same key."""
    return _build_window_aggregate(
        "min", value, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "coalesce({carried}, {own})"
    )


def series_max(value: str) -> SlicedWindowFunction:
    """Build a window function for the maximum over all rows with the same key."""
    return _build_window_aggregate(
        "max", value, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "coalesce({carried}, {own})"
    )


def _build_window_specs(
    partition_columns: Sequence[str], order: Sequence[str]
) -> dict[str, str]:
    prefix = f"PARTITION BY {', '.join(partition_columns)} ORDER BY "
    return {
        "window": prefix + ", ".join(order),
        "backwards": prefix + ", ".join(f"{name} DESC" for name in order),
    }


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must be unique within each key."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SplitPoints | None
    is_shuffled: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Build a series by sampling ``df`` for hot keys and splitting them into slices."""
        return cls(df, keys, order, find_split_points(df, keys, order)).over(df)

    def over(self, df: DataFrame) -> "Series":
        """Slice a DataFrame derived from this series at the same split points, without resampling.

        ``with_next`` and ``with_previous`` require ``df`` to retain every key and ordering value of the original.
        """
        if self.cuts is None:
            sliced_df = df.withColumn(_SLICE_HASH_COLUMN, F.xxhash64(*self.keys))
        else:
            sliced_df = self.cuts.assign(df).withColumn(
                _SLICE_HASH_COLUMN, F.xxhash64(*self.keys, SLICE_COLUMN)
            )
        return replace(self, sliced=sliced_df, is_shuffled=False)

    def shuffled(self) -> "Series":
        """Repartition by slice so that rows and summaries reuse one exchange and the input is scanned once.

        Spark reuses an exchange only for identical plans. The always-true filter is non-deterministic and
        references every column, which stops predicate pushdown and column pruning from changing the exchange
        in either branch.
        """
        if self.is_shuffled or not self.has_hot_keys:
            return self
        pushdown_barrier = f"spark_partition_id() >= 0 OR string(struct({', '.join(map(identifier, self.sliced.columns))})) = ''"
        return replace(
            self,
            sliced=self.sliced.repartition(*self._slice_columns).filter(
                pushdown_barrier
            ),
            is_shuffled=True,
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key was split. If not, every operation uses a standard window."""
        return self.cuts is not None

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the internal slicing columns."""
        return self.sliced.drop(*_SLICING_COLUMNS)

    @property
    def _slice_columns(self) -> list[str]:
        return (
            [_SLICE_HASH_COLUMN, *self.keys, SLICE_COLUMN, IS_HOT_COLUMN]
            if self.has_hot_keys
            else [_SLICE_HASH_COLUMN, *self.keys]
        )

    @property
    def slice_window(self) -> str:
        """The window spec for the rows of one slice. The leading hash column resolves most sort comparisons."""
        return _build_window_specs(self._slice_columns, self.order)["window"]

    @property
    def summary_window(self) -> str:
        """The window spec for the slice summaries of one key."""
        return _build_window_specs(self.keys, [SLICE_COLUMN])["window"]

    def with_next(self, **exprs: str) -> DataFrame:
        """Add a column for each named expression, evaluated on the next row of the series."""
        return self._with_neighbour("lead", "NOT _lent", exprs)

    def with_previous(self, **exprs: str) -> DataFrame:
        """Add a column for each named expression, evaluated on the previous row of the series."""
        return self._with_neighbour("lag", f"_lent = {IS_SPLIT_COLUMN}", exprs)

    def _with_neighbour(
        self, function: str, dedup_filter: str, exprs: dict[str, str]
    ) -> DataFrame:
        """Apply ``lead`` or ``lag``, copying split-point rows to the previous slice so adjacent rows share a slice."""
        neighbour_columns = expr_columns(
            **{
                name: f"{function}({expr}) OVER ({self.slice_window})"
                for name, expr in exprs.items()
            }
        )
        if not self.has_hot_keys:
            return self.sliced.withColumns(neighbour_columns).drop(*_SLICING_COLUMNS)
        return (
            self.sliced.withColumns(
                expr_columns(
                    _lent=f"explode(if({IS_SPLIT_COLUMN}, array(false, true), array(false)))"
                )
            )
            .withColumn(SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} - int(_lent)"))
            .withColumn(_SLICE_HASH_COLUMN, F.xxhash64(*self.keys, SLICE_COLUMN))
            .withColumns(neighbour_columns)
            .filter(dedup_filter)
            .drop(*_SLICING_COLUMNS, "_lent")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Filter rows or add columns between ``scan`` calls. Slices are preserved, avoiding another shuffle."""
        return replace(self, sliced=func(self.sliced))

    def summarise(self, **agg_exprs: str) -> DataFrame:
        """Aggregate each hot-key slice into one summary row."""
        return (
            self.sliced.filter(IS_HOT_COLUMN)
            .groupBy(*self._slice_columns)
            .agg(*named(**agg_exprs))
            .drop(_SLICE_HASH_COLUMN, IS_HOT_COLUMN)
        )

    def carry(self, summaries: DataFrame, **carried: str) -> "Series":
        """Join columns derived from each hot-key slice's summary onto the rows of that slice.

        Broadcasting is safe because there is one summary per slice and the number of split points is bounded.
        """
        join_keys = [*self.keys, SLICE_COLUMN]
        carried_df = summaries.select(
            *named(_carried_to=f"struct({', '.join(join_keys)})", **carried)
        )
        join_condition = F.expr(
            " AND ".join(f"{column} <=> _carried_to.{column}" for column in join_keys)
        )
        return self.transform(
            lambda df: df.join(F.broadcast(carried_df), join_condition, "left").drop(
                "_carried_to"
            )
        )

    def scan(self, **columns: SlicedWindowFunction) -> "Series":
        """Add one column per named window function."""
        sort_key = f"struct({', '.join(self.order)})"
        local_exprs = {}
        summary_exprs = {}
        carried = {}
        combined_exprs = {}
        for name, function in columns.items():
            local_exprs[name] = function.within.format(
                value=function.value,
                **_build_window_specs(self._slice_columns, self.order),
            )
            summary_exprs[name] = function.summary.format(
                value=function.value, position=sort_key
            )
            carried[f"_carried_{name}"] = function.across.format(
                value=name, **_build_window_specs(self.keys, [SLICE_COLUMN])
            )
            combined_exprs[name] = function.combine.format(
                own=name, carried=f"_carried_{name}"
            )
        shuffled_series = self.shuffled()
        local_series = shuffled_series.transform(
            lambda df: df.withColumns(expr_columns(**local_exprs))
        )
        if not self.has_hot_keys:
            return local_series
        enriched_series = local_series.carry(
            shuffled_series.summarise(**summary_exprs), **carried
        )
        return enriched_series.transform(
            lambda df: df.withColumns(expr_columns(**combined_exprs)).drop(*carried)
        )
