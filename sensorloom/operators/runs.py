"""Find runs of consecutive equal values (gaps and islands) in ordered series of any length."""

from pyspark.sql import DataFrame

from sensorloom.functions.sql import expr_columns
from sensorloom.operators.series import Series
from sensorloom.operators.skew import IS_HOT_COLUMN, SLICE_COLUMN
from sensorloom.storage import checkpoint


def _find_runs_within_slices(
    df: DataFrame, window: str, value_column: str, order_column: str
) -> DataFrame:
    """Return the first row of each run in a slice, with run statistics derived from its first and last rows."""
    boundary_columns = expr_columns(
        _position=f"bigint(row_number() OVER ({window}))",
        _opens=f"lag({value_column}) OVER ({window}) IS DISTINCT FROM {value_column}",
        _closes=f"lead({value_column}) OVER ({window}) IS DISTINCT FROM {value_column}",
        _next_clock=f"lead({order_column}) OVER ({window})",
    )

    def value_at_run_end(column: str) -> str:
        return f"if(_closes, {column}, lead({column}) OVER ({window}))"

    run_columns = expr_columns(
        run_no=f"count_if(_opens) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        run_length=f"{value_at_run_end('_position')} - _position + 1",
        run_end=value_at_run_end(order_column),
        next_start=value_at_run_end("_next_clock"),
    )
    return (
        df.withColumns(boundary_columns)
        .filter("_opens OR _closes")
        .withColumns(run_columns)
        .filter("_opens")
        .drop(*boundary_columns)
    )


def _merge_boundary_runs(slice_runs: Series, value_column: str) -> DataFrame:
    """Merge runs that span slice boundaries, using only the first and last run of each hot-key slice.

    If a slice's first run ``continues`` from the previous slice, it is merged into the run in the ``owner``
    slice, where that run started. A run may span any number of consecutive slices.
    """
    summary_window = slice_runs.summary_window
    preceding_window = (
        f"{summary_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    over_owner = f"OVER (PARTITION BY {', '.join(slice_runs.keys)}, owner, continues)"
    summaries = slice_runs.summarise(
        n_runs="max(run_no)",
        start=f"min({slice_runs.order[0]})",
        head=f"min_by(struct({value_column} AS value, run_length, run_end, next_start), run_no)",
        last_value=f"max_by({value_column}, run_no)",
    )
    neighbour_columns = expr_columns(
        continues=f"head.value <=> lag(last_value) OVER ({summary_window})",
        later_start=f"lead(start) OVER ({summary_window})",
    )
    owner_columns = expr_columns(
        runs_before=f"coalesce(sum(n_runs - int(continues)) OVER ({preceding_window}), 0) - int(continues)",
        owner=f"max(if(n_runs > int(continues), {SLICE_COLUMN}, NULL)) OVER ({preceding_window})",
    )
    continuation_expr = f"""if(continues, struct(sum(head.run_length) {over_owner} AS length, max(head.run_end) {over_owner} AS last,
        max_by(coalesce(head.next_start, later_start), {SLICE_COLUMN}) {over_owner} AS next), NULL)"""
    enriched_runs = slice_runs.carry(
        summaries.withColumns(neighbour_columns)
        .withColumns(owner_columns)
        .withColumns(expr_columns(given_up=continuation_expr)),
        _continues="continues",
        _runs_before="runs_before",
        _later_start="later_start",
        _rest=f"lead(given_up) OVER ({summary_window})",
    )
    has_continuation = "next_start IS NULL AND _rest IS NOT NULL"
    merged_columns = expr_columns(
        run_no="run_no + coalesce(_runs_before, 0)",
        run_length=f"run_length + if({has_continuation}, _rest.length, 0)",
        run_end=f"if({has_continuation}, _rest.last, run_end)",
        next_start=f"if({has_continuation}, _rest.next, coalesce(next_start, _later_start))",
    )
    return (
        enriched_runs.rows.filter("run_no > 1 OR _continues IS NOT TRUE")
        .withColumns(merged_columns)
        .select(slice_runs.rows.columns)
    )


def find_runs(series: Series, value_column: str, min_length: int = 1) -> DataFrame:
    """Return the first row of each maximal run of equal, non-null values that has at least ``min_length`` rows.

    Adds four columns. ``run_no`` is the 1-based index among all runs of the key, and ``run_length`` is the
    run's row count. ``run_end`` and ``next_start`` hold the first ordering column's value in the run's last
    row and in the following row, respectively.
    """
    meets_min_length = f"run_length >= {min_length}"
    slice_runs = series.transform(
        lambda df: _find_runs_within_slices(
            df, series.slice_window, value_column, series.order[0]
        )
    )
    if not series.has_hot_keys:
        return slice_runs.rows.filter(meets_min_length)
    is_candidate = f"{meets_min_length} OR ({IS_HOT_COLUMN} AND (run_no = 1 OR next_start IS NULL))"
    return _merge_boundary_runs(
        slice_runs.transform(lambda df: checkpoint(df.filter(is_candidate))),
        value_column,
    ).filter(meets_min_length)
