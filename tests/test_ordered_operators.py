"""Tests that sliced and salted operators match their single-task reference implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from sensorloom.operators import series as ordered
from sensorloom.operators.clipping import ClipRule, sigma_clip
from sensorloom.operators.components import connected_components
from sensorloom.operators.neighbours import nearest_neighbours
from sensorloom.operators.quantiles import exact_quantiles
from sensorloom.operators.runs import find_runs
from sensorloom.operators.series import Series
from sensorloom.operators.skew import SLICE_COLUMN, lookup_join, compute_slice_size
from sensorloom.operators.smoothing import exponential_smoothing
from sensorloom.operators.trailing import trailing_stats
from sensorloom.storage import create_small_table
from tests.support import (
    assert_same_rows,
    time_at,
    get_physical_plan,
    collect_rows,
    tiny_limits,
)

SCHEMA = "key string, step bigint, value double"


def make_random_rows(values, count=400):
    choice = random.Random(1).choice
    return [
        (choice(["hot", "hot", "warm", None, f"cold{step}"]), step, choice(values))
        for step in range(count)
    ]


def group_by_key(rows):
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


def make_series(spark, rows):
    return Series.of(create_small_table(spark, rows, SCHEMA), ["key"], ["step"])


def test_hot_key_is_split_despite_identical_timestamps(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS clock", "id"
    )
    slice_sizes = (
        Series.of(df, ["key"], ["clock", "id"])
        .sliced.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert (
        slice_sizes.selectExpr("max(count)").first()[0]
        < 2 * compute_slice_size(spark, 900_000)
        < 300_000
    )


def test_series_handles_cluster_scale_split_point_count(spark, at_scale):
    series = Series.of(
        spark.range(140_000).selectExpr("'hot' AS key", "id", "double(id) AS value"),
        ["key"],
        ["id"],
    )
    assert series.cuts.most_per_key == 20_000
    smoothed = exponential_smoothing(series, "value", 0.2)
    assert (
        smoothed.filter(
            "seq_no = id + 1 AND abs(smoothed - id + 4 * (1 - pow(0.8, id))) < 1e-6"
        ).count()
        == 140_000
    )


@pytest.mark.parametrize(
    "night",
    [datetime(2025, 3, 30, 2), datetime(2025, 10, 26, 2)],
    ids=["skipped", "repeated"],
)
def test_hot_key_can_be_split_during_dst_gap_or_overlap(spark, at_scale, night):
    times = [night + timedelta(seconds=18 * step) for step in range(200)]
    df = create_small_table(
        spark, [("hot", time) for time in times], "key string, time timestamp_ntz"
    )
    series = Series.of(df, ["key"], ["time"])
    assert series.has_hot_keys
    assert_same_rows(
        series.with_next(later="time").drop("key"), zip(times, [*times[1:], None])
    )


def test_scans_lag_and_lead_match_window_functions_across_slices(spark, at_scale):
    series = make_series(spark, make_random_rows([None] * 9 + [1.0, 2.0, 5.0]))
    assert series.has_hot_keys
    window = "PARTITION BY key ORDER BY step"
    scanned = series.scan(
        a=ordered.previous_non_null("value"),
        b=ordered.next_non_null("value"),
        c=ordered.running_sum("step"),
        d=ordered.preceding_max("value"),
        e=ordered.series_sum("value"),
        f=ordered.following_max("value"),
    )
    window_exprs = (
        f"lag(value) IGNORE NULLS OVER ({window})",
        f"lead(value) IGNORE NULLS OVER ({window})",
        f"sum(step) OVER ({window})",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "sum(value) OVER (PARTITION BY key)",
        f"max(value) OVER ({window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(scanned.rows, collect_rows(series.rows, "*", *window_exprs))
    assert_same_rows(
        series.with_next(a="step"),
        collect_rows(series.rows, "*", f"lead(step) OVER ({window})"),
    )
    assert_same_rows(
        series.with_previous(a="value"),
        collect_rows(series.rows, "*", f"lag(value) OVER ({window})"),
    )


@pytest.mark.parametrize("min_length", [1, 6])
@pytest.mark.parametrize(
    "values", [[1.0, 2.0], [1.0] * 12 + [2.0], [1.0]], ids=["short", "long", "endless"]
)
def test_runs_are_merged_across_slices(spark, at_scale, values, min_length):
    rows, expected = make_random_rows(values), []
    for key_rows in group_by_key(rows).values():
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        for run_no, run in enumerate(runs, 1):
            next_start = runs[run_no][0][1] if run_no < len(runs) else None
            expected += [(*run[0], run_no, len(run), run[-1][1], next_start)] * (
                len(run) >= min_length
            )
    assert_same_rows(find_runs(make_series(spark, rows), "value", min_length), expected)


def compute_expected_ewma(rows, alpha):
    for key_rows in group_by_key(rows).values():
        ewma = key_rows[0][2]
        for seq_no, row in enumerate(key_rows, 1):
            ewma = alpha * row[2] + (1 - alpha) * ewma
            yield *row, seq_no, ewma


@pytest.mark.parametrize("alpha", [0.2, 0.01])
def test_smoothing_matches_ewma_across_slices(spark, at_scale, alpha):
    rows = make_random_rows([-3.0, 20.5, 1e4])
    assert_same_rows(
        exponential_smoothing(make_series(spark, rows), "value", alpha),
        compute_expected_ewma(rows, alpha),
    )


def test_smoothing_does_not_truncate_decay_of_extreme_spike(spark):
    rows = [("a", step, 1e300 if step == 1 else 1.0) for step in range(5000)]
    assert_same_rows(
        exponential_smoothing(make_series(spark, rows), "value", 0.2),
        compute_expected_ewma(rows, 0.2),
    )


def test_quantiles_are_exact(spark, at_scale):
    rows = make_random_rows([0.0, 0.0, 0.0, 1.5, 7.0, -2.0, 99.0])
    series = Series.of(
        create_small_table(spark, rows, SCHEMA), ["key"], ["value", "step"]
    )
    expected = [
        (
            key,
            len(key_rows),
            *np.quantile([row[2] for row in key_rows], [0, 0.5, 0.87, 1]).tolist(),
        )
        for key, key_rows in group_by_key(rows).items()
    ]
    assert_same_rows(
        exact_quantiles(series, low=0, middle=0.5, high=0.87, top=1), expected
    )


def test_trailing_stats_are_numerically_stable_with_large_mean_and_small_variance(
    spark,
):
    rng = random.Random(2)
    values = [None, 1e7, 1e7 + 0.25, 1e7 + 1]
    rows = [
        ("a", time_at(seconds=rng.randrange(90)), rng.choice(values))
        for _ in range(200)
    ]
    expected = []
    for time in {row[1] for row in rows}:
        in_window = [
            value
            for _, row_time, value in rows
            if value and 0 < (time - row_time).total_seconds() <= 10
        ]
        stddev = statistics.stdev(in_window) if len(in_window) > 1 else None
        expected.append(
            (
                time,
                len(in_window),
                statistics.fmean(in_window) if in_window else None,
                stddev,
                max(in_window, default=None),
            )
        )
    df = create_small_table(spark, rows, "key string, time timestamp_ntz, value double")
    stats_df = trailing_stats(df, ["key"], "time", "value", 10_000_000)
    assert_same_rows(
        stats_df.select("time", "window_n", "window_mean", "window_sd", "window_max"),
        expected,
    )


@pytest.mark.parametrize(
    "limits", [[], ["at_scale"]], ids=["in one task", "across tasks"]
)
def test_sigma_clip_stops_at_max_iterations(spark, request, limits):
    for fixture in limits:
        request.getfixturevalue(fixture)
    values = [float(step % 2) for step in range(40)] + [1e2, 1e4, 1e6, 1e8]
    df = create_small_table(
        spark, [("a", step, value) for step, value in enumerate(values)], SCHEMA
    )
    retained_values = values[:-3]
    expected = [
        (
            "a",
            44,
            41,
            3,
            statistics.fmean(retained_values),
            statistics.pstdev(retained_values),
        )
    ]
    assert_same_rows(sigma_clip(df, ["key"], "value", ClipRule(3, 1e-6, 3)), expected)


def test_lookup_join_is_salted_above_broadcast_threshold(spark, at_scale):
    df = create_small_table(spark, make_random_rows([1.0]), SCHEMA)
    lookup_df = create_small_table(
        spark,
        [("hot", 1), ("hot", 2), ("cold7", 3), (None, 4)],
        "key string, found int",
    )
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


def test_connected_components_on_long_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, node) for node in range(1001, 1100)]
        + [(-1, -2)]
    )
    labels = collect_rows(
        connected_components(create_small_table(spark, edges, "a int, b int"))
    )
    groups = [
        sorted(node for node, label in labels if label == component)
        for component in dict(labels).values()
    ]
    assert {tuple(group) for group in groups} == {
        tuple(range(151)),
        tuple(range(1000, 1100)),
        (-2, -1),
    }


@pytest.mark.parametrize(
    "extra",
    [
        "map('a', id) AS m",
        "array(parse_json('1')) AS v",
        "id AS _salt",
        "id AS _POINTS",
        "id AS _cut_key",
    ],
)
def test_salted_join_matches_broadcast_join_with_complex_types_and_name_collisions(
    spark, extra
):
    df = spark.range(60).selectExpr("id", "if(id < 40, 0, id) AS key", extra)
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    broadcast_df = lookup_join(df, lookup_df, ["key"])
    with tiny_limits(spark):
        salted_df = lookup_join(df, lookup_df, ["key"])
    assert salted_df.dtypes == broadcast_df.dtypes
    assert sorted(collect_rows(salted_df, "string(struct(*))")) == sorted(
        collect_rows(broadcast_df, "string(struct(*))")
    )


@pytest.mark.parametrize(("reach", "least_recall"), [(1.0, 1.0), (0.5, 0.97)])
def test_nearest_neighbours_recall_with_many_cells_and_duplicate_points(
    spark, reach, least_recall
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 24)) + 4 * rng.normal(size=(900, 1))
    vectors[:300] = vectors[0]
    points = create_small_table(
        spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    neighbours = collect_rows(nearest_neighbours(points, 5, reach, shard_size=40))
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    kth_distances = np.sort(distances, axis=1)[:, 5]
    assert (
        len(neighbours)
        == len({(a, b) for a, _, b, _ in neighbours if a != b})
        == 5 * 900
    )
    assert all(
        distance == pytest.approx(distances[a, b]) for a, _, b, distance in neighbours
    )
    assert (
        np.mean(
            [distance <= kth_distances[a] + 1e-9 for a, _, _, distance in neighbours]
        )
        >= least_recall
    )
