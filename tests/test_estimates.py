"""Check the error bounds of sketches, samples and searches against exact results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from sensorloom.analytics import colocation, sketches
from sensorloom.plans import dashboards, models, signals
from sensorloom.sources.tables import read_table
from sensorloom.storage import create_small_table
from tests.support import (
    assert_same_rows,
    time_at,
    read_pandas_table,
    collect_rows,
    compute_temperature_profiles,
    read_valid_readings,
)


def test_quantiles_are_within_rank_error(spark, large_data_dir):
    readings = read_pandas_table(large_data_dir, "sensor_readings").dropna(
        subset=["reading_time", "measure"]
    )
    periods = pd.concat(
        [
            readings.assign(period=readings.reading_time.dt.strftime("%Y-%m-%d")),
            readings.assign(period="all"),
        ]
    )
    groups = dict(list(periods.groupby(["topic", "period"]).measure))
    for topic, period, count, *estimates in collect_rows(
        dashboards.approx_measure_quantiles(spark, large_data_dir)
    ):
        values = groups.pop((topic, period))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )
    assert not groups


def test_active_sensors_are_counted_once_per_period(spark, awkward_dir):
    readings = read_pandas_table(awkward_dir, "sensor_readings").dropna(
        subset=["sensor_id"]
    )
    site_time = readings.arrival_time - pd.Timedelta(hours=5)
    periods = pd.concat(
        readings.assign(period=site_time.dt.strftime(fmt))
        for fmt in ("%Y-%m-%d--%H", "%Y-%m-%d", "all")
    )
    expected = (
        periods.groupby(["topic", "period"])
        .sensor_id.agg(["size", "nunique"])
        .reset_index()
    )
    assert_same_rows(
        dashboards.approx_active_sensors(spark, awkward_dir),
        expected.itertuples(index=False, name=None),
    )


def make_skewed_readings(spark):
    """Build readings with far more sensors than a sketch tracks, one hot key and two near the reporting threshold."""
    sensor_expr = """CASE WHEN id % 3 = 0 THEN '1:hot' WHEN id < 3000 THEN 'over' WHEN id > 397700 THEN 'under'
                     ELSE string(id) END AS sensor_id"""
    return spark.range(400_000).selectExpr(
        "'a:b' AS topic", sensor_expr, "TIMESTAMP_NTZ '2025-07-24' AS arrival_time"
    )


def test_active_sensor_estimate_at_high_cardinality(spark, folder):
    active_sensors = sketches.ActiveSensors(spark, folder)
    active_sensors.summarise(make_skewed_readings(spark))
    exact_count = make_skewed_readings(spark).distinct().count()
    assert [
        row[0] for row in collect_rows(active_sensors.read(), "active_sensors")
    ] == pytest.approx([exact_count] * 3, rel=0.05)


def test_heavy_hitters_at_high_cardinality(spark):
    actual = sorted(
        collect_rows(sketches.approx_heavy_senders(make_skewed_readings(spark)))
    )
    assert [row[:2] for row in actual] == [("a:b", "1:hot"), ("a:b", "over")]
    assert [row[3] for row in actual] == [400_000] * 2
    assert [row[2] for row in actual] == pytest.approx([133_334, 2000], abs=400)
    assert sketches.approx_heavy_senders(
        make_skewed_readings(spark).where("topic = ''")
    ).isEmpty()


def test_sample_is_unbiased_weighted_and_independent_of_row_order(spark, data_dir):
    result_df = dashboards.sample_readings_per_sensor(spark, data_dir)
    shuffled_df = read_table(spark, data_dir, "sensor_readings").repartition(
        5, "arrival_time"
    )
    assert_same_rows(sketches.sample_per_sensor(shuffled_df), collect_rows(result_df))
    readings = read_valid_readings(data_dir)
    grouped_ids = readings.groupby(["topic", "sensor_id"]).reading_id
    sample = result_df.toPandas().merge(
        readings.assign(
            place=(grouped_ids.rank() - 0.5) / grouped_ids.transform("size")
        )
    )
    assert len(sample) == grouped_ids.size().clip(upper=20).sum()
    assert (
        sample.groupby(["topic", "sensor_id"]).reading_id.rank() == sample.pick_no
    ).all()
    assert sample.weight.sum() == pytest.approx(len(readings))
    assert abs(sample.place.mean() - 0.5) <= 2 / len(sample) ** 0.5


def test_similar_sensors_match_exact_nearest_neighbours(spark, large_data_dir):
    profiles = compute_temperature_profiles(large_data_dir)
    expected = []
    for sensor, profile in profiles.iterrows():
        nearest = (
            ((profiles.drop(sensor) - profile) ** 2).sum(axis=1) ** 0.5
        ).nsmallest(5)
        expected += [
            (sensor, rank, *neighbour)
            for rank, neighbour in enumerate(nearest.items(), 1)
        ]
    assert_same_rows(models.similar_sensors(spark, large_data_dir), expected)


def split_by_exhaustive_search(series):
    values = series.to_numpy()
    splits = range(24, len(series) - 23)
    costs = [
        values[:split].var() * split + values[split:].var() * (len(values) - split)
        for split in splits
    ]
    best_split = next(
        (split for split, cost in zip(splits, costs) if cost <= min(costs) + 1e-9), None
    )
    if (
        best_split is None
        or abs(values[:best_split].mean() - values[best_split:].mean()) <= 2
    ):
        return [series]
    return split_by_exhaustive_search(
        series.iloc[:best_split]
    ) + split_by_exhaustive_search(series.iloc[best_split:])


def test_level_shifts_match_exhaustive_search(spark, large_data_dir):
    expected = []
    for sensor, readings in (
        read_valid_readings(large_data_dir)
        .query("topic == 'temperature'")
        .groupby("sensor_id")
    ):
        hourly_means = readings.groupby(
            readings.reading_time.dt.floor("h")
        ).measure.mean()
        for segment_no, segment in enumerate(
            split_by_exhaustive_search(hourly_means), 1
        ):
            expected.append(
                (
                    sensor,
                    segment_no,
                    *segment.index[[0, -1]].to_pydatetime(),
                    len(segment),
                    float(segment.mean()),
                )
            )
    assert any(row[1] > 1 for row in expected)
    assert_same_rows(signals.temperature_level_shifts(spark, large_data_dir), expected)


CELL_VALUES_SCHEMA = (
    "sensor_id string, location string, hour_start timestamp_ntz, value double"
)


@pytest.mark.parametrize("max_rooms", [1, 2, 8])
def test_redundancy_groups_with_sensors_moving_between_dense_rooms(spark, max_rooms):
    rng = np.random.default_rng(4)
    rooms = ["hall", "yard", "loft"]
    cells = {
        f"s{sensor:02d}": {
            (rooms[min(hour // 7, sensor % 3)], time_at(hours=hour)): sensor / 10
            + rng.normal()
            for hour in range(18)
            if rng.random() < 0.85
        }
        for sensor in range(40)
    }
    diffs_by_pair = {
        (a, b): [
            abs(cells[a][cell] - cells[b][cell]) for cell in cells[a].keys() & cells[b]
        ]
        for a, b in combinations(cells, 2)
    }
    expected_edges = [
        pair
        for pair, diffs in diffs_by_pair.items()
        if len(diffs) >= 12 and np.mean(diffs) < 1.5
    ]
    rows = [
        (sensor, *cell, value)
        for sensor, sensor_cells in cells.items()
        for cell, value in sensor_cells.items()
    ]
    groups = {sensor: {sensor} for sensor in cells}
    for a, b in expected_edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    result_df = colocation.RedundancyRule(12, 1.5, 6, max_rooms).groups(
        create_small_table(spark, rows, CELL_VALUES_SCHEMA)
    )
    assert_same_rows(
        result_df,
        [
            (s, min(members), len(members), sum(s in pair for pair in expected_edges))
            for s, members in groups.items()
        ],
    )


def test_fully_connected_room_returns_one_row_per_sensor_per_tile(spark):
    cells = [
        ("hall" if hour < 9 else "yard", time_at(hours=hour)) for hour in range(12)
    ]
    rows = [(f"s{n:04d}", *cell, 20.0) for n in range(2000) for cell in cells]
    values_df = create_small_table(spark, rows, CELL_VALUES_SCHEMA)
    rule = colocation.RedundancyRule(block_size=500)
    assert rule.compare(values_df).count() <= 4 * 2000
    assert set(collect_rows(rule.groups(values_df).drop("sensor_id"))) == {
        ("s0000", 2000, 1999)
    }
