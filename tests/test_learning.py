"""Tests for model accuracy on held-out data, data leakage, and empty training sets."""

from datetime import date

import numpy as np
import pytest

from sensorloom.functions.sql import expr_columns
from sensorloom.learning import faults, forecast, imputation, profiles
from sensorloom.learning.anomaly import MEASURES
from sensorloom.learning.gas_alarm import GasAlarmModel
from sensorloom.plans import models
from sensorloom.sources.tables import read_table
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    read_pandas_table,
    make_device_sample,
    make_reading,
    collect_rows,
    table,
    compute_temperature_profiles,
    read_valid_readings,
)


def test_forecast_outperforms_historical_mean_baseline(spark, data_dir):
    result = models.forecast_hourly_temperature(spark, data_dir).toPandas()
    readings = read_valid_readings(data_dir).query("topic == 'temperature'")
    hourly_means = readings.groupby(
        ["sensor_id", readings.reading_time.dt.floor("h")]
    ).measure.mean()
    history = hourly_means[
        hourly_means.index.get_level_values(1) < "2025-07-27"
    ].groupby("sensor_id")
    eligible_sensors = [
        sensor for sensor, count in history.size().items() if count >= 48
    ]
    assert result.groupby("sensor_id").hour_start.nunique().to_dict() == dict.fromkeys(
        eligible_sensors, 24
    )
    assert np.allclose(result.baseline, history.mean()[result.sensor_id])
    assert np.allclose(
        result.actual,
        hourly_means.reindex(list(zip(result.sensor_id, result.hour_start))),
        equal_nan=True,
    )
    assert np.isfinite(result.forecast).all()
    assert (result.forecast - result.actual).abs().mean() <= 0.6 * (
        result.baseline - result.actual
    ).abs().mean()


def test_target_day_does_not_leak_into_forecast(spark, data_dir):
    readings = read_table(spark, data_dir, "sensor_readings")
    perturbed = readings.withColumns(
        expr_columns(measure="if(reading_time >= '2025-07-27', -measure, measure)")
    )
    before, after = (
        forecast.forecast_hourly_temperature(df, date(2025, 7, 27))
        for df in (readings, perturbed)
    )
    assert_same_rows(after.drop("actual"), collect_rows(before.drop("actual")))


def test_gas_model_ranks_alarms_above_normal_samples(spark, data_dir):
    result = models.predict_gas_alarm(spark, data_dir).toPandas()
    holdout = read_pandas_table(data_dir, "device_samples").query(
        "sample_time >= '2025-07-26'"
    )
    assert sorted(result.sample_id) == sorted(set(holdout.sample_id))
    assert result.probability.between(0, 1).all()
    alarm_scores, normal_scores = (
        result.probability[result.is_alarm == label].to_numpy()
        for label in (True, False)
    )
    assert (alarm_scores[:, None] > normal_scores).mean() >= 0.8


@pytest.mark.parametrize("pins", [[], [1, 1, None]], ids=["no polls", "no alarms"])
def test_gas_model_without_training_alarms_predicts_base_rate(spark, folder, pins):
    samples = table(
        spark,
        "device_samples",
        [make_device_sample(n, BASE_TIME, pin=pin) for n, pin in enumerate(pins)],
    )
    GasAlarmModel.fit(samples).save(folder)
    unseen = table(
        spark,
        "device_samples",
        [
            make_device_sample(
                9, BASE_TIME, device=7, temperature=None, sound=float("nan"), pin=0
            )
        ],
    )
    assert_same_rows(
        GasAlarmModel.load(spark, folder).score(unseen).select("probability"),
        [(0.25 if pins else 0.5,)],
    )


def test_imputation_outperforms_device_mean_on_masked_reads(spark, data_dir):
    samples = (
        read_pandas_table(data_dir, "device_samples")
        .drop_duplicates("sample_id")
        .set_index("sample_id")
    )
    result = (
        models.impute_failed_reads(spark, data_dir).toPandas().set_index("sample_id")
    )
    failed = samples.temperature.isna() | samples.humidity.isna()
    masked = ~failed & (samples.sample_time.dt.second % 10 == 0)
    expected_kinds = dict.fromkeys(samples.index[failed], "failed") | dict.fromkeys(
        samples.index[masked], "hidden"
    )
    assert result.kind.to_dict() == expected_kinds
    for measure in ("temperature", "humidity"):
        ground_truth = samples[measure][masked]
        estimates = result[f"est_{measure}"]
        baseline = (
            samples[measure]
            .where(~failed & ~masked)
            .groupby(samples.device_id)
            .transform("mean")
        )
        assert np.isfinite(estimates).all()
        assert (estimates - ground_truth).abs().mean() <= 0.6 * (
            baseline - ground_truth
        ).abs().mean()


def test_masked_and_failed_values_do_not_leak_into_imputation(spark, at_scale):
    def impute(excluded_value):
        valid = [
            make_device_sample(n, time_at(minutes=n), temperature=20.0 + n % 7)
            for n in range(30)
        ]
        targets = [
            make_device_sample(30, BASE_TIME, temperature=excluded_value),
            make_device_sample(
                31, BASE_TIME, device=2, temperature=excluded_value, humidity=None
            ),
        ]
        return collect_rows(
            imputation.impute_failed_reads(
                table(spark, "device_samples", valid + targets), "sample_id = 30"
            )
        )

    expected = impute(0.0)
    assert_same_rows(impute(99.0), expected)
    assert all(
        15 < temperature < 30 and humidity == 50
        for *_, temperature, humidity in expected
    )


def test_fault_classifier_is_accurate_on_held_out_sensors(spark, large_data_dir):
    labelled = models.classify_sensor_faults(spark, large_data_dir).toPandas().dropna()
    assert len(labelled) >= 100
    assert (labelled.predicted == labelled.verdict).groupby(
        labelled.verdict
    ).mean().mean() >= 0.8


def test_fault_classifier_defaults_to_healthy_without_training_labels(spark):
    readings = table(
        spark,
        "sensor_readings",
        [make_reading(1, BASE_TIME, 1.0), make_reading(2, BASE_TIME, 1.0, sensor="s2")],
    )
    inspections = [
        (1, "temperature", "s1", date(2025, 7, 1), "noisy"),
        (2, "temperature", "s1", date(2025, 7, 31), "stuck"),
    ]
    result = faults.classify_sensor_faults(
        readings, table(spark, "sensor_inspections", inspections), date(2025, 7, 31)
    )
    assert_same_rows(
        result,
        [
            ("temperature", "s1", "stuck", "healthy"),
            ("temperature", "s2", None, "healthy"),
        ],
    )


def test_clusters_are_compact_with_correct_centroid_distances(spark, large_data_dir):
    result = (
        models.cluster_daily_profiles(spark, large_data_dir)
        .toPandas()
        .set_index("sensor_id")
        .sort_index()
    )
    daily_profiles = compute_temperature_profiles(large_data_dir)
    centred = daily_profiles.sub(daily_profiles.mean(axis=1), axis=0)
    assert set(result.cluster_no) <= {0, 1, 2, 3}
    assert np.allclose(result.mean_level, daily_profiles.mean(axis=1))
    centroids = centred.groupby(result.cluster_no).transform("mean")
    assert np.allclose(result.distance, np.linalg.norm(centred - centroids, axis=1))
    assert (result.distance**2).sum() <= 0.4 * (
        (centred - centred.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("n_sensors", [0, 1, 2])
def test_clustering_and_similarity_handle_few_profiles(spark, n_sensors):
    rows = [
        make_reading(
            24 * sensor + hour, time_at(hours=hour), float(sensor * hour), str(sensor)
        )
        for sensor in range(n_sensors)
        for hour in range(24)
    ]
    readings = table(spark, "sensor_readings", rows)
    assert (
        collect_rows(profiles.cluster_daily_profiles(readings), "distance")
        == [(0.0,)] * n_sensors
    )
    assert profiles.similar_sensors(readings).count() == n_sensors * (n_sensors - 1)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, awkward_dir):
    measures = list(MEASURES)
    samples = (
        read_pandas_table(awkward_dir, "device_samples")
        .drop_duplicates("sample_id")
        .dropna(subset=measures)
    )
    expected = []
    for device, device_samples in samples.groupby("device_id"):
        train = device_samples[device_samples.sample_time < "2025-07-24 14:00"][
            measures
        ]
        for sample_id, values in (
            device_samples.drop(train.index).set_index("sample_id")[measures].iterrows()
        ):
            delta = values - train.mean()
            score = (
                float(delta @ np.linalg.solve(train.cov() + 0.01 * np.eye(4), delta))
                if len(train) >= 30
                else None
            )
            expected.append((sample_id, device, score, score and score > 18.47))
    assert {row[3] for row in expected} == {True, False, None}
    assert_same_rows(
        models.stream_anomaly_scores(spark, awkward_dir, "2025-07-24 14:00"), expected
    )
