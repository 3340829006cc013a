"""Machine learning jobs on fleet data. Predictive jobs hold out part of the data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.clock import time_literal
from sensorloom.learning import anomaly, faults, forecast, imputation, profiles
from sensorloom.learning.gas_alarm import GasAlarmModel
from sensorloom.operators.samples import deduplicate_samples
from sensorloom.sources.tables import read_table, stream_table
from sensorloom.storage import new_scratch_path


def similar_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each temperature sensor's nearest neighbors, as substitutes in case it fails.

    For each sensor with readings in all 24 hours of the day, returns the five sensors with the closest mean
    daily profiles.
    """
    return profiles.similar_sensors(read_table(spark, data_dir, "sensor_readings"))


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group temperature sensors into four clusters by daily profile, independent of mean temperature.

    Returns one row per sensor with readings in all 24 hours, with its cluster and distance to the
    centroid.
    """
    return profiles.cluster_daily_profiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, day: str = "2025-07-27"
) -> DataFrame:
    """Forecast a day's 24 hourly temperatures for each sensor with 48 hours of history.

    Only earlier hours are used for training. Each forecast includes the actual value and the sensor's mean
    as a baseline.
    """
    return forecast.forecast_hourly_temperature(
        read_table(spark, data_dir, "sensor_readings"), date.fromisoformat(day)
    )


def predict_gas_alarm(
    spark: SparkSession, data_dir: str, train_before: str = "2025-07-26"
) -> DataFrame:
    """Predict gas alarms from sound, light and climate features, as a fallback for a failed detector.

    Trains and saves a model on samples before ``train_before``. Returns the predicted probability and the
    gas pin label for each remaining sample.
    """
    samples = read_table(spark, data_dir, "device_samples")
    train_filter = f"sample_time < {time_literal(train_before)}"
    model_path = new_scratch_path(spark, "gas-alarm-model")
    GasAlarmModel.fit(deduplicate_samples(samples.filter(train_filter))).save(
        model_path
    )
    scored = GasAlarmModel.load(spark, model_path).score(
        deduplicate_samples(samples.filter(f"NOT {train_filter}"))
    )
    return scored.selectExpr(
        "sample_id", "device_id", "gas_pin = 0 AS is_alarm", "probability"
    )


def impute_failed_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperature and humidity for failed reads.

    Valid reads at every tenth second of the minute are held out from training and also imputed, to evaluate
    the model.
    """
    holdout_filter = "second(sample_time) IN (0, 10, 20, 30, 40, 50)"
    return imputation.impute_failed_reads(
        read_table(spark, data_dir, "device_samples"), holdout_filter
    )


def classify_sensor_faults(
    spark: SparkSession, data_dir: str, train_before: str = "2025-07-31"
) -> DataFrame:
    """Classify sensor faults using technician inspections as labels.

    Returns one row per sensor outside the training set, with the predicted fault and any later inspection
    label for evaluation.
    """
    readings, inspections = (
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "sensor_inspections")
    )
    return faults.classify_sensor_faults(
        readings, inspections, date.fromisoformat(train_before)
    )


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, train_before: str = "2025-07-26"
) -> DataFrame:
    """Detect multivariate anomalies across each sample's four measures using per-device models.

    Fits and saves models on samples before ``train_before``. Each remaining complete sample gets a score,
    or null if its device has no model.
    """
    train_filter = f"sample_time < {time_literal(train_before)}"
    folder = new_scratch_path(spark, "anomaly")
    models = anomaly.fit_device_models(
        read_table(spark, data_dir, "device_samples").filter(train_filter)
    )
    models.write.parquet(f"{folder}/models")
    job = anomaly.AnomalyScores(spark, folder, f"{folder}/models")
    job.start(
        stream_table(spark, data_dir, "device_samples").filter(f"NOT {train_filter}")
    ).awaitTermination()
    return job.read()
