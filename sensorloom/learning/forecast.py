"""Day-ahead hourly temperature forecasting from a recent level and daily seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, double_array_literal, named
from sensorloom.operators.readings import (
    compute_hourly_means,
    filter_temperature_readings,
)
from sensorloom.storage import checkpoint


def _fleet_seasonality_expr(history: DataFrame) -> str:
    """Build a 24-element lookup, indexed by ``hr``, of the fleet's median deviation from each sensor's mean."""
    offsets_by_hour = dict(
        history.groupBy("hr")
        .agg(*named(swing="percentile_approx(value - baseline, 0.5)"))
        .collect()
    )
    return f"{double_array_literal(offsets_by_hour.get(hour, 0) for hour in range(24))}[hr]"


def forecast_hourly_temperature(
    readings: DataFrame,
    day: date,
    min_hours: int = 48,
    half_life_hours: float = 18,
    seasonality_prior: float = 0.5,
) -> DataFrame:
    """Forecast each hour of ``day`` from earlier days, alongside the ``actual`` value and a ``baseline``.

    A sensor's seasonality is the fleet's plus its own median deviation at that hour, shrunk by n / (n +
    ``seasonality_prior``). Its level is the exponentially weighted mean of the deseasonalised values.
    """
    day_start_expr = clock.time_literal(day.isoformat())
    hourly_df = checkpoint(
        compute_hourly_means(filter_temperature_readings(readings), "sensor_id")
    )
    sensor_window = "OVER (PARTITION BY sensor_id)"
    sensor_stat_cols = expr_columns(
        n=f"count(*) {sensor_window}",
        baseline=f"avg(value) {sensor_window}",
        newest=f"max(hour_start) {sensor_window}",
    )
    history_df = (
        hourly_df.filter(f"hour_start < {day_start_expr}")
        .withColumns(sensor_stat_cols)
        .filter(f"n >= {min_hours}")
        .withColumns(expr_columns(hr="hour(hour_start)"))
    )
    seasonality_expr = _fleet_seasonality_expr(history_df)
    age_hours_expr = f"{clock.seconds_between('hour_start', 'newest')} / {clock.HOUR}"
    hourly_stats_df = (
        history_df.withColumns(
            expr_columns(
                rest=f"value - {seasonality_expr}",
                weight=f"pow(0.5, {age_hours_expr} / {half_life_hours})",
            )
        )
        .withColumns(
            expr_columns(
                swing="rest - avg(rest) OVER (PARTITION BY sensor_id, date(hour_start))"
            )
        )
        .groupBy("sensor_id", "baseline", "hr")
        .agg(
            *named(
                own=f"median(swing) * count(*) / (count(*) + {seasonality_prior}D)",
                weight="sum(weight)",
                weighted="sum(weight * rest)",
            )
        )
    )
    model_cols = named(
        level="sum(weighted - weight * own) / sum(weight)",
        own="map_from_entries(collect_list(struct(hr, own)))",
    )
    models_df = hourly_stats_df.groupBy("sensor_id", "baseline").agg(*model_cols)
    forecasts_df = models_df.withColumns(
        expr_columns(hr="explode(sequence(0, 23))")
    ).withColumns(
        expr_columns(
            hour_start=f"timestampadd(HOUR, hr, {day_start_expr})",
            forecast=f"level + {seasonality_expr} + coalesce(try_element_at(own, hr), 0)",
        )
    )
    actuals_df = hourly_df.filter(
        f"date(hour_start) = date({day_start_expr})"
    ).withColumnRenamed("value", "actual")
    joined_df = forecasts_df.join(actuals_df, ["sensor_id", "hour_start"], "left")
    return joined_df.select("sensor_id", "hour_start", "forecast", "actual", "baseline")
