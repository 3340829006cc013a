"""Sensor and device health: location history, stuck values, read failures, availability and drift."""

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.readings import (
    SENSOR_KEY,
    TIME_ORDER,
    filter_continuous_readings,
    compute_hourly_means,
    build_sensor_series,
)
from sensorloom.operators.runs import find_runs
from sensorloom.operators.samples import PAIR_IS_VALID, deduplicate_samples
from sensorloom.operators.series import Series


def sensor_location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's reported location. The current period has a null ``valid_to``."""
    located_readings = readings.select(*SENSOR_KEY, *TIME_ORDER, "location").dropna()
    period_cols = named(
        period_no="run_no",
        location="location",
        valid_from="reading_time",
        valid_to="next_start",
        is_current="next_start IS NULL",
        n_readings="run_length",
    )
    return find_runs(build_sensor_series(located_readings), "location").select(
        *SENSOR_KEY, *period_cols
    )


def stuck_sensors(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Find runs of at least ``min_readings`` identical values per sensor, excluding gas flags."""
    series = build_sensor_series(
        filter_continuous_readings(readings).select(*SENSOR_KEY, *TIME_ORDER, "measure")
    )
    run_cols = named(
        started_at="reading_time",
        ended_at="run_end",
        n_readings="run_length",
        stuck_value="measure",
    )
    return find_runs(series, "measure", min_readings).select(
        *named(first_reading_id="reading_id"), *SENSOR_KEY, *run_cols
    )


def read_failure_streaks(samples: DataFrame) -> DataFrame:
    """Compute each device's failure rate and failure streaks for temperature and humidity reads."""
    order_cols = ("sample_time", "sample_id")
    flagged_samples = deduplicate_samples(
        samples.select("device_id", *order_cols, *named(failed=f"NOT {PAIR_IS_VALID}"))
    )
    runs = find_runs(
        Series.of(samples, ["device_id"], order_cols).over(flagged_samples), "failed"
    )
    aggregations = named(
        n_samples="sum(run_length)",
        n_failed="sum(streak)",
        failure_rate="sum(streak) / sum(run_length)",
        n_streaks="count_if(failed)",
        longest_streak="max(streak)",
        longest_started_at="max_by(if(failed, sample_time, NULL), struct(streak, -run_no))",
        open_streak="max_by(streak, run_no)",
    )
    return (
        runs.withColumns(expr_columns(streak="if(failed, run_length, 0)"))
        .groupBy("device_id")
        .agg(*aggregations)
    )


def sensor_availability(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute active hours and the longest outage for each registered sensor on every day with traffic.

    A day's active hours are encoded as a bitmask. Only distinct dates are collected to the driver, so the list is small.
    """
    local_arrival = clock.to_site_time("arrival_time")
    arrivals = readings.select(
        *SENSOR_KEY, *named(dt=f"date({local_arrival})", hr=f"hour({local_arrival})")
    )
    daily_activity = arrivals.groupBy(*SENSOR_KEY, "dt").agg(
        *named(n_rows="count(*)", hours="bit_or(shiftleft(1, hr))")
    )
    date_literals = ", ".join(
        f"DATE '{row.dt}'" for row in arrivals.select("dt").distinct().collect()
    )
    date_spine = (
        registry.select(*SENSOR_KEY)
        .dropna()
        .distinct()
        .withColumns(
            expr_columns(dt=f"explode(CAST(array({date_literals}) AS array<date>))")
        )
    )
    availability_cols = named(
        hours_heard="bit_count(hours)",
        availability="bit_count(hours) / 24",
        longest_outage_hours="length(array_max(split(lpad(bin(hours), 24, '0'), '1')))",
    )
    filled_activity = date_spine.join(
        daily_activity, [*SENSOR_KEY, "dt"], "left"
    ).fillna(0, ["n_rows", "hours"])
    return filled_activity.select(*SENSOR_KEY, "dt", "n_rows", *availability_cols)


def sensor_drift_trends(
    readings: DataFrame, min_points: int = 48, max_clock_error_days: int = 3
) -> DataFrame:
    """Estimate each sensor's drift per day by least squares with hour-of-day fixed effects.

    Centring within each hour of the day removes the fixed effects, so the fit needs only three aggregations.
    """
    clock_error = clock.seconds_between("reading_time", "arrival_time")
    valid_readings = filter_continuous_readings(readings).filter(
        f"abs({clock_error}) <= {max_clock_error_days * clock.DAY}"
    )
    hourly_means = compute_hourly_means(valid_readings, *SENSOR_KEY).withColumns(
        expr_columns(day="unix_date(date(hour_start))")
    )
    hour_of_day_stats = hourly_means.groupBy(
        *SENSOR_KEY, *named(hr="hour(hour_start)")
    ).agg(
        *named(
            n="count(*)",
            xx="var_pop(day)",
            xy="covar_pop(day, value)",
            yy="var_pop(value)",
        )
    )
    regression_sums = hour_of_day_stats.groupBy(*SENSOR_KEY).agg(
        *named(n_points="sum(n)", xx="sum(n * xx)", xy="sum(n * xy)", yy="sum(n * yy)")
    )
    slope_expr = "coalesce(try_divide(xy, xx), 0)"
    fit_cols = named(
        slope_per_day=slope_expr,
        residual_rms=f"sqrt(greatest(yy - {slope_expr} * xy, 0) / n_points)",
    )
    return regression_sums.filter(f"n_points >= {min_points}").select(
        *SENSOR_KEY, "n_points", *fit_cols
    )
