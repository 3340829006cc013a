"""Classification of sensors as healthy, stuck, noisy or drifting, using technicians' verdicts as labels."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import (
    expr_columns,
    finite_or_null,
    literal,
    named,
    case_when,
)
from sensorloom.operators.readings import (
    HOUR_START,
    SENSOR_KEY,
    TIME_ORDER,
    build_sensor_series,
    filter_valid_readings,
)
from sensorloom.operators.skew import lookup_join
from sensorloom.storage import checkpoint

DEFAULT_VERDICT = "healthy"
MAX_CLOCK_ERROR = 3 * clock.DAY

# Features in topic-specific units. They are scaled by the topic median so one model works for all topics.
_SCALED_FEATURES = ("jitter", "wide_jitter", "trend", "daily_step", "scatter")


def _compute_raw_features(readings: DataFrame, max_clock_error: int) -> DataFrame:
    """Compute unscaled features per sensor: repeat rate, jitter and day-over-day drift."""
    valid_df = filter_valid_readings(readings)
    lagged_df = build_sensor_series(
        valid_df.select(*SENSOR_KEY, *TIME_ORDER, "measure")
    ).with_previous(before="measure")
    delta_quantiles_expr = (
        "percentile_approx(abs(measure - before), array(0.5, 0.8), 1000)"
    )
    short_term_df = lagged_df.groupBy(*SENSOR_KEY).agg(
        *named(
            repeats="avg(int(measure = before))",
            jitter=f"get({delta_quantiles_expr}, 0)",
            wide_jitter=f"get({delta_quantiles_expr}, 1)",
        )
    )

    hour_window = "PARTITION BY topic, sensor_id, hour(hour_start)"
    clock_error_expr = clock.seconds_between("reading_time", "arrival_time")
    hourly_df = (
        valid_df.filter(f"abs({clock_error_expr}) <= {max_clock_error}")
        .groupBy(*SENSOR_KEY, *named(hour_start=HOUR_START))
        .agg(*named(value="avg(measure)"))
        .withColumns(expr_columns(day="unix_date(date(hour_start))"))
        .withColumns(
            expr_columns(
                x=f"day - avg(day) OVER ({hour_window})",
                y=f"value - avg(value) OVER ({hour_window})",
                step=f"""(value - lag(value) OVER ({hour_window} ORDER BY day))
                         / (day - lag(day) OVER ({hour_window} ORDER BY day))""",
            )
        )
    )
    long_term_df = hourly_df.groupBy(*SENSOR_KEY).agg(
        *named(
            trend="try_divide(sum(x * y), sum(x * x))",
            daily_step="median(step)",
            scatter="avg(abs(y))",
            steadiness="avg(signum(step))",
        )
    )
    return short_term_df.join(long_term_df, list(SENSOR_KEY), "left")


def fault_features(
    readings: DataFrame, max_clock_error: int = MAX_CLOCK_ERROR
) -> DataFrame:
    """Build a ``symptoms`` feature array per sensor, normalised against the sensors on the same topic.

    Readings timestamped more than ``max_clock_error`` seconds from their arrival count towards jitter and
    repeat rate but not trends, because a single clock reset to 1970 would flatten a whole week's slope.
    """
    raw_features_df = checkpoint(_compute_raw_features(readings, max_clock_error))
    median_exprs = {
        f"typical_{name}": f"percentile_approx(abs({name}), 0.5)"
        for name in ("repeats", *_SCALED_FEATURES)
    }
    normalised_exprs = [
        "repeats - typical_repeats",
        "steadiness",
        *(
            f"try_divide({name} - typical_{name}, typical_{name})"
            for name in _SCALED_FEATURES
        ),
    ]
    features_sql = ", ".join(
        f"coalesce({finite_or_null(expression)}, 0)" for expression in normalised_exprs
    )
    joined_df = lookup_join(
        raw_features_df,
        raw_features_df.groupBy("topic").agg(*named(**median_exprs)),
        ["topic"],
    )
    return joined_df.select(*SENSOR_KEY, *named(symptoms=f"array({features_sql})"))


def classify_sensor_faults(
    readings: DataFrame,
    inspections: DataFrame,
    train_before: date,
    seed: int = 0,
    max_clock_error: int = MAX_CLOCK_ERROR,
) -> DataFrame:
    """Train on sensors last labelled before ``train_before`` and return a ``predicted`` verdict for the rest.

    Any later ``verdict`` is returned alongside the prediction but does not influence it. Class weights
    balance rare faults against the healthy majority. For ``max_clock_error``, see ``fault_features``.
    """
    labels_df = (
        inspections.filter("verdict IS NOT NULL")
        .groupBy(*SENSOR_KEY)
        .agg(
            *named(
                verdict="max_by(verdict, struct(inspected_on, inspection_id))",
                judged_on="max(inspected_on)",
            )
        )
    )
    features_df = fault_features(readings, max_clock_error)
    sensors_df = checkpoint(
        features_df.join(labels_df, list(SENSOR_KEY), "left").sortWithinPartitions(
            *SENSOR_KEY
        )
    )
    sensors_df = sensors_df.withColumn("features", array_to_vector("symptoms"))
    training_predicate = (
        f"coalesce(judged_on < DATE '{train_before.isoformat()}', false)"
    )
    training_df = sensors_df.filter(training_predicate)
    inference_df = sensors_df.filter(f"NOT {training_predicate}")

    class_counts = dict(sorted(training_df.groupBy("verdict").count().collect()))
    if len(class_counts) < 2:
        return inference_df.select(
            *SENSOR_KEY,
            "verdict",
            *named(predicted=literal(next(iter(class_counts), DEFAULT_VERDICT))),
        )
    training_cols = expr_columns(
        label=case_when(
            "verdict",
            {verdict: f"{index}D" for index, verdict in enumerate(class_counts)},
        ),
        weight=case_when(
            "verdict",
            {
                verdict: f"{max(class_counts.values()) / count}D"
                for verdict, count in class_counts.items()
            },
        ),
    )
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=5, weightCol="weight", seed=seed
    )
    predicted_label_expr = (
        f"array({', '.join(map(literal, class_counts))})[int(prediction)]"
    )
    predictions_df = classifier.fit(training_df.withColumns(training_cols)).transform(
        inference_df
    )
    return predictions_df.select(
        *SENSOR_KEY, "verdict", *named(predicted=predicted_label_expr)
    )
