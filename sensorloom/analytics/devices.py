"""Device-level views that combine a device's five measures."""

from itertools import combinations

from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, finite_or_null, named
from sensorloom.model import GAS_TOPIC, TOPICS
from sensorloom.operators.messages import filter_topics
from sensorloom.operators.readings import SENSOR_KEY, filter_valid_readings
from sensorloom.operators.samples import (
    deduplicate_samples,
    flag_gas,
    nullify_incomplete_pairs,
)
from sensorloom.operators.skew import lookup_join

# Coefficients of the Magnus formula over water, and the temperature range in which they are valid.
MAGNUS_B, MAGNUS_C = 17.62, 243.12
MAGNUS_RANGE = (-45, 60)


def dew_point_risk(samples: DataFrame, min_spread: float = 3) -> DataFrame:
    """Summarise the dew point per device and local day, and count samples less than ``min_spread`` degrees above it."""
    min_temp, max_temp = MAGNUS_RANGE
    valid_samples = samples.filter(
        f"temperature BETWEEN {min_temp} AND {max_temp} AND humidity > 0 AND humidity <= 100"
    )
    aggregations = named(
        n_samples="count(*)",
        mean_dew_point="avg(dew_point)",
        max_dew_point="max(dew_point)",
        n_at_risk=f"count_if(temperature - dew_point < {min_spread})",
    )
    return (
        deduplicate_samples(valid_samples)
        .withColumns(
            expr_columns(
                gamma=f"ln(humidity / 100) + {MAGNUS_B}D * temperature / ({MAGNUS_C}D + temperature)"
            )
        )
        .withColumns(
            expr_columns(dew_point=f"{MAGNUS_C}D * gamma / ({MAGNUS_B}D - gamma)")
        )
        .groupBy("device_id", *named(dt=f"date({clock.to_site_time('sample_time')})"))
        .agg(*aggregations)
    )


def measure_correlations(samples: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute the Pearson correlation of all ten measure pairs per device; null if either measure is constant."""
    measure_exprs = {"gas": "double(gas_status)"} | {
        t: finite_or_null(t) for t in TOPICS if t != GAS_TOPIC
    }
    pairs = list(combinations(sorted(measure_exprs), 2))
    stack_args = ", ".join(
        f"'{a}', '{b}', nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)" for a, b in pairs
    )
    is_defined = f"count(a) >= {min_pairs} AND min(a) < max(a) AND min(b) < max(b)"
    pearson_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        flag_gas(nullify_incomplete_pairs(deduplicate_samples(samples)))
        .select("device_id", *named(**measure_exprs))
        .selectExpr(
            "device_id",
            f"stack({len(pairs)}, {stack_args}) AS (measure_a, measure_b, a, b)",
        )
        .groupBy("device_id", "measure_a", "measure_b")
        .agg(
            *named(
                n_pairs="count(a)",
                correlation=f"if({is_defined}, {pearson_expr}, NULL)",
            )
        )
    )


def device_minute_table(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Pivot readings to one row per device and minute, with the latest measure for each topic.

    A sensor id registered to multiple devices is assigned to the smallest ``device_id``.
    """
    device_lookup = (
        filter_topics(registry)
        .groupBy(*SENSOR_KEY)
        .agg(*named(device_id="min(device_id)"))
    )
    latest_measure = "max_by(measure, struct(reading_time, reading_id))"
    measure_exprs = {
        (
            "gas_status" if topic == GAS_TOPIC else topic
        ): f"{latest_measure} FILTER (WHERE topic = '{topic}')"
        for topic in TOPICS
    }
    return (
        lookup_join(filter_valid_readings(readings), device_lookup, SENSOR_KEY, "inner")
        .groupBy(
            "device_id",
            *named(minute_start=clock.floor_time("reading_time", clock.MINUTE)),
        )
        .agg(*named(**measure_exprs, n_readings="count(*)"))
    )
