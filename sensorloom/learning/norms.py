"""Per-device baselines by hour of day, shared by the sample-level models."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.sql import (
    clamp,
    expr_columns,
    double_array_literal,
    finite_or_null,
    is_finite,
    named,
)
from sensorloom.operators.skew import lookup_join
from sensorloom.storage import checkpoint, create_small_table

_HOUR = "hour(sample_time)"

# Clip deviations to this multiple of the fleet's interquartile range (IQR) so outliers cannot dominate a fit.
_MAX_IQR_MULTIPLE = 4


@dataclass(frozen=True)
class FleetSeasonality:
    """Fleet-wide hourly medians and mean interquartile range for one measure."""

    measure: str
    medians: list[float]
    spread: float

    @property
    def expected(self) -> str:
        """SQL expression for the fleet median at the sample's hour of day."""
        return f"{double_array_literal(self.medians)}[{_HOUR}]"

    def distance_from(self, baseline: str) -> str:
        """Return the clipped, signed deviation from ``baseline`` in IQRs, or null for a missing or non-finite measure."""
        deviation_expr = clamp(
            f"({self.measure} - {baseline}) / {self.spread!r}D",
            -_MAX_IQR_MULTIPLE,
            _MAX_IQR_MULTIPLE,
        )
        return f"if({is_finite(self.measure)}, {deviation_expr}, NULL)"


def _fit_seasonality(
    measure: str, quartiles: dict[int, list[float]]
) -> FleetSeasonality:
    """Fit seasonality from hourly quartiles, filling missing hours with the mean of the other hours' medians."""
    if not quartiles:
        return FleetSeasonality(measure, [0.0] * 24, 1.0)
    mean_q1, mean_q2, mean_q3 = map(fmean, zip(*quartiles.values()))
    medians = [
        quartiles[hour][1] if hour in quartiles else mean_q2 for hour in range(24)
    ]
    return FleetSeasonality(measure, medians, mean_q3 - mean_q1 or 1.0)


@dataclass(frozen=True)
class Norms:
    """Baselines for a set of measures: the fleet's daily seasonality plus each device's mean offset from it."""

    cycles: list[FleetSeasonality]
    offsets: DataFrame

    @classmethod
    def fit(cls, samples: DataFrame, measures: Sequence[str]) -> "Norms":
        """Fit the baselines, ignoring null and non-finite values."""
        quartile_exprs = {
            m: f"percentile_approx({finite_or_null(m)}, array(0.25, 0.5, 0.75), 200)"
            for m in measures
        }
        hourly_rows = (
            samples.groupBy(*named(hr=_HOUR)).agg(*named(**quartile_exprs)).collect()
        )
        seasonalities = [
            _fit_seasonality(m, {row.hr: row[m] for row in hourly_rows if row[m]})
            for m in measures
        ]
        offset_exprs = {
            f"offset_{s.measure}": f"avg({s.distance_from(s.expected)}) * {s.spread!r}D"
            for s in seasonalities
        }
        return cls(
            seasonalities,
            checkpoint(samples.groupBy("device_id").agg(*named(**offset_exprs))),
        )

    def attach(self, samples: DataFrame) -> DataFrame:
        """Add the baseline ``usual_<measure>`` and the scaled residual ``excess_<measure>``.

        Unknown devices fall back to the fleet baseline.
        """
        baseline_exprs = {
            f"usual_{s.measure}": f"{s.expected} + coalesce(offset_{s.measure}, 0)"
            for s in self.cycles
        }
        residual_exprs = {
            f"excess_{s.measure}": s.distance_from(f"usual_{s.measure}")
            for s in self.cycles
        }
        joined_df = lookup_join(samples, self.offsets, ["device_id"]).withColumns(
            expr_columns(**baseline_exprs)
        )
        return joined_df.select(
            *samples.columns, *baseline_exprs, *named(**residual_exprs)
        )

    def save(self, folder: str) -> None:
        """Save the baselines to a new folder."""
        schema = "measure string, medians array<double>, spread double"
        seasonality_df = create_small_table(
            self.offsets.sparkSession,
            [astuple(seasonality) for seasonality in self.cycles],
            schema,
        )
        seasonality_df.write.parquet(f"{folder}/cycles")
        self.offsets.write.parquet(f"{folder}/offsets")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Norms":
        """Load saved baselines."""
        seasonalities = [
            FleetSeasonality(*row)
            for row in spark.read.parquet(f"{folder}/cycles").collect()
        ]
        return cls(seasonalities, spark.read.parquet(f"{folder}/offsets"))
