"""Gas alarm prediction from a device's other measures, as a fallback for a failed gas sensor."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.functions.sql import expr_columns, named, weighted_sum
from sensorloom.learning.norms import Norms

MEASURES = ("temperature", "humidity", "light", "sound")

_FEATURES = [f"coalesce(excess_{measure}, 0)" for measure in MEASURES]


@dataclass(frozen=True)
class GasAlarmModel:
    """Logistic regression on each measure's deviation from the device's hourly baseline."""

    norms: Norms
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, samples: DataFrame) -> "GasAlarmModel":
        """Fit on samples with a non-null ``gas_pin``, falling back to the base rate if either class is missing."""
        labelled_df = storage.checkpoint(samples.filter("gas_pin IS NOT NULL"))
        baselines = Norms.fit(labelled_df, MEASURES)
        features_expr = f"array({', '.join(_FEATURES)})"
        training_df = storage.checkpoint(
            baselines.attach(labelled_df).select(
                *named(point=features_expr, label="double(gas_pin = 0)")
            )
        )
        class_counts = dict(training_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return cls(
                baselines,
                [0.0] * len(MEASURES),
                math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
            )
        regression = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4)
        model = regression.fit(
            training_df.withColumn("features", array_to_vector("point"))
        )
        return cls(baselines, model.coefficients.toArray().tolist(), model.intercept)

    def score(self, samples: DataFrame) -> DataFrame:
        """Add the alarm ``probability``. ``gas_pin`` is ignored, and missing measures count as zero deviation."""
        logit_expr = weighted_sum([self.intercept, *self.weights], ["1", *_FEATURES])
        scored_df = self.norms.attach(samples).withColumns(
            expr_columns(probability=f"1 / (1 + exp(-({logit_expr})))")
        )
        return scored_df.select(*samples.columns, "probability")

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.norms.save(f"{folder}/norms")
        spark = self.norms.offsets.sparkSession
        schema = "weights array<double>, intercept double"
        storage.create_small_table(
            spark, [(self.weights, self.intercept)], schema
        ).write.parquet(f"{folder}/fit")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GasAlarmModel":
        """Load a saved model."""
        return cls(
            Norms.load(spark, f"{folder}/norms"),
            *spark.read.parquet(f"{folder}/fit").first(),
        )
