"""Similarity search and clustering of temperature sensors by daily profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.neighbours import nearest_neighbours
from sensorloom.operators.readings import (
    compute_daily_profiles,
    filter_temperature_readings,
)
from sensorloom.operators.skew import lookup_join
from sensorloom.storage import checkpoint


def similar_sensors(readings: DataFrame, k: int = 5, radius: float = 1.0) -> DataFrame:
    """Find each sensor's ``k`` nearest neighbours by daily profile distance; see ``nearest_neighbours``."""
    profiles_df = compute_daily_profiles(filter_temperature_readings(readings)).toDF(
        "id", "vector"
    )
    return nearest_neighbours(profiles_df, k, radius).withColumnRenamed(
        "id", "sensor_id"
    )


def cluster_daily_profiles(
    readings: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster sensors by mean-centred daily profile, keeping the lowest-cost of ``n_init`` k-means runs."""
    centred_df = checkpoint(
        compute_daily_profiles(filter_temperature_readings(readings))
        .withColumns(
            expr_columns(
                mean_level="aggregate(profile, 0D, (total, value) -> total + value) / 24"
            )
        )
        .withColumns(
            expr_columns(profile="transform(profile, value -> value - mean_level)")
        )
    )
    if centred_df.isEmpty():
        clustered_df = centred_df.withColumns(expr_columns(cluster_no="0"))
    else:
        features_df = centred_df.withColumn("features", array_to_vector("profile"))
        # The row solver handles inputs with fewer distinct profiles than clusters.
        kmeans = KMeans(k=n_clusters, solver="row", predictionCol="cluster_no")
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(n_init)]
        clustered_df = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features_df)
            .drop("features")
        )
    hourly_means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        *named(centre=f"array({hourly_means_sql})")
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap))"
    joined_df = lookup_join(clustered_df, centroids_df, ["cluster_no"])
    return joined_df.select(
        "sensor_id", "mean_level", "cluster_no", *named(distance=distance_expr)
    )
