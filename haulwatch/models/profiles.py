"""Behaviour profiles: vehicles clustered by speed, engine temperature and anomaly rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, try_divide

from haulwatch.operators.selection import distinct_windows
from haulwatch.sources.workspace import materialized

PROFILE_FEATURES = ("speed_pct", "engine_temp_c", "anomaly_rate")

# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def build_vehicle_features(windows: DataFrame) -> DataFrame:
    """Compute `PROFILE_FEATURES` per vehicle from distinct windows, dropping rows with nulls."""
    measures = (
        "speed_pct_of_max",
        "avg_engine_temp_c",
        "anomaly_event_count",
        "event_count",
    )
    return (
        distinct_windows(windows, *measures)
        .groupBy("vehicle_id")
        .agg(
            avg("speed_pct_of_max").alias("speed_pct"),
            avg("avg_engine_temp_c").alias("engine_temp_c"),
            try_divide(F.sum("anomaly_event_count"), F.sum("event_count")).alias(
                "anomaly_rate"
            ),
        )
        .dropna()
    )


def cluster_vehicles(
    windows: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each vehicle's features and `cluster_id`, using k-means on standardised features."""
    features = materialized(build_vehicle_features(windows))
    stddevs = features.agg(
        *(stddev_pop(name).alias(name) for name in PROFILE_FEATURES)
    ).first()
    scaled_columns = [
        col(name) / stddevs[name] for name in PROFILE_FEATURES if stddevs[name]
    ]
    if not scaled_columns:
        return features.withColumn("cluster_id", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled_columns)))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=TOLERANCE,
        maxIter=100,
        predictionCol="cluster_id",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
