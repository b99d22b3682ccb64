"""Jobs that train a model on the data and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatch.config import HOUR
from haulwatch.models import breaches, labels, outliers, profiles
from haulwatch.operators.selection import max_time_subquery
from haulwatch.sources.dataset import Dataset

# The supervised models exclude this final period from training and generate predictions for it.
HOLDOUT_PERIOD = HOUR


def sla_breach_prediction(spark: SparkSession, root: str) -> DataFrame:
    """For each vehicle-minute in the last hour, predict whether the next will have an anomaly."""
    windows = Dataset(spark, root).windows.read()
    return breaches.backtest_breaches(
        windows, max_time_subquery(windows, "window_end", minus=HOLDOUT_PERIOD)
    )


def alert_label_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict labels from sensor values for last-hour readings and those with no known label."""
    dataset = Dataset(spark, root)
    readings = dataset.readings.read()
    cutoff = max_time_subquery(readings, "ingestion_time", minus=HOLDOUT_PERIOD)
    return labels.relabel_readings(
        readings, dataset.vehicles.read(), dataset.routes.read(), cutoff
    )


def sensor_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Compute an anomaly score for each reading's sensor values relative to the fleet."""
    dataset = Dataset(spark, root)
    return outliers.score_readings(dataset.readings.read(), dataset.vehicles.read())


def vehicle_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the vehicles into four profiles by speed, engine temperature and anomaly rate."""
    return profiles.cluster_vehicles(Dataset(spark, root).windows.read())
