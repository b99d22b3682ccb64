"""Dispatch jobs: delivery punctuality, arrival and delay forecasts, and relief vehicle search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatch.models import deliveries
from haulwatch.operators import punctuality, relief
from haulwatch.operators.selection import max_time_subquery
from haulwatch.sources.dataset import Dataset

FORECAST_KEY = ("as_of", "delivery_id", "vehicle_id", "promised_at")


def delivery_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Count each route's on-time, late and overdue deliveries, and those that had a warning."""
    dataset = Dataset(spark, root)
    readings = dataset.readings.read()
    now = max_time_subquery(readings, "ingestion_time")
    return punctuality.delivery_punctuality(dataset.deliveries.read(), readings, now)


def promise_margin_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Count each route's deliveries that would be on time with extra margin on `promised_at`."""
    return punctuality.sweep_margins(Dataset(spark, root).deliveries.read())


def open_delivery_eta(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each in-transit delivery's ETA at five-minute intervals over the last hour."""
    forecasts = deliveries.forecast_arrivals(_build_delivery_snapshots(spark, root))
    return forecasts.select(*FORECAST_KEY, "predicted_arrival", "arrived_at")


def delivery_delay_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predict which in-transit deliveries will be late, every five minutes over the last hour."""
    forecasts = deliveries.forecast_delays(_build_delivery_snapshots(spark, root))
    return forecasts.select(
        *FORECAST_KEY, "left_km", "late_probability", "arrived_at", "was_late"
    )


def nearest_relief_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Find the three nearest healthy vehicles that can take over from each critical vehicle."""
    dataset = Dataset(spark, root)
    return relief.find_nearest_relief_vehicles(
        dataset.alerts.read(), dataset.vehicles.read()
    )


def _build_delivery_snapshots(spark: SparkSession, root: str) -> DataFrame:
    dataset = Dataset(spark, root)
    booked_deliveries = dataset.deliveries.read()
    readings = dataset.readings.read()
    now = max_time_subquery(readings, "ingestion_time")
    return deliveries.build_delivery_snapshots(
        booked_deliveries, readings, dataset.vehicles.read(), now
    )
