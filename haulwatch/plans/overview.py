"""Jobs that feed the operations dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators import dashboard
from haulwatch.operators.messages import classify_severity
from haulwatch.operators.selection import max_time_subquery
from haulwatch.sources.dataset import Dataset


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows in each layer to check that it is populated."""
    dataset = Dataset(spark, root)
    layers = {
        "bronze": dataset.readings,
        "silver": dataset.windows,
        "gold": dataset.alerts,
        "reference": dataset.vehicles,
    }
    return dashboard.layer_counts(
        {layer: table.read() for layer, table in layers.items()}
    )


def event_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count the readings per label and severity, most frequent first."""
    classified = classify_severity(Dataset(spark, root).readings.read())
    return dashboard.label_distribution(classified, count_as="event_count")


def window_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count the windows per last label and severity, most frequent first."""
    windows = Dataset(spark, root).windows.read()
    return dashboard.label_distribution(windows, count_as="window_count")


def alert_board(spark: SparkSession, root: str) -> DataFrame:
    """List every vehicle's current alert with rounded metrics, most severe first."""
    return dashboard.alert_board(Dataset(spark, root).alerts.read())


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return a condensed alert board with CRITICAL first, then MEDIUM, then other severities."""
    return dashboard.alert_summary(
        Dataset(spark, root).alerts.read(), ("CRITICAL", "MEDIUM")
    )


def fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """List each vehicle's alert, rated speed, metrics, position and when the alert was raised."""
    return dashboard.fleet_status(Dataset(spark, root).alerts.read())


def recent_windows(spark: SparkSession, root: str) -> DataFrame:
    """Return the ten most recent windows."""
    return dashboard.recent_windows(Dataset(spark, root).windows.read())


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Compute the four fleet KPIs: fleet size, open alerts, critical alerts and health score."""
    return dashboard.fleet_kpis(Dataset(spark, root).alerts.read())


def severity_share(spark: SparkSession, root: str) -> DataFrame:
    """Return the count and percentage of vehicles at each current severity."""
    return dashboard.severity_share(Dataset(spark, root).alerts.read())


def top_risk_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """List the ten vehicles with the highest-priority open alerts."""
    return dashboard.top_risk_vehicles(Dataset(spark, root).alerts.read())


def fuel_critical_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """List the vehicles with a fuel level below 15 percent, lowest first."""
    return dashboard.fuel_critical(Dataset(spark, root).alerts.read())


def live_fleet_map(spark: SparkSession, root: str) -> DataFrame:
    """Return every vehicle's last known position and status: live, silent or never reported."""
    dataset = Dataset(spark, root)
    readings = dataset.readings.read()
    return dashboard.fleet_map(
        readings, dataset.vehicles.read(), max_time_subquery(readings, "ingestion_time")
    )


def depot_health_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up the fleet KPIs by depot and vehicle type, with subtotals."""
    return dashboard.depot_health(Dataset(spark, root).windows.read())


def open_alert_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Reconstruct the fleet KPIs for each minute from the window history."""
    return dashboard.alert_timeline(Dataset(spark, root).windows.read())
