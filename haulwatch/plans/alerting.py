"""Jobs that derive alerts, track alert history and evaluate the alert rules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators import alerts, episodes, rules, windows
from haulwatch.operators.selection import max_time_subquery
from haulwatch.sources.dataset import Dataset

# How far `fleet_state_as_of` looks back from the latest window.
AS_OF_LOOKBACK = timedelta(minutes=90)


def detect_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Derive alerts by applying the five rules to the readings, regardless of the device label."""
    dataset = Dataset(spark, root)
    return rules.detect_alerts(
        dataset.readings.read(), dataset.vehicles.read(), dataset.routes.read()
    )


def grade_windows(spark: SparkSession, root: str) -> DataFrame:
    """Classify each window as CRITICAL, WARNING or NORMAL from its metrics and anomaly count."""
    return rules.grade_windows(Dataset(spark, root).windows.read())


def geofence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Find readings outside their route's bounding box and report how far outside they are."""
    dataset = Dataset(spark, root)
    return rules.find_geofence_violations(
        dataset.readings.read(), dataset.routes.read()
    )


def route_excursions(spark: SparkSession, root: str) -> DataFrame:
    """Report when each vehicle left its route, how far it deviated and when it returned."""
    dataset = Dataset(spark, root)
    return episodes.route_excursions(dataset.readings.read(), dataset.routes.read())


def label_rule_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Build a confusion matrix of device-reported labels against rule-derived labels."""
    dataset = Dataset(spark, root)
    readings = dataset.readings.read()
    return rules.build_label_confusion_matrix(
        readings, dataset.vehicles.read(), dataset.routes.read()
    )


def alert_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Count the readings, minutes and vehicles that would alert under alternative thresholds."""
    dataset = Dataset(spark, root)
    return rules.sweep_thresholds(dataset.readings.read(), dataset.vehicles.read())


def masked_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Find windows whose last reading masks a more severe one in the alert table."""
    return windows.masked_alerts(Dataset(spark, root).readings.read())


def merge_batch_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Report each silver batch's size and how many of its vehicles end up open or resolved."""
    return alerts.batch_status_counts(Dataset(spark, root).windows.read())


def alert_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """List the inserts, deletes and updates from the stored alerts to the window-derived state."""
    dataset = Dataset(spark, root)
    return alerts.diff_alert_states(
        dataset.alerts.read(), alerts.get_current_state(dataset.windows.read())
    )


def fleet_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Reconstruct every vehicle's alert state as of 90 minutes before the latest window."""
    history = Dataset(spark, root).windows.read()
    return alerts.get_state_as_of(
        history, max_time_subquery(history, "window_end", minus=AS_OF_LOOKBACK)
    )


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Report each alert episode's start time, peak severity and resolution time."""
    return episodes.alert_episodes(Dataset(spark, root).windows.read())


def alert_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Report time to resolution and the number of recurring alerts per depot and severity."""
    return episodes.resolution_times(Dataset(spark, root).windows.read())
