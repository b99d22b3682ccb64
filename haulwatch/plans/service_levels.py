"""Jobs that measure SLA compliance (anomaly-free minutes) for routes and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from haulwatch.operators import sla
from haulwatch.operators.selection import filter_recent_windows
from haulwatch.sources.dataset import Dataset
from haulwatch.sources.live import LiveTable


def route_sla(spark: SparkSession, root: str) -> DataFrame:
    """Report each route's percentage of anomaly-free windows over the last hour."""
    return sla.route_sla(_read_last_hour_windows(spark, root))


def route_sla_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Compute each route's rolling one-hour compliance at five-minute intervals."""
    return sla.compute_rolling_route_sla(Dataset(spark, root).windows.read())


def route_sla_from_readings(spark: SparkSession, root: str) -> DataFrame:
    """Report hourly compliance from the readings, including late ones that the stream dropped."""
    dataset = Dataset(spark, root)
    return sla.compute_route_sla_from_readings(
        dataset.readings.read(), dataset.vehicles.read()
    )


def speed_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count the last hour's windows by average speed as a percentage of rated speed."""
    return sla.speed_histogram(_read_last_hour_windows(spark, root))


def route_risk(spark: SparkSession, root: str) -> DataFrame:
    """Rank the routes by their share of anomalous readings."""
    return sla.route_risk(Dataset(spark, root).windows.read())


def driver_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Rank each depot's drivers by anomalies relative to the number expected for their routes."""
    return sla.driver_scorecard(Dataset(spark, root).windows.read())


def _read_last_hour_windows(spark: SparkSession, root: str) -> DataFrame:
    """Read one hour of windows, ending now for a lakehouse or at the last write for an export."""
    windows = Dataset(spark, root).windows
    if isinstance(windows, LiveTable):
        return filter_recent_windows(
            windows.read_with_layout(), now=current_timestamp()
        )
    return filter_recent_windows(windows.read())
