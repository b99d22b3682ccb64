"""Jobs that analyse vehicle usage and engine behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators import hotspots, movement, sensors, usage
from haulwatch.sources.dataset import Dataset


def distance_travelled(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each vehicle's distance from speed readings and compare it with the odometer."""
    return usage.distance_travelled(Dataset(spark, root).readings.read())


def fuel_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Compute each vehicle's fuel consumption per 100 km and count its refuelling stops."""
    return usage.fuel_consumption(Dataset(spark, root).readings.read())


def fuel_runout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the time until each vehicle's low-fuel alert from its fuel trend."""
    return usage.fuel_runout_forecast(Dataset(spark, root).readings.read())


def vehicle_standstills(spark: SparkSession, root: str) -> DataFrame:
    """List stationary periods of at least one minute, with their location and fuel loss."""
    return movement.find_stationary_periods(Dataset(spark, root).readings.read())


def position_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Find consecutive positions of a vehicle that imply an impossible speed."""
    return movement.position_jumps(Dataset(spark, root).readings.read())


def overheat_lead_up(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the five minutes before each overheating onset and whether a warning occurred."""
    return sensors.overheat_lead_up(Dataset(spark, root).readings.read())


def engine_temp_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Compute each engine's baseline temperature range by iteratively removing outliers."""
    return sensors.compute_engine_temp_baseline(Dataset(spark, root).readings.read())


def sensor_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimate speed, temperature and fuel percentiles per vehicle type for threshold tuning."""
    dataset = Dataset(spark, root)
    return sensors.estimate_sensor_percentiles(
        dataset.readings.read(), dataset.vehicles.read()
    )


def anomaly_hotspot_regions(spark: SparkSession, root: str) -> DataFrame:
    """Find anomaly hotspot regions by merging adjacent grid cells."""
    return hotspots.find_hotspot_regions(Dataset(spark, root).readings.read())
