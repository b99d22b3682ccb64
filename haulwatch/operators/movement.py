"""Detect stationary periods and physically impossible position jumps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from haulwatch.config import FUEL_RANGE_PCT, MINUTE
from haulwatch.functions.positions import (
    great_circle_distance_km,
    is_valid_coordinate,
    to_cartesian,
)
from haulwatch.functions.times import seconds_between
from haulwatch.operators.selection import (
    build_reading_timeline,
    filter_plausible_event_times,
)
from haulwatch.schemas import MESSAGE_ID, READING_ORDER


def find_stationary_periods(
    readings: DataFrame, min_duration: timedelta = MINUTE, max_speed_kmh: float = 1
) -> DataFrame:
    """Return one row per vehicle and stationary period, with the fuel lost during that period.

    Fuel loss while stationary suggests idling, a leak or theft. `moved_at` is null if the vehicle
    has not moved since. Readings without a plausible event time or speed are excluded.
    """
    valid_readings = filter_plausible_event_times(readings).where("speed_kmh >= 0")
    is_stationary = col("is_standing")
    event_time = col("event_time")
    is_fuel_sample = is_stationary & col("fuel_pct").between(*FUEL_RANGE_PCT)

    def sort_key_if(condition: Column) -> Column:
        return when(condition, struct(*READING_ORDER))

    fuel = col("fuel_pct").cast("double")
    position_sort_key = sort_key_if(is_stationary & is_valid_coordinate("lat", "lon"))
    is_slow = col("speed_kmh") <= max_speed_kmh
    return (
        build_reading_timeline(
            valid_readings, "lat", "lon", "fuel_pct", is_standing=is_slow
        )
        .runs("is_standing", "number")
        .frame()
        .groupBy("vehicle_id", "number")
        .agg(
            F.min(event_time).alias("stopped_at"),
            F.max(when(~is_stationary, event_time)).alias("moved_at"),
            seconds_between(
                F.min(event_time), F.max(when(is_stationary, event_time))
            ).alias("standing_s"),
            min_by("lat", position_sort_key).alias("lat"),
            min_by("lon", position_sort_key).alias("lon"),
            (
                min_by(fuel, sort_key_if(is_fuel_sample))
                - max_by(fuel, sort_key_if(is_fuel_sample))
            ).alias("lost"),
        )
        .where(col("standing_s") >= min_duration.total_seconds())
        .withColumnRenamed("lost", "fuel_lost_pct")
        .drop("number")
    )


def position_jumps(
    readings: DataFrame, max_speed_kmh: float = 250, tolerance_km: float = 1
) -> DataFrame:
    """Find readings too far from the vehicle's previous position to be reached in the elapsed time.

    Jumps indicate a faulty or spoofed GPS receiver, or two devices sharing an ID. `tolerance_km`
    allows for GPS noise. Readings without a plausible event time or position are excluded.
    """
    valid_readings = filter_plausible_event_times(readings).where(
        is_valid_coordinate("lat", "lon")
    )
    gps_fix = struct("event_time", "lat", "lon")
    with_previous_fix = (
        build_reading_timeline(valid_readings, "lat", "lon")
        .previous(earlier=gps_fix)
        .frame()
    )
    displacements = with_previous_fix.select(
        *MESSAGE_ID,
        "vehicle_id",
        "event_time",
        "lat",
        "lon",
        seconds_between("earlier.event_time", "event_time").alias("elapsed_s"),
        great_circle_distance_km(
            to_cartesian("earlier.lat", "earlier.lon"), to_cartesian("lat", "lon")
        ).alias("jump_km"),
    )
    max_distance_km = col("elapsed_s") * max_speed_kmh / 3600 + tolerance_km
    return displacements.where(col("jump_km") > max_distance_km)
