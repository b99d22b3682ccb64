"""Distance and fuel usage per vehicle, computed from deltas between consecutive readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    regr_slope,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from haulwatch.config import (
    DEFAULT_THRESHOLDS,
    FUEL_RANGE_PCT,
    HOUR,
    MINUTE,
    Thresholds,
)
from haulwatch.functions.times import to_micros, micros_between
from haulwatch.operators.selection import (
    build_reading_timeline,
    filter_plausible_event_times,
)
from haulwatch.schemas import READING_ORDER

# A fuel rise above this many percentage points counts as a refuel; smaller rises are sensor noise.
REFUEL_RISE_PCT = 5


def distance_travelled(readings: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Compute speed-integrated and odometer distance. Gaps over `max_gap` are counted, not integrated."""
    timeline = build_reading_timeline(readings, "speed_kmh", "odometer_km")
    lagged = timeline.previous(earlier_time="event_time").frame()
    gap_micros = micros_between("earlier_time", "event_time")
    speed = _as_double("speed_kmh")
    counted_micros = when(
        (gap_micros <= to_micros(max_gap)) & (speed >= 0), gap_micros
    ).otherwise(0)
    odometer = _as_double("odometer_km")
    sort_key = when(odometer.isNotNull(), struct(*READING_ORDER))
    return lagged.groupBy("vehicle_id").agg(
        (zeroifnull(F.sum(speed * counted_micros)) / to_micros(HOUR)).alias(
            "distance_km"
        ),
        (F.sum(counted_micros) / 1e6).alias("counted_seconds"),
        count_if(gap_micros > to_micros(max_gap)).alias("long_gaps"),
        (max_by(odometer, sort_key) - min_by(odometer, sort_key)).alias(
            "odometer_distance_km"
        ),
    )


def fuel_consumption(
    readings: DataFrame, refuel_rise_pct: float = REFUEL_RISE_PCT
) -> DataFrame:
    """Compute each vehicle's fuel consumption per 100 km, excluding refuelling intervals."""
    valid_readings = readings.where(isnotnull("odometer_km") & _has_plausible_fuel())
    lagged = (
        build_reading_timeline(valid_readings, "fuel_pct", "odometer_km")
        .previous(earlier_fuel="fuel_pct", earlier_odometer="odometer_km")
        .where("earlier_fuel IS NOT NULL")
        .frame()
    )
    fuel_delta = _fuel_rise()
    odometer_delta = _as_double("odometer_km") - col("earlier_odometer")
    is_refuel = fuel_delta > refuel_rise_pct
    totals = lagged.groupBy("vehicle_id").agg(
        count_if(is_refuel).alias("refuel_count"),
        F.sum(when(is_refuel, 0).otherwise(-fuel_delta)).alias("fuel_used_pct"),
        F.sum(when(is_refuel, 0).otherwise(odometer_delta)).alias("distance_km"),
    )
    consumption_rate = expr(
        "IF(distance_km >= 1, 100 * fuel_used_pct / distance_km, NULL)"
    )
    return totals.withColumn("pct_per_100km", consumption_rate)


def fuel_runout_forecast(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    refuel_rise_pct: float = REFUEL_RISE_PCT,
    min_readings: int = 10,
    min_span: timedelta = MINUTE,
    min_burn_pct_per_hour: float = 0.1,
) -> DataFrame:
    """Forecast hours until the low-fuel alert by linear regression of fuel level since the last refuel.

    Readings from clocks that run ahead, or over a day behind, are excluded as they would bias the fit.
    """
    valid_readings = filter_plausible_event_times(readings).where(_has_plausible_fuel())
    since_refuel = (
        build_reading_timeline(valid_readings, "fuel_pct")
        .previous(earlier_fuel="fuel_pct")
        .following(refuels_later=when(_fuel_rise() > refuel_rise_pct, True))
        .where("refuels_later IS NULL")
        .frame()
    )
    event_micros = unix_micros("event_time")
    slope = regr_slope("fuel_pct", event_micros)
    # Average as decimal: summing epoch microseconds as doubles would lose precision.
    micros_since_mean = (
        F.max(event_micros) - avg(event_micros.cast("decimal(18)"))
    ).cast("double")
    fits = since_refuel.groupBy("vehicle_id").agg(
        count("*").alias("reading_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        (-slope * to_micros(HOUR)).alias("burn_pct_per_hour"),
        (avg("fuel_pct") + slope * micros_since_mean).alias("fitted_fuel_pct"),
    )
    burn_rate = col("burn_pct_per_hour")
    hours_left = (col("fitted_fuel_pct") - thresholds.low_fuel_pct) / burn_rate
    return (
        fits.where(col("reading_count") >= min_readings)
        .where(micros_between("first_time", "last_time") >= to_micros(min_span))
        .where(burn_rate > min_burn_pct_per_hour)
        .withColumn("hours_to_alert", greatest(hours_left, lit(0.0)))
        .drop("first_time")
    )


def _as_double(sensor: str) -> Column:
    """Cast a float sensor column to double so that differences between its values are exact."""
    return col(sensor).cast("double")


def _fuel_rise() -> Column:
    return _as_double("fuel_pct") - col("earlier_fuel")


def _has_plausible_fuel() -> Column:
    return col("fuel_pct").between(*FUEL_RANGE_PCT)
