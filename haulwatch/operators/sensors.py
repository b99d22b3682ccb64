"""Sensor percentiles, engine temperature baselines and pre-overheat analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from haulwatch.config import DEFAULT_THRESHOLDS, Thresholds
from haulwatch.functions import alias_columns
from haulwatch.functions.rules import is_above_limit
from haulwatch.functions.times import period_index, shift_time, within
from haulwatch.operators.clipping import ClipRule, sigma_clip
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.operators.selection import distinct_readings
from haulwatch.operators.sketches import (
    estimated_percentiles,
    group_with_salt,
    quantile_sketch_agg,
)
from haulwatch.schemas import MESSAGE_ID
from haulwatch.sources.workspace import materialized

SENSORS = ("speed_kmh", "engine_temp_c", "fuel_pct")


def estimate_sensor_percentiles(
    readings: DataFrame, vehicles: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute each sensor's exact min and max and approximate percentiles per vehicle type."""

    def partial_agg(sensor: str) -> Column:
        exact_aggs = alias_columns(
            count=count(sensor), low=F.min(sensor), high=F.max(sensor)
        )
        return struct(*exact_aggs, quantile_sketch_agg(sensor).alias("sketch")).alias(
            sensor
        )

    def final_agg(sensor: str) -> Column:
        return struct(
            lit(sensor).alias("sensor"),
            F.sum(f"{sensor}.count").alias("value_count"),
            F.min(f"{sensor}.low").cast("double").alias("min_value"),
            *estimated_percentiles(
                f"{sensor}.sketch", p05=0.05, p50=0.5, p95=0.95, p99=0.99
            ),
            F.max(f"{sensor}.high").cast("double").alias("max_value"),
        )

    return (
        group_with_salt(
            with_vehicle_attributes(readings, vehicles, ["vehicle_type"]),
            "vehicle_type",
        )
        .agg(*map(partial_agg, sensors))
        .groupBy("vehicle_type")
        .agg(array(*map(final_agg, sensors)).alias("spreads"))
        .select("vehicle_type", inline("spreads"))
        .where("value_count > 0")
    )


def compute_engine_temp_baseline(
    readings: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute each vehicle's mean engine temperature and upper limit after sigma-clipping outliers."""
    temp_readings = readings.where("engine_temp_c IS NOT NULL")
    deduped = distinct_readings(temp_readings, "vehicle_id", "engine_temp_c")
    return sigma_clip(
        deduped, "vehicle_id", "engine_temp_c", ClipRule(num_stddevs)
    ).select(
        "vehicle_id",
        col("initial_count").alias("reading_count"),
        "kept_count",
        col("passes_used").alias("rounds_used"),
        col("mean").alias("mean_temp_c"),
        (col("mean") + col("deviation") * num_stddevs).alias("upper_limit_c"),
    )


def overheat_lead_up(
    readings: DataFrame,
    lookback: timedelta = timedelta(minutes=5),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarise a vehicle's readings in the `lookback` interval before each overheat onset.

    An onset has no critical reading in its lookback interval. With time bucketed into periods of
    length `lookback`, each period therefore has at most one onset, and a reading can only match the
    onset in its own period or the next. This turns the range join into an equi-join with at most
    two matches per reading.
    """
    event_time = col("event_time")
    onset_time = col("onset_time")
    bucketed = readings.where(event_time.isNotNull()).withColumn(
        "period", period_index(event_time, lookback)
    )
    onsets = _find_overheat_onsets(
        bucketed.where(is_above_limit("engine_temp_c", thresholds.critical_temp_c)),
        lookback,
    )
    onset_lookup = materialized(
        onsets.withColumn("period", expr("explode(array(period - 1, period))"))
    )

    # Include the onset reading itself so that onsets with no prior readings survive the join.
    matched = lookup_join(
        bucketed, onset_lookup, ["vehicle_id", "period"], MESSAGE_ID, "inner"
    ).where(event_time.between(shift_time(onset_time, -lookback), onset_time))
    onset_key = ("vehicle_id", "onset_time", "onset_temp_c")
    is_prior = event_time < onset_time
    is_warning = is_prior & is_above_limit("engine_temp_c", thresholds.warning_temp_c)
    return (
        distinct_readings(
            matched, *onset_key, "event_time", "speed_kmh", "engine_temp_c"
        )
        .groupBy(*onset_key)
        .agg(
            count_if(is_prior).alias("prior_readings"),
            avg(when(is_prior, col("speed_kmh"))).alias("prior_avg_speed_kmh"),
            avg(when(is_prior, col("engine_temp_c"))).alias("prior_avg_temp_c"),
            F.min(when(is_warning, event_time)).alias("first_warning_time"),
        )
    )


def _find_overheat_onsets(
    critical_readings: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each period's first critical reading, unless the previous period has one within `lookback`."""
    earliest_then_hottest = struct("event_time", -col("engine_temp_c"))
    candidates = critical_readings.groupBy("vehicle_id", "period").agg(
        F.min("event_time").alias("onset_time"),
        min_by("engine_temp_c", earliest_then_hottest).alias("onset_temp_c"),
    )
    previous_periods = critical_readings.groupBy(
        "vehicle_id", (col("period") + 1).alias("period")
    ).agg(F.max("event_time").alias("last_critical"))
    return (
        candidates.join(previous_periods, ["vehicle_id", "period"], "left")
        .where(
            isnull("last_critical") | ~within("last_critical", "onset_time", lookback)
        )
        .drop("last_critical")
    )
