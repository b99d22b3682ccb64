"""Event-time window aggregations per vehicle and route, for both batch and streaming."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    struct,
    try_divide,
    window,
)

from haulwatch import schemas
from haulwatch.config import MINUTE, LabelStrategy
from haulwatch.functions.numbers import round_half_up
from haulwatch.functions.severity import is_anomaly, label_to_severity, severity_rank
from haulwatch.functions.times import to_interval_string
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.schemas import READING_ORDER, WINDOW_ID

# Aggregates available to all window types. Sensor metrics ignore nulls; counts include those rows.
WINDOW_AGGS = {
    "avg_speed_kmh": lambda: avg("speed_kmh"),
    "max_speed_kmh": lambda: F.max("speed_kmh"),
    "avg_engine_temp_c": lambda: avg("engine_temp_c"),
    "max_engine_temp_c": lambda: F.max("engine_temp_c"),
    "min_fuel_pct": lambda: F.min("fuel_pct"),
    "event_count": lambda: count("*"),
    "anomaly_event_count": lambda: count_if(is_anomaly("event_type")),
}

VEHICLE_ATTRIBUTES = (
    "driver_name",
    "route_name",
    "vehicle_type",
    "rated_max_speed",
    "home_depot",
)


def get_window_aggs(*names: str) -> list[Column]:
    """Return the named aggregates from `WINDOW_AGGS`."""
    return [WINDOW_AGGS[name]().alias(name) for name in names]


def last_reading_agg(*columns: str) -> Column:
    """Return an aggregate for the time and `columns` of a group's last reading, preserving nulls."""
    return F.max(struct(*READING_ORDER, *columns))


def most_severe_reading_agg() -> Column:
    """Return an aggregate for the time and label of a group's most severe reading (latest if tied)."""
    severity_score = -severity_rank(label_to_severity("event_type"))
    return F.max(struct(severity_score.alias("gravity"), *READING_ORDER, "event_type"))


def group_by_window(readings: DataFrame, size: timedelta = MINUTE) -> GroupedData:
    """Group readings by tumbling window, vehicle and reported route, dropping null event times."""
    return readings.groupBy(
        "vehicle_id", "route_id", window("event_time", to_interval_string(size))
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end`, preserving column order."""
    columns = df.columns
    index = columns.index("window")
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return df.selectExpr(*columns[:index], *bounds, *columns[index + 1 :])


def window_stats(
    readings: DataFrame, size: timedelta = MINUTE, label_pick: LabelStrategy = "last"
) -> DataFrame:
    """Compute each window's aggregates, last position, and the label of its last or most severe reading."""
    last_reading = last_reading_agg("event_type", "lat", "lon")
    label_source = most_severe_reading_agg() if label_pick == "worst" else last_reading
    stats = group_by_window(readings, size).agg(
        *get_window_aggs(*WINDOW_AGGS),
        label_source["event_type"].alias("alert_type"),
        last_reading["lat"].alias("last_lat"),
        last_reading["lon"].alias("last_lon"),
    )
    return flatten_window(stats).withColumn("severity", label_to_severity("alert_type"))


def enrich_window_stats(
    stats: DataFrame, vehicles: DataFrame, now: Column | None = None
) -> DataFrame:
    """Build silver rows by enriching window stats with vehicle attributes and percent of rated speed.

    Joining after aggregation avoids skew: a high-volume device is already down to one row per window.
    """
    derived_cols = {
        "speed_pct_of_max": round_half_up(
            try_divide("avg_speed_kmh", "rated_max_speed") * 100
        ),
        "ingestion_time": current_timestamp() if now is None else now,
    }
    enriched = with_vehicle_attributes(
        stats, vehicles, VEHICLE_ATTRIBUTES, spread_by=()
    )
    return enriched.withColumns(derived_cols).selectExpr(*schemas.SILVER.names)


def masked_alerts(readings: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Return windows where the last reading masks an earlier, more severe one."""
    aggregated = group_by_window(readings, size).agg(
        last_reading_agg("event_type").alias("last"),
        most_severe_reading_agg().alias("worst"),
    )
    comparison = flatten_window(aggregated).select(
        *WINDOW_ID,
        col("last.event_type").alias("last_alert_type"),
        label_to_severity("last.event_type").alias("last_severity"),
        col("worst.event_type").alias("worst_alert_type"),
        label_to_severity("worst.event_type").alias("worst_severity"),
        col("worst.event_time").alias("worst_time"),
    )
    return comparison.where("last_severity != worst_severity")
