"""Sessionize a watermarked stream of readings into trip summaries and inactivity alerts.

A session is emitted when the watermark passes the end of its gap. Readings from the rest of the
fleet advance the watermark, so the vehicle does not need to report again to close its session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window

from haulwatch.config import MAX_READING_GAP
from haulwatch.functions.times import to_interval_string, shift_time
from haulwatch.operators.windows import last_reading_agg, get_window_aggs


def trip_summaries(
    readings: DataFrame, max_pause: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Summarize each completed trip: a session of a vehicle's readings at most `max_pause` apart."""
    trips = _group_by_session(readings, max_pause).agg(
        F.min("event_time").alias("trip_start"),
        F.max("event_time").alias("trip_end"),
        *get_window_aggs("event_count", "anomaly_event_count"),
        *get_window_aggs("avg_speed_kmh", "max_engine_temp_c", "min_fuel_pct"),
    )
    return trips.drop("session_window")


def silence_alerts(
    readings: DataFrame, max_pause: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Emit an alert with the vehicle's last known position for each gap longer than `max_pause`."""
    sessions = _group_by_session(readings, max_pause)
    return sessions.agg(
        last_reading_agg("route_id", "lat", "lon").alias("last")
    ).select(
        "vehicle_id",
        col("last.event_time").alias("last_seen"),
        shift_time("last.event_time", max_pause).alias("alert_time"),
        "last.route_id",
        col("last.lat").alias("last_lat"),
        col("last.lon").alias("last_lon"),
    )


def _group_by_session(readings: DataFrame, max_pause: timedelta) -> GroupedData:
    return readings.groupBy(
        "vehicle_id", session_window("event_time", to_interval_string(max_pause))
    )
