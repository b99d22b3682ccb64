"""Sessionization of vehicle history into alert episodes and off-route excursions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by, struct, when

from haulwatch.functions.rules import bbox_excess_degrees, has_position, is_outside_bbox
from haulwatch.functions.severity import is_open, severity_rank
from haulwatch.functions.times import seconds_between, within
from haulwatch.operators.rules import with_route_bounds
from haulwatch.operators.selection import build_reading_timeline, build_window_timeline
from haulwatch.schemas import READING_ORDER


def alert_episodes(windows: DataFrame) -> DataFrame:
    """Group a vehicle's consecutive alerting windows into episodes. Only NORMAL ends an episode."""
    columns = ("window_end", "alert_type", "severity", "anomaly_event_count")
    is_alerting = col("is_alerting")
    ranked_severity = struct(severity_rank("severity").alias("rank"), "severity")
    return (
        build_window_timeline(windows, *columns, is_alerting=is_open("severity"))
        .runs("is_alerting", "episode_no")
        .frame()
        .groupBy("vehicle_id", "episode_no")
        .agg(
            F.min("window_start").alias("opened_at"),
            min_by("alert_type", "window_start").alias("first_alert_type"),
            F.max(when(is_alerting, col("window_end"))).alias("last_open_end"),
            F.max(when(~is_alerting, col("window_start"))).alias("resolved_at"),
            count_if(is_alerting).alias("window_count"),
            F.sum(when(is_alerting, col("anomaly_event_count"))).alias(
                "anomaly_events"
            ),
            F.min(when(is_alerting, ranked_severity))["severity"].alias(
                "worst_severity"
            ),
        )
        .drop("episode_no")
    )


def resolution_times(
    windows: DataFrame, reopen_within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute episode counts, resolution times and reopen counts per depot and opening severity."""
    is_alerting = is_open("severity")
    start = col("window_start")
    episode_starts = (
        build_window_timeline(windows, "home_depot", "severity")
        .previous(before="severity")
        .where(is_alerting != is_open("before"))
        .following(
            resolved_at=when(~is_alerting, start), reopened_at=when(is_alerting, start)
        )
        .where(is_alerting)
        .frame()
    )
    resolution_s = seconds_between(start, "resolved_at")
    return episode_starts.groupBy("home_depot", "severity").agg(
        count("*").alias("episode_count"),
        count("resolved_at").alias("resolved_count"),
        count_if(within("resolved_at", "reopened_at", reopen_within)).alias(
            "reopened_count"
        ),
        avg(resolution_s).alias("avg_resolution_s"),
        F.max(resolution_s).alias("max_resolution_s"),
    )


def route_excursions(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per run of a vehicle's positions outside its reported route's bounding box."""
    with_bounds = with_route_bounds(readings.where(has_position()), routes, "inner")
    is_outside = col("is_outside")
    event_time = col("event_time")
    return (
        build_reading_timeline(
            with_bounds,
            "route_id",
            is_outside=is_outside_bbox(),
            excess_deg=bbox_excess_degrees(),
        )
        .runs("is_outside", "excursion_no")
        .frame()
        .groupBy("vehicle_id", "excursion_no")
        .agg(
            min_by("route_id", struct(*READING_ORDER)).alias("route_id"),
            F.min(event_time).alias("left_at"),
            F.max(when(is_outside, event_time)).alias("last_outside_at"),
            F.max(when(~is_outside, event_time)).alias("returned_at"),
            count_if(is_outside).alias("reading_count"),
            F.max("excess_deg").alias("max_excess_deg"),
        )
    )
