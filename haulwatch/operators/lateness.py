"""Late-arriving readings: measure data loss and backfill the affected windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from haulwatch.config import MINUTE, LabelStrategy
from haulwatch.functions.times import floor_time, seconds_between, shift_time, within
from haulwatch.operators.joins import lookup_join, null_safe_join
from haulwatch.operators.selection import drop_future_readings
from haulwatch.operators.timeline import Timeline
from haulwatch.operators.windows import (
    group_by_window,
    enrich_window_stats,
    flatten_window,
    window_stats,
)
from haulwatch.schemas import MESSAGE_ID, WINDOW_ID
from haulwatch.sources.workspace import materialized

ALLOWED_LATENESS_CANDIDATES_S = (0, 30, 60, 120, 300, 900, 1800)


def filter_on_time_readings(
    readings: DataFrame,
    window_size: timedelta = MINUTE,
    allowed_lateness: timedelta = MINUTE,
) -> DataFrame:
    """Return the readings enqueued in Kafka before their window closed."""
    window_start = floor_time("event_time", window_size)
    return readings.where(
        within(window_start, "kafka_enqueue_time", window_size + allowed_lateness)
    )


def repair_windows(
    silver: DataFrame,
    readings: DataFrame,
    vehicles: DataFrame,
    window_size: timedelta = MINUTE,
    label_strategy: LabelStrategy = "last",
) -> DataFrame:
    """Return `silver` with missing or incomplete windows recomputed from `readings`.

    Windows are fully recomputed rather than updated incrementally, so the repair is idempotent.
    """
    # A struct join key makes the route comparison null-safe.
    window_key = struct(*WINDOW_ID)
    keyed_silver = silver.withColumn("key", window_key)
    timestamped = readings.where("event_time IS NOT NULL")
    windowed = timestamped.withColumn(
        "window_start", floor_time("event_time", window_size)
    ).withColumn("key", window_key)
    window_counts = windowed.groupBy("key").count().join(keyed_silver, "key", "left")
    stale_keys = materialized(
        window_counts.where("count > zeroifnull(event_count)").select("key")
    )
    stats = window_stats(
        lookup_join(windowed, stale_keys, ["key"], MESSAGE_ID, "left_semi"),
        window_size,
        label_strategy,
    )
    return enrich_window_stats(stats, vehicles).unionByName(
        keyed_silver.join(stale_keys, "key", "left_anti").drop("key")
    )


def build_repair_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare windows before and after a repair, adding `late_events` and `outcome` to `after`."""
    previous_counts = before.select(*WINDOW_ID, col("event_count").alias("earlier"))
    late_events = col("event_count") - zeroifnull("earlier")
    outcome = (
        when(isnull("earlier"), "inserted")
        .when(late_events > 0, "updated")
        .otherwise("kept")
    )
    joined = null_safe_join(after, previous_counts, WINDOW_ID, "left")
    return joined.withColumns({"late_events": late_events, "outcome": outcome}).drop(
        "earlier"
    )


def count_dropped_readings(
    readings: DataFrame,
    emitted: DataFrame,
    watermark: Column,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Count the readings a stream aggregated and dropped in each closed window.

    `emitted` is the stream's output. If a window is missing from it, all of that window's readings
    count as dropped.
    """
    received_counts = flatten_window(
        group_by_window(readings, window_size).agg(count("*").alias("received"))
    )
    closed_windows = received_counts.where(col("window_end") <= watermark)
    emitted_stats = emitted.select(*WINDOW_ID, "event_count", "avg_speed_kmh")
    return null_safe_join(closed_windows, emitted_stats, WINDOW_ID, "left").select(
        *WINDOW_ID,
        zeroifnull("event_count").alias("event_count"),
        (col("received") - zeroifnull("event_count")).alias("dropped_count"),
        "avg_speed_kmh",
    )


def late_arrival_profile(
    readings: DataFrame,
    allowed_lateness_s: Sequence[int] = ALLOWED_LATENESS_CANDIDATES_S,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Count the readings a stream would have dropped for each allowed lateness value.

    Batches are replayed in ingestion order. A batch's watermark is the maximum event time of all
    earlier batches (`frontier`) minus the allowed lateness. A reading is dropped if its window
    ends at or before that watermark.
    """
    valid_readings = drop_future_readings(readings)
    batches = valid_readings.groupBy("ingestion_time").agg(
        F.max("event_time").alias("newest")
    )
    timeline = Timeline.of(batches, [], ["ingestion_time"])
    prior_max_times = timeline.max_before(frontier="newest").frame().drop("newest")

    lateness_s = seconds_between(
        shift_time(floor_time("event_time", window_size), window_size), "frontier"
    )
    loss_columns = {seconds: f"lost_{seconds}" for seconds in allowed_lateness_s}
    per_vehicle = (
        lookup_join(
            valid_readings, prior_max_times, ["ingestion_time"], spread_by=MESSAGE_ID
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("kept"),
            *(
                count_if(lateness_s >= seconds).alias(column)
                for seconds, column in loss_columns.items()
            ),
        )
    )
    profile = (
        struct(
            lit(seconds).alias("allowance_s"),
            zeroifnull(F.sum(column)).alias("lost_readings"),
            count_if(col(column) > 0).alias("affected_vehicles"),
            (F.sum(column) / F.sum("kept")).alias("lost_share"),
        )
        for seconds, column in loss_columns.items()
    )
    return per_vehicle.agg(array(*profile).alias("profile")).select(inline("profile"))
