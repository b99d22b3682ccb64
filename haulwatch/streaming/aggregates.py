"""Streaming event-time aggregations. Each window is emitted once, when the watermark passes it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    timestamp_micros,
    unix_micros,
    when,
    window_time,
    xxhash64,
)

from haulwatch.config import MINUTE, StreamSettings
from haulwatch.functions.severity import label_to_severity
from haulwatch.functions.times import to_interval_string, shift_time
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.operators.selection import drop_future_readings
from haulwatch.operators.sla import compute_compliance
from haulwatch.operators.windows import group_by_window, flatten_window, get_window_aggs
from haulwatch.schemas import TIMESTAMP
from haulwatch.streaming.monitor import observe_watermark_shift

# An HLL sketch with 2**12 registers takes about 4 KB and has a standard error of 1.6 percent.
SKETCH_BITS = 12


def aggregate_with_watermark(
    readings: DataFrame,
    settings: StreamSettings,
    agg_fn: Callable[..., DataFrame],
    *args: object,
) -> DataFrame:
    """Apply the configured watermark, then return `agg_fn(readings, *args)`.

    Future-dated readings are dropped first so they cannot advance the watermark. Every timestamp
    column in the result must be an event time, because the time shift is reversed on all of them.
    """
    watermarked_df = (
        drop_future_readings(readings, settings.max_clock_lead)
        .withColumn("event_time", shift_time("event_time", settings.time_shift))
        .withWatermark("event_time", to_interval_string(settings.lateness))
    )
    result = observe_watermark_shift(agg_fn(watermarked_df, *args), settings.time_shift)
    timestamp_cols = [
        field.name for field in result.schema if field.dataType == TIMESTAMP
    ]
    return result.withColumns(
        {name: shift_time(name, -settings.time_shift) for name in timestamp_cols}
    )


def window_counts(readings: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Compute the reading count and average speed per vehicle, route and window."""
    return flatten_window(
        group_by_window(readings, size).agg(
            *get_window_aggs("event_count", "avg_speed_kmh")
        )
    )


def deduplicated_windows(readings: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Aggregate readings per vehicle and window, deduplicating on event time.

    Deduplication uses an aggregation instead of `dropDuplicates`. This combines duplicates before
    the shuffle and keeps a reading in state exactly as long as its window is open.

    Windows are keyed by `window_time`, which takes a quarter of the space of the start/end struct
    in every shuffled row and state row.
    """
    window = F.window("event_time", to_interval_string(size))
    event_micros = unix_micros("event_time")
    return (
        readings.select(
            "vehicle_id", "speed_kmh", window, event_micros.alias("instant")
        )
        .withColumn("window_time", window_time("window"))
        .drop("window")
        .groupBy("vehicle_id", "window_time", "instant")
        .agg(F.max("speed_kmh").alias("speed_kmh"))
        .groupBy("vehicle_id", "window_time")
        .agg(
            shift_time("window_time", timedelta(microseconds=1) - size).alias(
                "window_start"
            ),
            *get_window_aggs("event_count"),
            timestamp_micros(F.min("instant")).alias("first_event_time"),
            timestamp_micros(F.max("instant")).alias("last_event_time"),
            *get_window_aggs("avg_speed_kmh"),
        )
        .drop("window_time")
    )


def sliding_window_stats(
    readings: DataFrame,
    size: timedelta = timedelta(minutes=5),
    step: timedelta = MINUTE,
) -> DataFrame:
    """Compute per-vehicle statistics over windows of length `size` that slide by `step`."""
    windows = readings.groupBy(
        "vehicle_id",
        F.window("event_time", to_interval_string(size), to_interval_string(step)),
    )
    count_aggs = get_window_aggs("event_count", "anomaly_event_count")
    metric_aggs = get_window_aggs(
        "avg_speed_kmh", "max_speed_kmh", "max_engine_temp_c", "min_fuel_pct"
    )
    return flatten_window(windows.agg(*count_aggs, *metric_aggs))


def periodic_route_sla(
    readings: DataFrame,
    vehicles: DataFrame,
    size: timedelta = MINUTE,
    period: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute SLA compliance per assigned route and `period` from vehicle windows of `size`."""
    if period % size:
        raise ValueError("period must be a whole number of windows")
    windows = group_by_window(readings, size).agg(
        *get_window_aggs("anomaly_event_count")
    )
    enriched_df = with_vehicle_attributes(
        windows, vehicles, ["route_name"], spread_by=()
    )
    compliance_df = compute_compliance(
        enriched_df.groupBy(
            "route_name", F.window("window", to_interval_string(period))
        )
    )
    return _with_window_start_as(compliance_df, "period_start")


def severity_counts(readings: DataFrame) -> DataFrame:
    """Compute running totals per route and severity. With no window, late readings still count."""
    return readings.groupBy(
        "route_id", label_to_severity("event_type").alias("severity")
    ).agg(
        *get_window_aggs("event_count"),
        F.max("kafka_enqueue_time").alias("last_enqueue_time"),
    )


def compute_partition_activity(
    messages: DataFrame, size: timedelta = MINUTE, watermark_delay: timedelta = MINUTE
) -> DataFrame:
    """Count messages and estimate distinct keys per Kafka partition and enqueue-time window."""
    # Preserve null keys: the sketch ignores nulls, but the hash of a null is not null.
    key_hash = when(isnotnull("msg_key"), xxhash64("msg_key"))
    activity = (
        messages.withWatermark(
            "kafka_enqueue_time", to_interval_string(watermark_delay)
        )
        .groupBy(
            F.window("kafka_enqueue_time", to_interval_string(size)), "kafka_partition"
        )
        .agg(
            count("*").alias("message_count"),
            (count("*") / size.total_seconds()).alias("messages_per_second"),
            hll_sketch_estimate(hll_sketch_agg(key_hash, SKETCH_BITS)).alias(
                "active_vehicles"
            ),
        )
    )
    return _with_window_start_as(activity, "minute_start")


def _with_window_start_as(windowed_df: DataFrame, name: str) -> DataFrame:
    return windowed_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", name
    )
