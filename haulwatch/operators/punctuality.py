"""On-time delivery metrics, including the advance warning given by telemetry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from haulwatch.functions.severity import is_anomaly
from haulwatch.functions.times import micros_between, seconds_between
from haulwatch.operators.timeline import Timeline


def delivery_punctuality(
    deliveries: DataFrame, readings: DataFrame, now: Column
) -> DataFrame:
    """Aggregate delay and warning lead time by route and outcome for deliveries due by `now`."""
    arrived_at, promised_at, warned_at = map(
        col, ("arrived_at", "promised_at", "warned_at")
    )
    outcome = when(arrived_at <= promised_at, "on_time").when(arrived_at <= now, "late")
    due_deliveries = deliveries.where(promised_at <= now).withColumns(
        {
            "outcome": outcome.otherwise("overdue"),
            "delay_s": seconds_between(promised_at, least(arrived_at, now)),
        }
    )
    lead_time_s = when(
        warned_at < least(promised_at, arrived_at),
        seconds_between(warned_at, promised_at),
    )
    route_total = F.sum(count("*")).over(Window.partitionBy("route_id"))
    return (
        with_first_warning(due_deliveries, readings)
        .groupBy("route_id", "outcome")
        .agg(
            count("*").alias("delivery_count"),
            (count("*") / route_total).alias("route_share"),
            avg("delay_s").alias("avg_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            count(lead_time_s).alias("warned_count"),
            avg(lead_time_s).alias("avg_notice_s"),
        )
    )


def sweep_margins(
    deliveries: DataFrame, margins_pct: Sequence[int] = (0, 10, 25, 50, 100)
) -> DataFrame:
    """Compute the on-time rate per route with each margin added to the promised duration.

    Only deliveries whose arrival and promised times are both after departure are included.
    """
    end_columns = "arrived_at", "promised_at"
    actual_duration, promised_duration = (
        micros_between("departed_at", end).cast("decimal(19)") for end in end_columns
    )
    is_on_time = 100 * actual_duration <= (100 + col("margin_pct")) * promised_duration
    return (
        deliveries.where("arrived_at > departed_at AND promised_at > departed_at")
        .withColumn("margin_pct", explode(lit(list(margins_pct))))
        .groupBy("route_id", "margin_pct")
        .agg(
            count("*").alias("delivery_count"),
            avg(is_on_time.cast("int")).alias("kept_share"),
        )
    )


def with_first_warning(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `warned_at`: the earliest ingestion time of the vehicle's anomalies since departure.

    Anomalies and departures are unioned and scanned in reverse chronological order. A join would
    explode on high-volume vehicles, pairing each of their deliveries with all of their readings.
    """
    warnings = (
        readings.where(is_anomaly("event_type") & isnotnull("event_time"))
        .groupBy("vehicle_id", (-unix_micros("event_time")).alias("backwards"))
        .agg((-unix_micros(F.min("ingestion_time"))).alias("earliness"))
    )
    departures = deliveries.select(
        "vehicle_id",
        (-unix_micros("departed_at")).alias("backwards"),
        "delivery_id",
        struct("*").alias("delivery"),
    )
    # Nulls sort first, so a warning precedes a departure with the same timestamp, and a delivery
    # with a null departure time gets no warning.
    events = warnings.unionByName(departures, allowMissingColumns=True)
    timeline = Timeline.of(events, ["vehicle_id"], ["backwards", "delivery_id"])
    delivery_rows = (
        timeline.max_before(earliest="earliness").frame().where("delivery IS NOT NULL")
    )
    return delivery_rows.select(
        "delivery.*", timestamp_micros(-col("earliest")).alias("warned_at")
    )
