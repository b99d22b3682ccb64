"""SLA compliance and risk by route and driver. A window meets the SLA if it has no anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    window,
    zeroifnull,
)

from haulwatch.config import DEFAULT_THRESHOLDS, HOUR, MINUTE, Thresholds
from haulwatch.functions.conditions import first_match
from haulwatch.functions.numbers import rounded_percentage
from haulwatch.functions.rules import exceeds_rated_speed
from haulwatch.functions.times import to_interval_string, floor_time
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.operators.selection import distinct_windows
from haulwatch.operators.timeline import Timeline
from haulwatch.operators.windows import group_by_window, get_window_aggs
from haulwatch.sources.workspace import materialized

WINDOW_COUNT_COLUMNS = ("total_windows", "anomaly_windows")

# Speed buckets and their exclusive upper bounds, as a percentage of rated max speed.
SPEED_BUCKETS = {"0-60%": 60, "60-80%": 80, "80-100%": 100, "100-115%": 115}
BREACH_BUCKET = "115%+ BREACH"


def compute_compliance(grouped_windows: GroupedData) -> DataFrame:
    """Compute each group's total and anomalous window counts and its anomaly-free percentage."""
    compliant_count = count_if(col("anomaly_event_count") == 0)
    return grouped_windows.agg(
        *_window_count_aggs(),
        rounded_percentage(compliant_count, count("*")).alias("sla_pct"),
    )


def route_sla(windows: DataFrame) -> DataFrame:
    """Compute SLA compliance per route name. Unregistered vehicles are grouped under a null name."""
    return compute_compliance(windows.groupBy("route_name"))


def compute_rolling_route_sla(
    windows: DataFrame, span: timedelta = HOUR, step: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute SLA compliance per route over a trailing window of length `span`, sliding by `step`.

    Counts are pre-aggregated per step, so only those are replicated across overlapping windows.
    """
    if span % step:
        raise ValueError("span must be a whole number of steps")
    return (
        windows.groupBy(
            "route_name", floor_time("window_start", step).alias("step_start")
        )
        .agg(*_window_count_aggs())
        .groupBy(
            "route_name",
            window("step_start", to_interval_string(span), to_interval_string(step)),
        )
        .agg(*_compliance_rollup_aggs())
        .select(
            "route_name",
            col("window.end").alias("as_of"),
            *WINDOW_COUNT_COLUMNS,
            "sla_pct",
        )
    )


def compute_route_sla_from_readings(
    readings: DataFrame, vehicles: DataFrame, size: timedelta = MINUTE
) -> DataFrame:
    """Compute hourly SLA compliance per assigned route from all readings, including late arrivals."""
    per_vehicle = (
        group_by_window(readings, size)
        .agg(*get_window_aggs("anomaly_event_count"))
        .groupBy("vehicle_id", floor_time("window.start", HOUR).alias("hour_start"))
        .agg(*_window_count_aggs())
    )
    return (
        with_vehicle_attributes(per_vehicle, vehicles, ["route_name"], spread_by=())
        .groupBy("route_name", "hour_start")
        .agg(count("*").alias("vehicle_count"), *_compliance_rollup_aggs())
    )


def speed_histogram(windows: DataFrame) -> DataFrame:
    """Count windows per speed bucket. Null speeds go in the breach bucket and its `unknown_count`."""
    speed_pct = col("speed_pct_of_max")
    buckets = [
        (speed_pct < upper_bound, name) for name, upper_bound in SPEED_BUCKETS.items()
    ]
    return (
        windows.groupBy(first_match(buckets, BREACH_BUCKET).alias("speed_bucket"))
        .agg(
            count("*").alias("window_count"),
            count_if(speed_pct.isNull()).alias("unknown_count"),
        )
        .orderBy("speed_bucket")
    )


def route_risk(windows: DataFrame) -> DataFrame:
    """Rank routes by the fraction of their readings that are anomalous, highest first."""
    totals = windows.groupBy("route_name").agg(
        F.sum("event_count").alias("total_events"),
        F.sum("anomaly_event_count").alias("anomaly_events"),
    )
    rates = totals.withColumn(
        "anomaly_rate", try_divide("anomaly_events", "total_events")
    )
    return _with_dense_rank_desc(
        rates, col("anomaly_rate"), "risk_rank", member="route_name"
    )


def driver_scorecard(
    windows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank drivers per depot by the ratio of observed anomalies to those expected on their routes."""
    driver_key = ("home_depot", "driver_name")
    is_speeding = exceeds_rated_speed("max_speed_kmh", thresholds.speed_breach_pct)
    # Wrapping `route_id` in a struct makes the join null-safe, so null routes also get a rate.
    exposure = materialized(
        distinct_windows(
            windows,
            *driver_key,
            "event_count",
            "anomaly_event_count",
            speeding=is_speeding,
        )
        .groupBy(*driver_key, struct("route_id").alias("route"))
        .agg(
            count("*").alias("windows"),
            count_if("speeding").alias("speeding"),
            F.sum("event_count").alias("events"),
            F.sum("anomaly_event_count").alias("anomalies"),
        )
    )
    anomaly_rate = zeroifnull(try_divide(F.sum("anomalies"), F.sum("events")))
    route_rates = materialized(
        exposure.groupBy("route").agg(anomaly_rate.alias("route_rate"))
    )
    scores = (
        lookup_join(
            exposure.where("driver_name IS NOT NULL"),
            route_rates,
            ["route"],
            spread_by=driver_key,
        )
        .groupBy(*driver_key)
        .agg(
            F.sum("windows").alias("window_count"),
            F.sum("speeding").alias("speeding_windows"),
            F.sum("anomalies").alias("anomaly_events"),
            F.sum(col("events") * col("route_rate")).alias("expected_anomalies"),
        )
        .withColumn("risk_ratio", try_divide("anomaly_events", "expected_anomalies"))
    )
    # Round so that floating-point summation order does not give tied drivers different ranks.
    rounded_ratio = F.round("risk_ratio", 6)
    return _with_dense_rank_desc(
        scores, rounded_ratio, "depot_rank", "driver_name", per=["home_depot"]
    )


def _window_count_aggs() -> list[Column]:
    return [
        count("*").alias("total_windows"),
        count_if(col("anomaly_event_count") > 0).alias("anomaly_windows"),
    ]


def _compliance_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up existing window counts into the `compute_compliance` columns."""
    total, anomalous = map(F.sum, WINDOW_COUNT_COLUMNS)
    return [
        total.alias("total_windows"),
        anomalous.alias("anomaly_windows"),
        rounded_percentage(total - anomalous, total).alias("sla_pct"),
    ]


def _with_dense_rank_desc(
    df: DataFrame, score: Column, rank_col: str, member: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add each `member`'s dense rank by descending `score` within its `per` group (nulls last)."""
    with_sort_key = df.withColumn("_order", coalesce(0.0 - score, lit(float("inf"))))
    timeline = Timeline.of(with_sort_key, per, ["_order", member])
    ranked = timeline.dense_rank("_order", rank_col).frame()
    return ranked.withColumn(rank_col, col(rank_col).cast("int")).drop("_order")
