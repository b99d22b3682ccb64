"""Data quality checks and cleaning for stored readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from haulwatch.config import FUEL_RANGE_PCT, MAX_CLOCK_LAG, MAX_CLOCK_LEAD
from haulwatch.functions import alias_columns
from haulwatch.functions.conditions import any_of
from haulwatch.functions.numbers import clamp
from haulwatch.functions.rules import valid_rated_speed
from haulwatch.functions.severity import is_anomaly
from haulwatch.functions.times import seconds_between
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.rules import with_limits
from haulwatch.operators.selection import first_per_key, build_reading_timeline
from haulwatch.schemas import MESSAGE_ID

# Normal engine operating temperature range.
ENGINE_TEMP_RANGE_C = (60, 95)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest enqueued and counting occurrences in `copies`.

    The deduplication key is vehicle ID and event time. If the event time is null, the Kafka
    partition and offset are used in its place.
    """
    keyed = readings.withColumn(
        "_untimed", when(isnull("event_time"), struct(*MESSAGE_ID))
    )
    deduplicated = first_per_key(
        keyed,
        keys=("event_time", "vehicle_id", "_untimed"),
        order=("kafka_enqueue_time", *MESSAGE_ID),
        count_as="copies",
    )
    return deduplicated.selectExpr(*readings.columns, "copies")


def clamp_readings(
    readings: DataFrame,
    vehicles: DataFrame,
    routes: DataFrame,
    fuel_range: tuple[float, float] = FUEL_RANGE_PCT,
    temp_range: tuple[float, float] = ENGINE_TEMP_RANGE_C,
) -> DataFrame:
    """Clamp position and sensor values to valid ranges. For display only, as it hides anomalies."""
    sensor_ranges = {
        "speed_kmh": (0, valid_rated_speed()),
        "fuel_pct": fuel_range,
        "engine_temp_c": temp_range,
    }
    clamped = {
        axis: clamp(axis, col(f"{axis}_min"), col(f"{axis}_max"))
        for axis in ("lat", "lon")
    }
    for sensor, (low, high) in sensor_ranges.items():
        clamped[sensor] = clamp(sensor, lit(low).cast("float"), lit(high).cast("float"))
    clamped_count = sum(
        (~equal_null(name, value)).cast("int") for name, value in clamped.items()
    )
    return with_limits(readings, vehicles, routes).select(
        *MESSAGE_ID,
        "vehicle_id",
        "event_time",
        *alias_columns(**clamped, clamped_count=clamped_count),
    )


def sequence_violations(readings: DataFrame) -> DataFrame:
    """Find readings where the odometer decreased or fuel increased since the last non-null value."""
    checks = {
        "odometer_fell": (
            "odometer_km",
            expr("odometer_km < last_odometer_km.odometer_km"),
        ),
        "fuel_rose": ("fuel_pct", expr("fuel_pct > last_fuel_pct.fuel_pct")),
    }
    last_known, findings = {}, []
    for violation, (sensor, is_violated) in checks.items():
        last_known[f"last_{sensor}"] = when(
            isnotnull(sensor), struct("event_time", sensor)
        )
        finding = struct(
            lit(violation).alias("violation"),
            "vehicle_id",
            "event_time",
            col(sensor).alias("current_value"),
            col(f"last_{sensor}.event_time").alias("previous_time"),
            col(f"last_{sensor}.{sensor}").alias("previous_value"),
        )
        findings.append(when(is_violated, finding))
    return (
        build_reading_timeline(readings, "odometer_km", "fuel_pct")
        .previous(**last_known)
        .where(any_of(is_violated for _, is_violated in checks.values()))
        .frame()
        .select(*MESSAGE_ID, inline(array_compact(array(*findings))))
    )


def find_assignment_violations(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Find reported (vehicle, route) pairs missing from the vehicle register, with the reason."""
    aggregations = {
        "reading_count": count("*"),
        "first_seen": F.min("event_time"),
        "last_seen": F.max("event_time"),
    }
    reported = readings.groupBy("vehicle_id", "route_id").agg(
        *alias_columns(**aggregations)
    )
    assigned = vehicles.selectExpr(
        "vehicle_id", "route_id AS assigned_route_id", "true AS listed"
    )
    return (
        lookup_join(reported, assigned, ["vehicle_id"])
        .where("listed IS NULL OR route_id IS DISTINCT FROM assigned_route_id")
        .withColumn(
            "reason", when(col("listed"), "wrong_route").otherwise("unknown_vehicle")
        )
        .select("vehicle_id", "route_id", "reason", "assigned_route_id", *aggregations)
    )


def compute_anomaly_distribution(readings: DataFrame) -> DataFrame:
    """Compute each anomaly type's share of all anomalies, and the overall anomaly rate."""
    is_anomalous = is_anomaly("event_type")
    totals = struct(
        count_if(is_anomalous).alias("anomalies"), count("*").alias("readings")
    )
    return (
        readings.where(is_anomalous)
        .groupBy("event_type")
        .agg(count("*").alias("event_count"))
        .withColumn("totals", readings.agg(totals).scalar())
        .selectExpr(
            "event_type",
            "event_count",
            "event_count / totals.anomalies AS anomaly_share",
            "totals.anomalies / totals.readings AS overall_anomaly_rate",
        )
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Report bronze and silver counts alongside the gold alert status for each vehicle in bronze."""
    bronze_counts = bronze.groupBy("vehicle_id").agg(count("*").alias("bronze_rows"))
    silver_counts = silver.groupBy("vehicle_id").agg(
        count("*").alias("silver_windows"), F.sum("event_count").alias("silver_events")
    )
    return (
        bronze_counts.join(silver_counts, "vehicle_id", "left")
        .join(
            gold.select("vehicle_id", "window_end", "alert_status"),
            "vehicle_id",
            "left",
        )
        .fillna(0, ["silver_windows", "silver_events"])
    )


def audit_clock_skew(
    readings: DataFrame,
    max_lead: timedelta = MAX_CLOCK_LEAD,
    max_lag: timedelta = MAX_CLOCK_LAG,
) -> DataFrame:
    """Find vehicles with event times that are null or too far from the Kafka enqueue time."""
    lead_s = seconds_between("kafka_enqueue_time", "event_time")
    per_vehicle = readings.groupBy("vehicle_id").agg(
        count("*").alias("reading_count"),
        count_if(lead_s.isNull()).alias("untimed_count"),
        count_if(lead_s > max_lead.total_seconds()).alias("ahead_count"),
        count_if(-lead_s > max_lag.total_seconds()).alias("behind_count"),
        F.max(lead_s).alias("max_lead_s"),
    )
    return per_vehicle.where("untimed_count + ahead_count + behind_count > 0")
