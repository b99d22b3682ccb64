"""Rule-based alerts derived from sensor values, independent of the device-reported label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, when

from haulwatch.config import DEFAULT_THRESHOLDS, MINUTE, Thresholds
from haulwatch.functions import alias_columns
from haulwatch.functions.conditions import first_match
from haulwatch.functions.rules import (
    is_above_limit,
    axis_excess_degrees,
    is_below_limit,
    is_outside_bbox,
    exceeds_rated_speed,
    rule_label,
)
from haulwatch.functions.severity import (
    NORMAL_LABEL,
    NORMAL_SEVERITY,
    label_to_severity,
)
from haulwatch.functions.times import floor_time
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.schemas import INT, MESSAGE_ID, STRING, WINDOW_ID, schema_of
from haulwatch.session import create_local_df

READING_COLUMNS = (*MESSAGE_ID, "vehicle_id", "route_id", "event_time")

CANDIDATE_THRESHOLD_SCHEMA = schema_of(candidate=INT, alert_type=STRING, threshold=INT)


def with_route_bounds(
    readings: DataFrame, routes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each reading to the bounding box of its reported route."""
    return lookup_join(readings, routes, ["route_id"], MESSAGE_ID, how)


def with_limits(
    readings: DataFrame, vehicles: DataFrame, routes: DataFrame
) -> DataFrame:
    """Add the vehicle's rated max speed and the route's bounding box for rule evaluation."""
    return with_route_bounds(
        with_vehicle_attributes(readings, vehicles, ["rated_max_speed"]), routes
    )


def detect_alerts(
    readings: DataFrame,
    vehicles: DataFrame,
    routes: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one alert per reading that matches a rule. Stateless, so it also supports streaming."""
    return (
        with_limits(readings, vehicles, routes)
        .select(*READING_COLUMNS, rule_label(thresholds).alias("alert_type"))
        .where(col("alert_type") != NORMAL_LABEL)
        .withColumn("severity", label_to_severity("alert_type"))
    )


def grade_windows(
    windows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Grade each window CRITICAL, WARNING or NORMAL by the first rule its aggregates match."""
    rules = [
        (
            is_above_limit("max_engine_temp_c", thresholds.critical_temp_c),
            "CRITICAL",
            "engine_overheat",
        ),
        (
            is_below_limit("min_fuel_pct", thresholds.low_fuel_pct),
            "WARNING",
            "fuel_critical",
        ),
        (
            exceeds_rated_speed("max_speed_kmh", thresholds.speed_breach_pct),
            "WARNING",
            "speed_breach",
        ),
        (
            is_above_limit("max_engine_temp_c", thresholds.warning_temp_c),
            "WARNING",
            "engine_overheat",
        ),
        (
            col("anomaly_event_count") >= thresholds.multi_anomaly_count,
            "WARNING",
            "multi_anomaly",
        ),
    ]
    return windows.select(
        *WINDOW_ID,
        first_match(
            [(condition, grade) for condition, grade, _ in rules], NORMAL_SEVERITY
        ).alias("grade"),
        first_match(
            [(condition, label) for condition, _, label in rules], NORMAL_LABEL
        ).alias("graded_type"),
    )


def find_geofence_violations(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Return readings outside their route's bounding box, with the signed excess degrees per axis."""
    excess_cols = alias_columns(
        lat_excess=axis_excess_degrees("lat"), lon_excess=axis_excess_degrees("lon")
    )
    violations = with_route_bounds(readings, routes, "inner").where(is_outside_bbox())
    return violations.select(*READING_COLUMNS, "lat", "lon", *excess_cols)


def build_label_confusion_matrix(
    readings: DataFrame,
    vehicles: DataFrame,
    routes: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build a confusion matrix of device-reported labels against rule-derived labels."""
    label_total = F.sum("reading_count").over(Window.partitionBy("device_label"))
    return (
        with_limits(readings, vehicles, routes)
        .groupBy(
            *alias_columns(device_label="event_type", rule_label=rule_label(thresholds))
        )
        .agg(
            *alias_columns(
                reading_count=count("*"), vehicle_count=count_distinct("vehicle_id")
            )
        )
        .withColumn("label_share", col("reading_count") / label_total)
    )


def sweep_thresholds(
    readings: DataFrame,
    vehicles: DataFrame,
    temperatures_c: Sequence[int] = (95, 100, 110, 120),
    fuel_levels_pct: Sequence[int] = (5, 10, 15, 20),
    speeds_pct: Sequence[int] = (100, 110, 115, 125),
) -> DataFrame:
    """Count the readings, vehicle-minutes and vehicles that each candidate threshold would flag.

    All candidates are evaluated in a single scan. Matches are rolled up from minute to vehicle to
    fleet level, which avoids a distinct count.
    """
    rules = [
        *(
            ("engine_overheat", limit, is_above_limit("engine_temp_c", limit))
            for limit in temperatures_c
        ),
        *(
            ("fuel_critical", limit, is_below_limit("fuel_pct", limit))
            for limit in fuel_levels_pct
        ),
        *(
            ("speed_breach", limit, exceeds_rated_speed("speed_kmh", limit))
            for limit in speeds_pct
        ),
    ]
    candidates, match_exprs = [], []
    for candidate_id, (label, limit, condition) in enumerate(rules):
        candidates.append(
            {"candidate": candidate_id, "alert_type": label, "threshold": limit}
        )
        match_exprs.append(when(condition, candidate_id))
    totals = (
        with_vehicle_attributes(
            readings.where("event_time IS NOT NULL"), vehicles, ["rated_max_speed"]
        )
        .withColumn("minute", floor_time("event_time", MINUTE))
        .select("vehicle_id", "minute", explode(array(*match_exprs)).alias("candidate"))
        .where("candidate IS NOT NULL")
        .groupBy("candidate", "vehicle_id", "minute")
        .agg(count("*").alias("readings"))
        .groupBy("candidate", "vehicle_id")
        .agg(F.sum("readings").alias("readings"), count("*").alias("minutes"))
        .groupBy("candidate")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("minutes").alias("minute_count"),
            count("*").alias("vehicle_count"),
        )
    )
    candidates_df = create_local_df(
        readings.sparkSession, candidates, CANDIDATE_THRESHOLD_SCHEMA
    )
    return candidates_df.join(totals, "candidate", "left").drop("candidate").fillna(0)
