"""Operations dashboard queries: alert boards, KPIs, distributions and the fleet map."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from haulwatch.config import DEFAULT_THRESHOLDS, MAX_READING_GAP, Thresholds
from haulwatch.functions.numbers import percentage, round_half_up, rounded_percentage
from haulwatch.functions.rules import is_below_limit, has_position
from haulwatch.functions.severity import SEVERITY_ORDER, is_open, severity_rank
from haulwatch.functions.times import within
from haulwatch.operators.selection import (
    get_latest_windows,
    top_n,
    build_window_timeline,
    drop_future_readings,
)
from haulwatch.operators.timeline import Timeline
from haulwatch.schemas import READING_ORDER

IDENTITY_COLUMNS = ("vehicle_id", "driver_name", "route_name")
BOARD_COLUMNS = (*IDENTITY_COLUMNS, "alert_status", "severity", "alert_type")


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each layer's table."""
    counts = (
        df.agg(lit(layer).alias("layer"), count("*").alias("row_count"))
        for layer, df in layers.items()
    )
    return reduce(DataFrame.unionByName, counts)


def label_distribution(df: DataFrame, count_as: str) -> DataFrame:
    """Count rows per alert type and severity, most frequent first."""
    counts = df.groupBy("alert_type", "severity").agg(count("*").alias(count_as))
    return counts.orderBy(desc(count_as))


def alert_board(
    alerts: DataFrame, severity_order: Sequence[str] = SEVERITY_ORDER
) -> DataFrame:
    """Return each vehicle's alert with rounded measures, sorted by `severity_order`.

    The sort key includes `vehicle_id` so that a single severity can span multiple partitions.
    """
    return alerts.select(
        *BOARD_COLUMNS,
        round_half_up("avg_speed_kmh").alias("avg_speed"),
        round_half_up("avg_engine_temp_c").alias("engine_temp"),
        round_half_up("min_fuel_pct").alias("fuel_pct"),
        "last_updated_at",
        severity_rank("severity", severity_order).alias("severity_rank"),
    ).orderBy("severity_rank", "vehicle_id")


def alert_summary(alerts: DataFrame, severity_order: Sequence[str]) -> DataFrame:
    """Return the alert board without engine temperature and update time."""
    return alert_board(alerts, severity_order).drop("engine_temp", "last_updated_at")


def fleet_status(
    alerts: DataFrame, severity_order: Sequence[str] = ("CRITICAL", "WARNING")
) -> DataFrame:
    """Return alerts with rated speed, position and time raised, by severity then newest first."""
    return alerts.select(
        *BOARD_COLUMNS,
        round_half_up("avg_speed_kmh").alias("avg_speed_kmh"),
        col("rated_max_speed").alias("rated_max_kmh"),
        round_half_up("speed_pct_of_max").alias("speed_pct"),
        round_half_up("avg_engine_temp_c").alias("engine_temp_c"),
        round_half_up("min_fuel_pct").alias("fuel_pct"),
        "last_lat",
        "last_lon",
        "alert_raised_at",
        "last_updated_at",
        severity_rank("severity", severity_order).alias("severity_rank"),
    ).orderBy("severity_rank", desc_nulls_last("alert_raised_at"), "vehicle_id")


def recent_windows(windows: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent windows, breaking ties by vehicle and route."""
    order = [
        desc("window_start"),
        asc_nulls_last("vehicle_id"),
        asc_nulls_last("route_id"),
    ]
    return top_n(windows, order, limit).select(
        "row_rank",
        "vehicle_id",
        "driver_name",
        "window_start",
        "window_end",
        round_half_up("avg_speed_kmh").alias("avg_speed"),
        "alert_type",
        "severity",
        "event_count",
    )


def top_risk_vehicles(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top open alerts, ranked by severity and then by anomaly count."""
    order = [severity_rank("severity"), desc("anomaly_event_count"), asc("vehicle_id")]
    ranked = top_n(alerts.where("alert_status = 'OPEN'"), order, limit)
    return ranked.select(
        "row_rank", *IDENTITY_COLUMNS, "alert_type", "severity", "anomaly_event_count"
    )


def fuel_critical(
    alerts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return low-fuel vehicles regardless of alert state, lowest fuel level first."""
    position_columns = ("last_lat", "last_lon", "window_end")
    return (
        alerts.where(is_below_limit("min_fuel_pct", thresholds.low_fuel_pct))
        .select(
            *IDENTITY_COLUMNS,
            "home_depot",
            "min_fuel_pct",
            "alert_status",
            *position_columns,
        )
        .orderBy("min_fuel_pct", "vehicle_id")
    )


def fleet_kpis(alerts: DataFrame) -> DataFrame:
    """Compute fleet KPIs. The health score is the percentage of vehicles without an open alert."""
    is_alerting = col("alert_status") == "OPEN"
    return alerts.agg(
        count("*").alias("fleet_size"),
        count_if(is_alerting).alias("open_alerts"),
        count_if(is_alerting & _is_critical("severity")).alias("critical_alerts"),
    ).withColumn(
        "health_score", rounded_percentage(_healthy_vehicle_count(), "fleet_size")
    )


def severity_share(alerts: DataFrame) -> DataFrame:
    """Return the count and percentage of vehicles at each severity."""
    fleet_size = alerts.agg(count("*")).scalar()
    counts = alerts.groupBy("severity").agg(count("*").alias("vehicle_count"))
    return counts.withColumn("fleet_pct", percentage("vehicle_count", fleet_size))


def depot_health(
    windows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Roll up KPIs by depot and vehicle type. `grain` gives the level: type, depot or fleet."""
    kpis = {
        "fleet_size": count("*"),
        "open_alerts": count_if(is_open("severity")),
        "critical_alerts": count_if(_is_critical("severity")),
        "low_fuel": count_if(is_below_limit("min_fuel_pct", thresholds.low_fuel_pct)),
    }
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'type' WHEN 1 THEN 'depot' ELSE 'fleet' END"
    )
    return (
        get_latest_windows(
            windows, "home_depot", "vehicle_type", "severity", "min_fuel_pct"
        )
        .rollup("home_depot", "vehicle_type")
        .agg(grain.alias("grain"), *(kpi.alias(name) for name, kpi in kpis.items()))
        .select("grain", "home_depot", "vehicle_type", *kpis)
        .withColumn("health_score", percentage(_healthy_vehicle_count(), "fleet_size"))
    )


def alert_timeline(windows: DataFrame) -> DataFrame:
    """Compute fleet KPIs as of the end of each minute that has a window.

    Each window contributes a delta from its vehicle's previous state, and a running sum of the
    deltas gives the fleet totals. This avoids forward-filling vehicles across missing minutes.
    """
    states = (
        build_window_timeline(windows, "window_end", "severity")
        .previous(before="severity")
        .frame()
    )
    deltas = states.groupBy(col("window_end").alias("as_of")).agg(
        count_if(isnull("before")).alias("joined"),
        (count_if(is_open("severity")) - count_if(is_open("before"))).alias("opened"),
        (count_if(_is_critical("severity")) - count_if(_is_critical("before"))).alias(
            "worse"
        ),
    )
    kpis = {"fleet_size": "joined", "open_alerts": "opened", "critical_alerts": "worse"}
    totals = Timeline.of(deltas, [], ["as_of"]).running_sum(**kpis).frame()
    return totals.select(
        "as_of",
        *kpis,
        percentage(_healthy_vehicle_count(), "fleet_size").alias("health_score"),
    )


def fleet_map(
    readings: DataFrame,
    vehicles: DataFrame,
    now: Column,
    max_gap: timedelta = MAX_READING_GAP,
) -> DataFrame:
    """Return the last known position and signal state of each registered or reporting vehicle."""
    last_fix = F.max(when(has_position(), struct(*READING_ORDER, "lat", "lon")))
    last_positions = (
        drop_future_readings(readings)
        .groupBy("vehicle_id")
        .agg(F.max("event_time").alias("last_seen"), last_fix.alias("fix"))
    )
    register = vehicles.select("vehicle_id", "driver_name", lit(True).alias("listed"))
    signal_state = (
        when(isnull("last_seen"), "never")
        .when(within("last_seen", now, max_gap), "live")
        .otherwise("silent")
    )
    return last_positions.join(register, "vehicle_id", "full").select(
        "vehicle_id",
        isnotnull("listed").alias("is_listed"),
        "driver_name",
        "last_seen",
        "fix.lat",
        "fix.lon",
        col("fix.event_time").alias("position_time"),
        signal_state.alias("signal_state"),
    )


def _is_critical(severity: str) -> Column:
    return col(severity) == "CRITICAL"


def _healthy_vehicle_count() -> Column:
    return expr("fleet_size - open_alerts")
