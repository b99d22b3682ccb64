"""Tests for window aggregation, alerts and reports against hand-calculated results."""

import pytest
from pyspark.sql.functions import lit, lower

from haulwatch.config import Thresholds
from haulwatch.functions.numbers import rounded_percentage
from haulwatch.maintenance import refresh_gold_attributes
from haulwatch.operators import alerts, dashboard, lateness, quality, rules, sla
from haulwatch.operators.windows import enrich_window_stats, window_stats
from haulwatch.sources.workspace import materialized
from tests.builders import (
    timestamp_at,
    make_reading,
    records,
    make_unit_bounding_box,
    values,
    vehicle,
    window,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def readings(make):
    return make.readings(
        make_reading(
            "A", 10, speed_kmh=60, engine_temp_c=120, event_type="engine_overheat"
        ),
        make_reading("A", 50, speed_kmh=70, lat=None),
        make_reading("A", 60, speed_kmh=100, event_type="speed_breach"),
        make_reading("A", None, event_type="engine_overheat"),
        make_reading("B", 20, speed_kmh=None, event_type=None),
        make_reading("B", 40, speed_kmh=50, fuel_pct=5, event_type="fuel_critical"),
        make_reading("X", 30, speed_kmh=40, event_type="door_open"),
    )


@pytest.fixture(scope="module")
def silver(make, readings):
    vehicles = make.vehicles(
        vehicle("A", max_speed_kmh=80), vehicle("B", max_speed_kmh=0)
    )
    return enrich_window_stats(window_stats(readings), vehicles)


def upsert_window_alerts(existing_alerts, windows, offset_seconds, keep_newer=False):
    updates = alerts.build_alert_updates(windows, lit(timestamp_at(offset_seconds)))
    return alerts.upsert_alerts(existing_alerts, updates, keep_newer)


def test_window_stats_aggregate_readings_and_report_latest_values(silver):
    columns = (
        "event_count",
        "anomaly_event_count",
        "avg_speed_kmh",
        "speed_pct_of_max",
        "last_lat",
    )
    assert values(silver, "vehicle_id", "window_start", *columns, "severity") == [
        ("A", timestamp_at(0), 2, 1, 65, 81.3, None, "NORMAL"),
        ("A", timestamp_at(60), 1, 1, 100, 125, 0.5, "MEDIUM"),
        ("B", timestamp_at(0), 2, 1, 50, None, 0.5, "HIGH"),
        ("X", timestamp_at(0), 1, 1, 40, None, 0.5, "NORMAL"),
    ]


def test_window_stats_can_label_by_highest_severity(readings):
    stats = window_stats(readings, label_pick="worst").where("vehicle_id = 'A'")
    assert values(stats, "window_start", "severity") == [
        (timestamp_at(0), "CRITICAL"),
        (timestamp_at(60), "MEDIUM"),
    ]


def test_fleet_kpis_and_alert_board_use_latest_windows(make, silver):
    gold = upsert_window_alerts(make.alerts(), silver, 500)
    assert tuple(dashboard.fleet_kpis(gold).first()) == (3, 2, 0, 33.3)
    assert [row["vehicle_id"] for row in records(dashboard.alert_board(gold))] == [
        "B",
        "A",
        "X",
    ]
    reordered = dashboard.alert_summary(gold, ["NORMAL", "MEDIUM"])
    assert [row["vehicle_id"] for row in records(reordered)] == ["X", "A", "B"]


def test_upsert_updates_state_and_preserves_alert_id_and_driver_name(make):
    initial_windows = (
        window(vehicle_id, 1, "HIGH", avg_speed_kmh=50) for vehicle_id in "ABC"
    )
    before = make.alerts(
        *records(
            upsert_window_alerts(make.alerts(), make.windows(*initial_windows), 100)
        )
    )
    before = before.withColumn("alert_id", lower("vehicle_id"))
    batch = make.windows(
        window("A", 2, "LOW", driver_name="New"), window("B", 2), window("D", 2)
    )
    after = upsert_window_alerts(before, batch, 200)

    state_columns = (
        "driver_name",
        "avg_speed_kmh",
        "alert_status",
        "alert_raised_at",
        "resolved_at",
    )
    assert values(after, "vehicle_id", *state_columns, "last_updated_at") == [
        ("A", "Driver", None, "OPEN", timestamp_at(200), None, timestamp_at(200)),
        ("B", "Driver", None, "RESOLVED", None, timestamp_at(200), timestamp_at(200)),
        ("C", "Driver", 50, "OPEN", timestamp_at(100), None, timestamp_at(100)),
        ("D", "Driver", None, "RESOLVED", None, timestamp_at(200), timestamp_at(200)),
    ]
    *existing_ids, (_, new_id) = values(after, "vehicle_id", "alert_id")
    assert existing_ids == [("A", "a"), ("B", "b"), ("C", "c")]
    assert len(new_id) == 36
    assert_same_rows(upsert_window_alerts(after, batch, 200), after)


@pytest.mark.parametrize(("keep_newer", "severity"), [(False, "LOW"), (True, "HIGH")])
def test_older_window_overwrites_alert_unless_keep_newer_is_set(
    make, keep_newer, severity
):
    existing_alerts = upsert_window_alerts(
        make.alerts(), make.windows(window("A", 5, "HIGH")), 100
    )
    after = upsert_window_alerts(
        existing_alerts, make.windows(window("A", 4, "LOW")), 200, keep_newer
    )
    assert values(after, "severity") == [(severity,)]


def test_refresh_gold_attributes_is_idempotent(make, lake):
    lake.gold.replace(
        upsert_window_alerts(
            make.alerts(), make.windows(window("A", 1), window("B", 1)), 100
        )
    )
    vehicles = make.vehicles(vehicle("A", driver_name=None))
    first, second = (refresh_gold_attributes(lake.gold, vehicles) for _ in range(2))
    assert values(first, "driver_name", "refreshed") == [
        (None, True),
        ("Driver", False),
    ]
    assert values(second, "driver_name", "refreshed") == [
        (None, False),
        ("Driver", False),
    ]


def test_speed_rule_compares_stored_float_exactly(make):
    # As floats, 94.3 is just over 115 percent of 82, and 101.2 is just under 115 percent of 88.
    readings = make.readings(
        make_reading("A", 0, speed_kmh=94.3), make_reading("B", 0, speed_kmh=101.2)
    )
    vehicles = make.vehicles(
        vehicle("A", max_speed_kmh=82), vehicle("B", max_speed_kmh=88)
    )
    assert values(
        rules.detect_alerts(readings, vehicles, make.routes()), "vehicle_id"
    ) == [("A",)]


def test_alert_thresholds_are_exclusive(make):
    boundary_reading = make_reading(
        "A", 0, engine_temp_c=110, fuel_pct=15, speed_kmh=92, lat=1.0, lon=0.0
    )
    breaches = [
        {"engine_temp_c": 110.01, "fuel_pct": 1},
        {"fuel_pct": 14.99, "speed_kmh": 200},
        {"speed_kmh": 92.01, "lat": 2},
        {"lat": 1.000001},
        {"lat": 2, "lon": None},
    ]
    readings = make.readings(
        boundary_reading, *(boundary_reading | overrides for overrides in breaches)
    )
    dimension_tables = make.vehicles(vehicle("A", max_speed_kmh=80)), make.routes(
        make_unit_bounding_box()
    )
    assert [
        row["alert_type"]
        for row in records(rules.detect_alerts(readings, *dimension_tables))
    ] == [
        "engine_overheat",
        "fuel_critical",
        "speed_breach",
        "route_deviation",
        "gps_signal_loss",
    ]
    strict_alerts = rules.detect_alerts(
        readings, *dimension_tables, Thresholds(critical_temp_c=100)
    )
    assert values(strict_alerts, "severity") == [("CRITICAL",)] * 6


def test_rounded_percentage_rounds_half_up(spark):
    just_under_half = (10**15 - 1, 2 * 10**18, 0.0)
    cases = [
        (1, 16, 6.3),
        (23, 80, 28.8),
        (1, 2000, 0.1),
        just_under_half,
        (0, 0, None),
    ]
    ratios = spark.createDataFrame(cases, "part BIGINT, whole BIGINT, expected DOUBLE")
    computed = ratios.withColumn("actual", rounded_percentage("part", "whole"))
    assert all(row.actual == row.expected for row in computed.collect())


def test_speed_buckets_exclude_upper_bound(make):
    speed_pcts = [-1, 59.9, 60, 100, 115, None]
    windows = make.windows(
        *(window("A", 0, speed_pct_of_max=pct) for pct in speed_pcts)
    )
    assert list(map(tuple, sla.speed_histogram(windows).collect())) == [
        ("0-60%", 2, 0),
        ("100-115%", 1, 0),
        ("115%+ BREACH", 2, 1),
        ("60-80%", 1, 0),
    ]


def test_repair_windows_is_idempotent(make):
    readings = make.readings(
        make_reading("A", 10, route_id=None, kafka_enqueue_time=timestamp_at(120)),
        make_reading("A", 20, route_id=None, kafka_enqueue_time=timestamp_at(121)),
        make_reading("A", 30),
        make_reading("B", 10, kafka_enqueue_time=timestamp_at(999)),
    )
    vehicles = make.vehicles()
    on_time_windows = lateness.repair_windows(
        make.windows(), lateness.filter_on_time_readings(readings), vehicles
    )
    repaired_windows = materialized(
        lateness.repair_windows(on_time_windows, readings, vehicles)
    )
    report = lateness.build_repair_report(on_time_windows, repaired_windows)
    assert values(report, "vehicle_id", "route_id", "event_count", "outcome") == [
        ("A", None, 2, "updated"),
        ("A", "R1", 1, "kept"),
        ("B", "R1", 1, "inserted"),
    ]
    assert_same_rows(
        lateness.repair_windows(repaired_windows, readings, vehicles), repaired_windows
    )


def test_dedupe_readings_keeps_earliest_delivery(make):
    original = make_reading("A", 0, kafka_partition=3)
    null_time_reading = make_reading("A", None)
    retry = make_reading("A", 0, speed_kmh=1, kafka_enqueue_time=timestamp_at(9))
    readings = make.readings(
        retry,
        original,
        original,
        null_time_reading,
        null_time_reading,
        make_reading("A", None),
    )
    assert values(
        quality.dedupe_readings(readings), "event_time", "speed_kmh", "copies"
    ) == [
        (None, 60, 1),
        (None, 60, 2),
        (timestamp_at(0), 60, 3),
    ]
