"""Tests that run jobs on small datasets and compare against hand-calculated results."""

import pytest
from pytest import approx

from haulwatch.plans import registry
from tests.awkward_data import write_tables
from tests.builders import (
    timestamp_at,
    make_delivery,
    make_reading,
    make_valid_message,
    make_unit_bounding_box,
    values,
    vehicle,
    window,
)

# Alerts are open from minute 1 to 5 (with a gap in the windows), from 10 to 11, and from 17 onwards.
SEVERITIES = {
    0: "NORMAL",
    1: "LOW",
    4: "HIGH",
    5: "NORMAL",
    10: "LOW",
    11: "NORMAL",
    17: "LOW",
}
HISTORY = [window("A", minute, severity) for minute, severity in SEVERITIES.items()]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job_name, columns, **tables):
        write_tables(tmp_path, tables)
        return values(
            registry.discover_jobs()[job_name](spark, str(tmp_path)), *columns.split()
        )

    return run_job


def test_alert_episodes(result_of):
    other_route = window("A", 4, route_id="R2")
    columns = "opened_at last_open_end resolved_at window_count worst_severity"
    assert result_of(
        "alert_episodes", columns, window_history=[*HISTORY * 2, other_route]
    ) == [
        (timestamp_at(60), timestamp_at(300), timestamp_at(300), 2, "HIGH"),
        (timestamp_at(600), timestamp_at(660), timestamp_at(660), 1, "LOW"),
        (timestamp_at(1020), timestamp_at(1080), None, 1, "LOW"),
    ]


def test_alert_resolution_times(result_of):
    actual = result_of("alert_resolution_times", "*", window_history=HISTORY)
    assert actual == [("Depot", "LOW", 3, 2, 1, 150, 240)]


def test_open_alert_timeline(result_of):
    windows = [
        window("A", 0, "CRITICAL"),
        window("B", 1),
        window("B", 5, "LOW"),
        window("A", 5),
    ]
    assert result_of("open_alert_timeline", "*", window_history=windows) == [
        (timestamp_at(60), 1, 1, 1, 0),
        (timestamp_at(120), 2, 1, 1, 50),
        (timestamp_at(360), 2, 1, 0, 50),
    ]


def test_alert_change_feed(result_of):
    snapshot = [
        window(vehicle_id, 0) | {"alert_status": "RESOLVED"}
        for vehicle_id in ("gone", "same", "worse")
    ]
    windows = [window("new", 1), window("same", 1), window("worse", 1, "LOW")]
    columns = "vehicle_id change_type alert_status"
    actual = result_of(
        "alert_change_feed", columns, alert_snapshot=snapshot, window_history=windows
    )
    assert actual == [
        ("gone", "delete", "RESOLVED"),
        ("new", "insert", "RESOLVED"),
        ("worse", "update_postimage", "OPEN"),
        ("worse", "update_preimage", "RESOLVED"),
    ]


def test_route_sla_rolling(result_of):
    windows = [window("A", 3, "LOW"), window("A", 4), window("A", 5)]
    assert result_of("route_sla_rolling", "as_of sla_pct", window_history=windows) == [
        (timestamp_at(300), 50),
        *((timestamp_at(300 * step), 66.7) for step in range(2, 13)),
        (timestamp_at(3900), 100),
    ]


def test_driver_scorecard(result_of):
    # Route R1 has 3 anomalies in 18 readings, so one is expected in each window.
    speeding = {"max_speed_kmh": 116, "rated_max_speed": 100}
    windows = [
        window("A", 0, driver_name="rash", anomaly_event_count=2, **speeding),
        window("B", 0, driver_name="calm"),
        window("C", 0, driver_name=None, anomaly_event_count=1),
        window("D", 0, driver_name="untried", route_id="R2"),
    ]
    columns = "driver_name speeding_windows expected_anomalies risk_ratio depot_rank"
    assert result_of("driver_scorecard", columns, window_history=windows) == [
        ("calm", 0, 1, 0, 2),
        ("rash", 1, 1, 2, 1),
        ("untried", 0, 0, None, 3),
    ]


def test_route_excursions(result_of):
    readings = [
        make_reading("A", 10 * i, lat=lat)
        for i, lat in enumerate([1, 1.5, None, -2, 0.5, 1.25])
    ]
    columns = (
        "excursion_no left_at last_outside_at returned_at reading_count max_excess_deg"
    )
    tables = {"raw_telemetry": readings * 2, "route_bounds": [make_unit_bounding_box()]}
    actual = result_of("route_excursions", columns, **tables)
    assert actual == [
        (1, timestamp_at(10), timestamp_at(30), timestamp_at(40), 2, 2),
        (2, timestamp_at(50), timestamp_at(50), None, 1, 0.25),
    ]


def test_sequence_violations(result_of):
    readings = [
        make_reading("A", 0),
        make_reading("A", 10, odometer_km=None),
        make_reading("A", 20, odometer_km=999, fuel_pct=51),
        make_reading("B", 30, odometer_km=1),
    ]
    columns = "violation event_time current_value previous_time previous_value"
    assert result_of("sequence_violations", columns, raw_telemetry=readings * 2) == [
        ("fuel_rose", timestamp_at(20), 51, timestamp_at(10), 50),
        ("odometer_fell", timestamp_at(20), 999, timestamp_at(0), 1000),
    ]


def test_distance_travelled(result_of):
    readings = [
        make_reading("A", 0),
        make_reading("A", 60, odometer_km=3e38),
        make_reading("A", 90, speed_kmh=120, odometer_km=1005),
        make_reading("A", 100, speed_kmh=-1, odometer_km=None),
        make_reading("A", 161, odometer_km=None),
    ]
    assert result_of("distance_travelled", "*", raw_telemetry=readings) == [
        ("A", 2, 90, 1, 5)
    ]


def test_fuel_consumption(result_of):
    samples = [(50, 0), (40, 20), (45, 30), (90, 31), (85, 41), (101, 50)]
    readings = [
        make_reading("A", i, fuel_pct=pct, odometer_km=km)
        for i, (pct, km) in enumerate(samples)
    ]
    actual = result_of(
        "fuel_consumption", "*", raw_telemetry=[*readings, make_reading("B", 0)]
    )
    assert actual == [("A", 1, 10, 40, 25)]


def test_fuel_runout_forecast(result_of):
    after_refuel = [make_reading("A", 360 * i, fuel_pct=64 - i) for i in range(10)]
    readings = [make_reading("A", -60, fuel_pct=20), *after_refuel]
    actual = result_of("fuel_runout_forecast", "*", raw_telemetry=readings)
    assert actual == [("A", 10, timestamp_at(3240), approx(10), approx(55), approx(4))]


def test_vehicle_standstills(result_of):
    samples = {
        0: (0, 50),
        30: (None, 0),
        60: (1, 47),
        70: (30, 46),
        80: (0, 46),
        139: (0, 46),
    }
    readings = [
        make_reading("A", seconds, speed_kmh=kmh, fuel_pct=pct)
        for seconds, (kmh, pct) in samples.items()
    ]
    actual = result_of("vehicle_standstills", "*", raw_telemetry=readings)
    assert actual == [("A", timestamp_at(0), timestamp_at(70), 60, 0.5, 0.5, 3)]


def test_position_jumps(result_of):
    # One degree of longitude at the equator is 111.2 km. Crossing the date line adds no extra distance.
    longitudes = {0: 179.999, 1: -179.999, 61: -178.999, 3661: -177.999}
    readings = [
        make_reading("A", seconds, lat=0, lon=lon)
        for seconds, lon in longitudes.items()
    ]
    actual = result_of(
        "position_jumps", "event_time elapsed_s jump_km", raw_telemetry=readings
    )
    assert actual == [(timestamp_at(61), 60, approx(111.195, abs=1e-3))]


def test_promise_margin_sweep(result_of):
    deliveries = [
        make_delivery("A", 0, 100, arrival_time)
        for arrival_time in (100, 110, 126, 201, 0, None)
    ]
    actual = result_of(
        "promise_margin_sweep", "margin_pct kept_share", deliveries=deliveries
    )
    assert actual == [(0, 0.25), (10, 0.5), (25, 0.5), (50, 0.75), (100, 0.75)]


def test_overheat_lead_up(result_of):
    temperatures = {-1: 50, 0: 90, 100: 96, 300: 111, 600: 120, 901: 115}
    readings = [
        make_reading("A", seconds, engine_temp_c=temp_c)
        for seconds, temp_c in temperatures.items()
    ]
    columns = "onset_time prior_readings prior_avg_temp_c first_warning_time"
    actual = result_of("overheat_lead_up", columns, raw_telemetry=readings)
    assert actual == [
        (timestamp_at(300), 2, 93, timestamp_at(100)),
        (timestamp_at(901), 0, None, None),
    ]


def test_late_arrival_profile(result_of):
    # The first batch's max event time is 180 s. The second has windows ending at 60, 120 and 240 s.
    second_batch = [
        make_reading("B", seconds, ingestion_time=timestamp_at(300))
        for seconds in (0, 60, 180)
    ]
    actual = result_of(
        "late_arrival_profile",
        "*",
        raw_telemetry=[make_reading("A", 180), *second_batch],
    )
    dropped_by_watermark_delay = {0: 2, 30: 2, 60: 2, 120: 1, 300: 0, 900: 0, 1800: 0}
    assert actual == [
        (delay, count, min(count, 1), count / 4)
        for delay, count in dropped_by_watermark_delay.items()
    ]


def test_masked_alerts(result_of):
    event_types = {
        0: "fuel_critical",
        10: "battery_failure",
        20: "speed_breach",
        60: "engine_overheat",
    }
    readings = [
        make_reading("A", seconds, event_type=event_type)
        for seconds, event_type in event_types.items()
    ]
    columns = "window_start last_severity worst_alert_type worst_time"
    actual = result_of("masked_alerts", columns, raw_telemetry=readings)
    assert actual == [(timestamp_at(0), "MEDIUM", "battery_failure", timestamp_at(10))]


def test_alert_threshold_sweep(result_of):
    high_temp_readings = [
        make_reading("A", seconds, engine_temp_c=100) for seconds in (0, 1, 60, None)
    ]
    high_speed_readings = [
        make_reading(vehicle_id, 0, speed_kmh=110, fuel_pct=15)
        for vehicle_id in ("A", "unlisted")
    ]
    tables = {
        "raw_telemetry": high_temp_readings + high_speed_readings,
        "vehicle_dimension": [vehicle("A")],
    }
    actual = result_of("alert_threshold_sweep", "*", **tables)
    assert len(actual) == 12 and [row for row in actual if row[2]] == [
        ("engine_overheat", 95, 3, 2, 1),
        ("fuel_critical", 20, 2, 2, 2),
        ("speed_breach", 100, 1, 1, 1),
    ]


def test_live_fleet_map(result_of):
    readings = [
        make_reading("A", 0, lat=0.25),
        make_reading("A", 300, lon=None),
        make_reading("B", 9),
    ]
    tables = {
        "raw_telemetry": readings,
        "vehicle_dimension": [vehicle("A"), vehicle("C")],
    }
    columns = "vehicle_id is_listed lat position_time signal_state"
    assert result_of("live_fleet_map", columns, **tables) == [
        ("A", True, 0.25, timestamp_at(0), "live"),
        ("B", False, 0.5, timestamp_at(9), "silent"),
        ("C", True, None, None, "never"),
    ]


def test_rebuild_silver_windows(result_of):
    late_reading = make_reading(
        "A",
        10,
        speed_kmh=80,
        event_type="speed_breach",
        kafka_enqueue_time=timestamp_at(9000),
    )
    tables = {
        "raw_telemetry": [make_reading("A", 0), late_reading],
        "vehicle_dimension": [vehicle("A")],
    }
    columns = "window_start event_count speed_pct_of_max severity driver_name"
    actual = result_of("rebuild_silver_windows", columns, **tables)
    assert actual == [(timestamp_at(0), 2, 70, "MEDIUM", "Driver A")]


def test_register_changes(result_of):
    max_speeds = {"same": 100, "faster": 120, "new": 80}
    lines = [
        {
            "line_no": line_no,
            "csv_line": f"{vehicle_id},Driver {vehicle_id},R1,Route,Van,{max_speed},3000,Depot",
        }
        for line_no, (vehicle_id, max_speed) in enumerate(max_speeds.items())
    ]
    existing_vehicles = [
        vehicle(vehicle_id) for vehicle_id in ("same", "faster", "gone")
    ]
    tables = {"vehicle_dimension": existing_vehicles, "vehicle_csv_lines": lines}
    assert result_of(
        "register_changes", "vehicle_id change_type max_speed_kmh", **tables
    ) == [
        ("faster", "update_postimage", 120),
        ("faster", "update_preimage", 100),
        ("gone", "delete", 100),
        ("new", "insert", 80),
    ]


def test_device_clock_audit(result_of):
    clock_skews = {"sound": [300, -86_400], "faulty": [301, -86_401, None, 0]}
    readings = [
        make_reading(vehicle_id, skew, kafka_enqueue_time=timestamp_at(0))
        for vehicle_id in clock_skews
        for skew in clock_skews[vehicle_id]
    ]
    actual = result_of("device_clock_audit", "*", raw_telemetry=readings)
    assert actual == [("faulty", 4, 1, 1, 1, 301)]


def test_message_key_audit(result_of):
    faults = [{}, {"msg_key": None}, {"msg_key": b"a"}, {"kafka_partition": 1}]
    messages = [
        make_valid_message("sound", 0),
        *(make_valid_message("A", 0) | fault for fault in faults),
    ]
    assert result_of("message_key_audit", "*", telemetry_messages=messages) == [
        ("A", 4, 1, 1, 2)
    ]
