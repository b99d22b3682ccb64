"""Test each built-in job against its SQL definition, executed in DuckDB."""

from datetime import UTC, datetime

import pytest

from haulwatch.plans import registry
from haulwatch.sources.dataset import Dataset
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.builders import records, values
from tests.comparing import assert_same_rows, run_sql

JOBS = registry.discover_jobs()
PARTIAL = registry.load_partial_sql_definitions()
DEFINITIONS = registry.load_sql_definitions() | PARTIAL

# Jobs that split a hot key or salt a join when there are enough shuffle partitions.
SHUFFLE_JOBS = [
    "alert_episodes",
    "alert_resolution_times",
    "delivery_punctuality",
    "detect_alerts",
    "distance_travelled",
    "driver_scorecard",
    "fuel_consumption",
    "fuel_runout_forecast",
    "late_arrival_profile",
    "nearest_relief_vehicles",
    "offset_audit",
    "open_alert_timeline",
    "overheat_lead_up",
    "position_jumps",
    "route_excursions",
    "route_risk",
    "sequence_violations",
    "silver_late_backfill",
    "stream_route_sla",
    "stream_rule_alerts",
    "vehicle_standstills",
]

SORT_ORDERS = {
    "alert_board": [("severity_rank", "ascending")],
    "alert_summary": [("severity_rank", "ascending")],
    "event_distribution": [("event_count", "descending")],
    "fleet_status": [("severity_rank", "ascending"), ("alert_raised_at", "descending")],
    "fuel_critical_vehicles": [("min_fuel_pct", "ascending")],
    "recent_windows": [("row_rank", "ascending")],
    "speed_histogram": [("speed_bucket", "ascending")],
    "top_risk_vehicles": [("row_rank", "ascending")],
    "window_distribution": [("window_count", "descending")],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, data_dir):
    """Write the smallest sample dataset with edge-case rows appended and return its directory."""
    table_dir = tmp_path_factory.mktemp("tables")
    write_tables(table_dir, generate_edge_case_tables(), base=data_dir / "sf0.001")
    return table_dir


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    write_tables(table_dir, {})
    return table_dir


def assert_job_matches_sql(spark, name, table_dir):
    """Assert that a job's output matches its SQL definition and return the row count."""
    result = JOBS[name](spark, str(table_dir))
    expected = run_sql(DEFINITIONS[name], table_dir)
    assert_same_rows(
        result.select(*expected.column_names) if name in PARTIAL else result, expected
    )
    return expected.num_rows


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, tables, name):
    assert assert_job_matches_sql(spark, name, tables) > 0


@pytest.mark.parametrize("name", SHUFFLE_JOBS)
def test_key_splitting_and_salting_preserve_results(spark, tables, at_scale, name):
    assert_job_matches_sql(spark, name, tables)


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_report_is_sorted(spark, tables, name):
    report = JOBS[name](spark, str(tables)).toArrow()
    assert report.equals(report.sort_by(SORT_ORDERS[name]))


def test_gold_stream_timestamps_upserted_rows_and_leaves_others_unchanged(
    spark, tables
):
    dataset = Dataset(spark, tables)
    start_time = datetime.now(UTC)
    before = {row["vehicle_id"]: row for row in records(dataset.alerts.read())}
    active_vehicle_ids = {
        vehicle_id for (vehicle_id,) in values(dataset.windows.read(), "vehicle_id")
    }
    after = records(JOBS["gold_alert_stream"](spark, str(tables)))

    assert len({row["alert_id"] for row in after} - {None}) == len(after)
    for row in after:
        existing = before.get(row["vehicle_id"])
        assert existing is None or row["alert_id"] == existing["alert_id"]
        if row["vehicle_id"] in active_vehicle_ids:
            updated_at = row["last_updated_at"]
            expected_timestamps = (
                (updated_at, None)
                if row["alert_status"] == "OPEN"
                else (None, updated_at)
            )
            assert updated_at > start_time
            assert (row["alert_raised_at"], row["resolved_at"]) == expected_timestamps
        else:
            assert row == existing


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_tables, name):
    if name in DEFINITIONS:
        assert_job_matches_sql(spark, name, empty_tables)
    else:
        rows = JOBS[name](spark, str(empty_tables)).collect()
        assert len(rows) == (3 if name == "stream_health_monitor" else 0)
    assert not spark.streams.active
