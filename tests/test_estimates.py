"""Test the approximate jobs against exact results computed with pandas."""

import math

import pandas as pd
import pytest

from haulwatch.operators.ingestion import find_flooding_devices
from haulwatch.plans import data_quality, vehicles
from haulwatch.streaming.aggregates import compute_partition_activity
from tests.builders import make_message, records, values


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.1")


def assert_near_rank(estimate, series, quantile):
    """Assert that the estimate is within 0.1% rank error of the exact quantile."""
    sorted_values = sorted(series.dropna())
    min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.001) * len(sorted_values) + 1), len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_ingest_latency_percentiles(spark, root):
    readings = pd.read_parquet(f"{root}/raw_telemetry.parquet")
    latencies = (
        (readings.ingestion_time - readings.event_time)
        / pd.Timedelta(microseconds=1)
        / 1e6
    )
    groups = latencies.groupby(
        [readings.ingestion_time.dt.floor("h"), readings.kafka_partition]
    )
    rows = records(data_quality.ingest_latency_approx(spark, root))
    assert len(rows) == groups.ngroups
    for row in rows:
        group_values = groups.get_group(
            (pd.Timestamp(row["hour_start"]), row["kafka_partition"])
        )
        for percentile in (50, 95, 99):
            assert_near_rank(row[f"p{percentile}_s"], group_values, percentile / 100)


def test_sensor_percentiles(spark, root):
    vehicle_dim = pd.read_parquet(f"{root}/vehicle_dimension.parquet")
    readings = pd.read_parquet(f"{root}/raw_telemetry.parquet")
    readings = readings.merge(vehicle_dim, "left", "vehicle_id")
    groups = readings.groupby(readings.vehicle_type.fillna("none"))
    rows = records(vehicles.sensor_percentiles_approx(spark, root))
    assert len(rows) == 3 * groups.ngroups
    for row in rows:
        group_values = groups.get_group(row["vehicle_type"] or "none")[row["sensor"]]
        for percentile in (5, 50, 95, 99):
            assert_near_rank(row[f"p{percentile:02}"], group_values, percentile / 100)


def test_detects_flooding_devices_when_key_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 150 IN (1, 2, 4) THEN 'two percent'
        WHEN id % 150 = 5 THEN 'too few' ELSE string(id) END"""
    messages = spark.range(150_000).selectExpr(
        "0 AS kafka_partition", f"binary({key_expr}) AS msg_key"
    )
    invalid_messages = spark.range(9000).selectExpr("0", "IF(id % 2 = 0, X'FF', NULL)")
    result = find_flooding_devices(messages.union(invalid_messages))
    assert values(result, "vehicle_key", "message_estimate", "partition_messages") == [
        ("third", pytest.approx(50_000, abs=1500), 150_000),
        ("two percent", pytest.approx(3000, abs=1500), 150_000),
    ]


def test_distinct_vehicle_estimates_are_within_tolerance_across_cardinalities(
    spark, make
):
    messages = spark.range(120_000).selectExpr(
        "int(id % 4) + 1 AS kafka_partition",
        "timestamp_seconds(0) AS kafka_enqueue_time",
        "binary(string(id div 4 % array(3, 100, 2000, 30000)[int(id % 4)])) AS msg_key",
    )
    edge_cases = make.messages(
        *(make_message(None, msg_key=key) for key in (None, b"", b"\xff", b"\xfe"))
    )
    activity = compute_partition_activity(
        messages.unionByName(edge_cases, allowMissingColumns=True)
    )
    estimates = [
        count for _, count in values(activity, "kafka_partition", "active_vehicles")
    ]
    assert estimates == pytest.approx([3, 3, 100, 2000, 30_000], rel=0.05)
