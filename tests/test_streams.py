"""Tests for streams across micro-batches: late data, restarts, replays and failures."""

import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from haulwatch import schemas
from haulwatch.plans import layers
from haulwatch.sources.catalog import GOLD
from haulwatch.sources.guard import BatchRejectedError
from haulwatch.sources.tables import AppendTable, SnapshotTable
from haulwatch.streaming import feeds, stages
from haulwatch.streaming.monitor import get_stream_health
from haulwatch.streaming.pipeline import StreamGroup, run_pipeline
from tests.builders import (
    timestamp_at,
    make_message,
    make_reading,
    records,
    make_valid_message,
    make_unit_bounding_box,
    values,
    vehicle,
    window,
)


@pytest.fixture
def topic(spark, tmp_path):
    return AppendTable(spark, f"{tmp_path}/messages", schemas.MESSAGES)


@pytest.fixture
def readings(spark, tmp_path):
    return AppendTable(spark, f"{tmp_path}/readings", schemas.READINGS)


def with_settings(runner, **overrides):
    return replace(runner, settings=replace(runner.settings, **overrides))


def delete_last_commit(lake, stream_name):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(urlparse(lake.checkpoint(stream_name)).path, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_pipeline_recovers_from_crash_in_every_stage(spark, make, runner, topic):
    lake = runner.lake
    lake.set_up()
    lake.load_vehicles(make.vehicles(vehicle("A")))
    future_message = make_valid_message("C", 9000) | {
        "kafka_enqueue_time": timestamp_at(0)
    }
    overheat_message = make_valid_message("A", 10, event_type="engine_overheat")
    topic.append(
        make.messages(
            overheat_message,
            overheat_message,
            make_valid_message("A", 130),
            future_message,
            make_message(b"?"),
        )
    )
    run_pipeline(runner, topic.stream())
    [open_alert] = records(lake.gold.read())
    assert (open_alert["driver_name"], open_alert["alert_status"]) == (
        "Driver A",
        "OPEN",
    )
    assert (open_alert["alert_raised_at"], open_alert["resolved_at"]) == (
        open_alert["last_updated_at"],
        None,
    )

    for stage in ("bronze", "silver", "gold"):
        delete_last_commit(lake, stage)
    topic.append(
        make.messages(
            make_valid_message("A", 20),
            make_valid_message("A", 140),
            make_valid_message("B", 240),
        )
    )
    run_pipeline(runner, topic.stream())

    assert not spark.streams.active
    assert lake.bronze.read().count() == 7
    assert values(lake.silver.read(), "window_start", "event_count") == [
        (timestamp_at(0), 2),
        (timestamp_at(120), 2),
    ]
    [resolved_alert] = records(spark.table(lake.catalog.table_name(GOLD)))
    assert (resolved_alert["alert_id"], resolved_alert["alert_raised_at"]) == (
        open_alert["alert_id"],
        None,
    )
    assert (
        resolved_alert["resolved_at"]
        == resolved_alert["last_updated_at"]
        > open_alert["last_updated_at"]
    )


def test_multi_file_export_is_streamed_as_single_backlog(spark, make, tmp_path):
    df = make.readings(*(make_reading("A", 60 * minute) for minute in range(9)))
    df.repartition(4).write.parquet(f"{tmp_path}/raw_telemetry.parquet")
    make.vehicles().write.parquet(f"{tmp_path}/vehicle_dimension.parquet")
    closed_windows = layers.silver_window_stream(spark, f"{tmp_path}/")
    assert values(closed_windows, "window_end") == [
        (timestamp_at(60 * minute),) for minute in range(1, 8)
    ]


def test_active_streams_report_health_metrics(spark, make, runner, topic, caplog):
    caplog.set_level(logging.INFO, "haulwatch")
    live_runner = with_settings(
        runner, drain=False, trigger=timedelta(milliseconds=300)
    )
    with StreamGroup(live_runner) as group:
        group.add_layers(topic.stream())
        for batch in (
            [make_valid_message("A", 0), make_valid_message("A", 200)],
            [make_valid_message("A", 1), make_valid_message("A", 2)],
        ):
            topic.append(make.messages(*batch))
            group.catch_up()
        health = {row["stream"]: row for row in records(group.health())}
        assert get_stream_health(spark).count() == 3
    topic.append(make.messages(make_valid_message("A", 245)))
    lags = values(group.health(topic.read()), "stream", "lag_s")
    assert lags == [("bronze", 45), ("gold", 0), ("silver", 0)]

    assert {name: row["input_rows"] for name, row in health.items()} == {
        "bronze": 4,
        "silver": 4,
        "gold": 1,
    }
    silver_health = health["silver"]
    assert silver_health["watermark"] == timestamp_at(140)
    assert (silver_health["state_rows"], silver_health["late_rows_dropped"]) == (1, 2)
    assert all(
        row["is_active"] and row["longest_batch_s"] > 0 for row in health.values()
    )
    assert "1 rows, 0 open, 1 resolved" in caplog.text
    assert len(runner.lake.gold.versions()) == 1


def test_health_job_reports_all_late_rows_and_zero_lag_after_drain(
    spark, make, tmp_path
):
    late_messages = [
        make_valid_message("A", seconds) | {"kafka_enqueue_time": timestamp_at(4000)}
        for seconds in (1, 2, 3, 239, 240)
    ]
    messages = make.messages(
        make_valid_message("A", 0), make_valid_message("B", 300), *late_messages
    )
    messages.write.parquet(f"{tmp_path}/telemetry_messages.parquet")
    make.vehicles().write.parquet(f"{tmp_path}/vehicle_dimension.parquet")
    health = layers.stream_health_monitor(spark, str(tmp_path))
    assert values(health, "stream", "late_rows_dropped", "lag_s") == [
        ("bronze", 0, 0),
        ("gold", 0, 0),
        ("silver", 4, 0),
    ]


def test_stream_failure_stops_all_streams_in_group(spark, runner, topic):
    # Write a deliberately corrupt Parquet file to make the stream fail.
    topic.folder.create()
    Path(topic.path, "broken.parquet").write_text("not parquet")
    with pytest.raises(StreamingQueryException):
        run_pipeline(with_settings(runner, drain=False), topic.stream())
    assert not spark.streams.active


def test_bronze_replays_topic_without_writing_duplicates(make, runner, topic):
    dedup_runner = with_settings(runner, skip_stored=True)
    first_message = make_valid_message("A", 0)
    topic.append(make.messages(first_message, first_message))
    before = records(stages.start_bronze(dedup_runner, topic.stream()).drained())
    topic.append(make.messages(make_valid_message("A", 0), first_message))
    for name in ("second", "third"):
        after = records(
            stages.start_bronze(dedup_runner, topic.stream(), name).drained()
        )
        assert (len(before), len(after)) == (1, 2)
        assert before[0] in after


@pytest.mark.parametrize(
    ("skip_stored", "harm"), [(False, "would skip"), (True, "would hide")]
)
def test_rejects_ingest_with_new_checkpoint_into_non_empty_table(
    make, runner, topic, skip_stored, harm
):
    topic.append(make.messages(make_valid_message("A", 0)))
    stages.start_bronze(
        with_settings(runner, skip_stored=skip_stored), topic.stream()
    ).drained()
    with pytest.raises(BatchRejectedError, match=harm):
        stages.start_bronze(runner, topic.stream(), name="fresh")
    assert runner.lake.bronze.read().count() == 1


def test_rule_alerts_are_emitted_in_same_batch_as_source_message(make, runner, topic):
    dimensions = make.vehicles(vehicle("A")), make.routes(make_unit_bounding_box())
    for count, seconds in enumerate([600, 0], start=1):
        topic.append(
            make.messages(
                make_valid_message("A", seconds, speed_kmh=116),
                make_valid_message("A", seconds),
            )
        )
        alerts = feeds.start_rule_alerts(runner, topic.stream(), *dimensions).drained()
        assert values(alerts, "alert_type") == [("speed_breach",)] * count
        delete_last_commit(runner.lake, "rule_alerts")


def test_deduplicates_readings_across_batches(make, runner, readings):
    for event_times in ([10, 10, 100], [10, 20], [10, 500], [10, 30]):
        readings.append(
            make.readings(*(make_reading("A", seconds) for seconds in event_times))
        )
        stream = feeds.start_deduplicated_windows(runner, readings.stream())
        windows = stream.drained()
    assert values(windows, "window_start", "event_count") == [
        (timestamp_at(0), 2),
        (timestamp_at(60), 1),
    ]
    assert (
        sum(state.numRowsTotal for state in stream.query.lastProgress.stateOperators)
        == 1
    )


def test_deduplicated_windows_use_flat_state_store_keys(spark, make, runner, readings):
    readings.append(make.readings(make_reading("A", 10)))
    feeds.start_deduplicated_windows(runner, readings.stream()).drained()
    checkpoint = runner.lake.checkpoint("deduplicated_windows")
    for operator_id, expected_types in enumerate(
        [["string", "timestamp"], ["string", "timestamp", "bigint"]]
    ):
        state_df = spark.read.load(
            checkpoint, format="statestore", operatorId=operator_id
        )
        assert [dtype for _, dtype in state_df.select("key.*").dtypes] == expected_types


def test_deduplicated_windows_close_at_watermark_for_edge_case_readings(
    make, runner, readings
):
    pre_epoch_offset = -60 * 30_000_000
    duplicates = [make_reading("A", 0, speed_kmh=speed) for speed in (None, 30.0, 10.0)]
    edge_cases = [
        make_reading("A", None),
        make_reading("", 1, speed_kmh=None),
        make_reading("a", pre_epoch_offset, speed_kmh=5),
    ]
    batches = [
        [*duplicates, *edge_cases, make_reading("B", 119.999)],
        [],
        [
            make_reading("A", 59.999999, speed_kmh=50.0),
            make_reading("A", 5, speed_kmh=None),
        ],
        [make_reading("B", 120)],
        [make_reading("A", 59.999998)],
    ]
    closed_window_counts = []
    for batch in batches:
        readings.append(make.readings(*batch))
        windows = feeds.start_deduplicated_windows(runner, readings.stream()).drained()
        closed_window_counts.append(windows.count())
    assert closed_window_counts == [1, 1, 1, 3, 3]
    assert sorted(values(windows, *windows.columns)) == [
        ("", timestamp_at(0), 1, timestamp_at(1), timestamp_at(1), None),
        ("A", timestamp_at(0), 3, timestamp_at(0), timestamp_at(59.999999), 40.0),
        (
            "a",
            timestamp_at(pre_epoch_offset),
            1,
            timestamp_at(pre_epoch_offset),
            timestamp_at(pre_epoch_offset),
            5.0,
        ),
    ]


def test_trip_spans_batches_and_gaps_of_exactly_five_minutes(make, runner, readings):
    trips_after_batch = []
    batches = (
        [("A", 0), ("A", 300)],
        [("A", 600), ("B", 959.999)],
        [("A", 900.001), ("B", 960)],
    )
    for batch in batches:
        readings.append(
            make.readings(*(make_reading(*reading_args) for reading_args in batch))
        )
        trips = feeds.start_trips(runner, readings.stream()).drained()
        trips_after_batch.append(
            values(trips, "vehicle_id", "trip_start", "trip_end", "event_count")
        )
    assert trips_after_batch == [[], [], [("A", timestamp_at(0), timestamp_at(600), 3)]]


def test_silence_alert_is_emitted_without_new_readings_from_vehicle(
    make, runner, readings
):
    for row in (
        make_reading("A", 0, lat=0.25),
        make_reading("B", 400),
        make_reading("B", 500),
    ):
        readings.append(make.readings(row))
        alerts = feeds.start_silence_alerts(runner, readings.stream()).drained()
    assert values(alerts, "vehicle_id", "alert_time", "last_lat") == [
        ("A", timestamp_at(300), 0.25)
    ]


def test_running_totals_count_replayed_batch_once(make, runner, readings):
    for expected_total in (2, 4):
        readings.append(make.readings(make_reading("A", None), make_reading("B", 0)))
        totals = feeds.start_severity_counts(runner, readings.stream()).drained()
        assert values(totals, "severity", "event_count") == [("NORMAL", expected_total)]
        delete_last_commit(runner.lake, "severity_counts")


def test_active_stream_picks_up_reloaded_vehicle_dimension(make, runner, readings):
    with StreamGroup(runner) as group:
        stream = feeds.start_enriched_readings(group.runner, readings.stream())
        group.add(stream)
        for seconds, vehicle_row in enumerate(
            [vehicle("A", driver_name="Old"), vehicle("B")]
        ):
            runner.lake.load_vehicles(make.vehicles(vehicle_row))
            readings.append(make.readings(make_reading("A", seconds)))
            group.catch_up()
    enriched = values(stream.table.read(), "event_time", "driver_name")
    assert enriched == [(timestamp_at(0), "Old"), (timestamp_at(1), None)]


def test_transitions_are_emitted_exactly_once_despite_batch_failures(
    make, runner, monkeypatch
):
    silver = runner.lake.silver

    def run_stream():
        return feeds.start_alert_transitions(runner, silver.stream()).drained()

    def fail_state_write(*_):
        raise OSError("the state could not be written")

    silver.append(
        make.windows(window("A", 1), window("A", 2, "LOW"), window("A", 3, "LOW"))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "replace", fail_state_write)
        run_stream()
    run_stream()
    delete_last_commit(runner.lake, "alert_transitions")
    silver.append(
        make.windows(window("A", 0, "HIGH"), window("A", 5, "HIGH"), window("A", 9))
    )

    assert values(run_stream(), "window_start", "transition", "alert_raised_at") == [
        (timestamp_at(120), "opened", timestamp_at(120)),
        (timestamp_at(300), "changed", timestamp_at(120)),
        (timestamp_at(540), "resolved", timestamp_at(120)),
    ]
