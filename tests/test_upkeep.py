"""Tests for partitioning, compaction, repair, recovery and the change feed of streaming tables."""

import re
import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulwatch import maintenance
from haulwatch.operators.alerts import apply_changes
from haulwatch.plans import service_levels
from haulwatch.session import PARQUET_OPTIONS
from haulwatch.sources.broker import FolderTopic
from haulwatch.sources.catalog import BRONZE, SILVER
from haulwatch.sources.files import Folder
from haulwatch.sources.guard import BatchRejectedError
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.tables import SnapshotTable
from haulwatch.streaming.changes import ChangeFeed
from haulwatch.streaming.pipeline import StreamGroup, run_pipeline
from haulwatch.streaming.recovery import recover_streams
from haulwatch.streaming.stages import start_gold
from tests.builders import (
    timestamp_at,
    make_reading,
    make_valid_message,
    values,
    window,
)
from tests.comparing import assert_same_rows
from tests.test_streams import delete_last_commit, with_settings


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/messages")


def to_local_path(path):
    return Path(urlparse(path).path)


def delete_checkpoints(lake, *stream_names):
    for stream_name in stream_names:
        shutil.rmtree(to_local_path(lake.checkpoint(stream_name)))


def fail(*_):
    raise OSError("the write failed")


def test_streams_partition_tables_regardless_of_session_config(
    spark, make, runner, topic, capsys
):
    unconfigured_spark = spark.newSession()
    for option in PARQUET_OPTIONS:
        unconfigured_spark.conf.unset(option)
    lake = Lakehouse.scratch(unconfigured_spark)
    routes = ["R1", "r1", "", None, "x" * 300, "__HIVE_DEFAULT_PARTITION__"]
    route_messages = (make_valid_message("A", 0, route_id=route) for route in routes)
    topic.write(
        make.messages(
            *route_messages,
            make_valid_message("A", -86_400),
            make_valid_message("A", 200),
        )
    )
    run_pipeline(replace(runner, lake=lake), topic.stream(unconfigured_spark))

    assert {route for (route,) in values(lake.silver.read(), "route_id")} == set(routes)
    files = list(
        to_local_path(lake.bronze.path).glob("*/*/enqueue_date=*/route_key=*/*.parquet")
    )
    assert len({file.parent for file in files}) == len(routes) + 1
    files += to_local_path(lake.silver.path).glob(
        "*/*/window_date=2025-03-11/*.parquet"
    )
    physical_types = {
        column.physical_type
        for file in files
        for column in pq.read_metadata(file).schema
    }
    assert "INT64" in physical_types and "INT96" not in physical_types

    route_df = lake.sql(
        f"SELECT * FROM {lake.catalog.table_name(BRONZE)} WHERE route_id = 'r1'"
    )
    assert route_df.count() == 1
    route_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*route_key#\d+L = -?\d", capsys.readouterr().out
    )
    service_levels.route_sla(unconfigured_spark, lake.root).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*window_date#\d+ >= \d", capsys.readouterr().out
    )


def test_streams_resume_after_repair_compaction_and_checkpoint_loss(
    spark, make, runner, topic
):
    lake, settings = runner.lake, runner.settings
    lake.set_up()

    def publish_and_process(*messages):
        topic.write(make.messages(*messages))
        run_pipeline(runner, topic.stream(spark))

    def read_silver_counts():
        silver_df = lake.sql(f"SELECT * FROM {lake.catalog.table_name(SILVER)}")
        return values(silver_df, "window_start", "event_count")

    publish_and_process(make_valid_message("A", 0), make_valid_message("A", 130))
    publish_and_process(make_valid_message("A", 1), make_valid_message("A", 131))
    alert_ids = values(lake.gold.read(), "alert_id")
    assert read_silver_counts() == [(timestamp_at(0), 1)]
    for repair_fn in (maintenance.backfill_silver, maintenance.rebuild_silver):
        repair_fn(
            lake, maintenance.get_closed_window_readings(lake, settings), settings
        )
        assert read_silver_counts() == [(timestamp_at(0), 2)]

    pre_compaction_df = lake.bronze.read()
    maintenance.compact_layers(lake)
    assert_same_rows(lake.bronze.read(), pre_compaction_df)
    assert values(maintenance.layer_inventory(lake), "file_count") == [(1,)] * 3
    publish_and_process(make_valid_message("A", 132), make_valid_message("A", 250))
    assert read_silver_counts() == [(timestamp_at(0), 2), (timestamp_at(120), 3)]

    delete_checkpoints(lake, "bronze")
    with pytest.raises(BatchRejectedError, match="recover"):
        publish_and_process(
            *[make_valid_message("A", 251)] * 2, make_valid_message("A", 370)
        )
    recover_streams(runner, topic)
    assert read_silver_counts() == [
        (timestamp_at(0), 2),
        (timestamp_at(120), 3),
        (timestamp_at(240), 3),
    ]

    delete_checkpoints(lake, "bronze", "silver", "gold")
    topic.write(
        make.messages(make_valid_message("A", 252), make_valid_message("A", 371))
    )
    recover_streams(runner, topic)
    maintenance.compact_layers(lake)
    publish_and_process(make_valid_message("A", 490))
    assert read_silver_counts() == [
        (timestamp_at(0), 2),
        (timestamp_at(120), 3),
        (timestamp_at(240), 3),
        (timestamp_at(360), 2),
    ]
    assert lake.bronze.read().count() == topic.read(spark).count() == 12
    assert pre_compaction_df.exceptAll(lake.bronze.read()).isEmpty()
    assert values(lake.gold.read(), "alert_id", "window_end") == [
        (*alert_ids[0], timestamp_at(420))
    ]


def test_failed_or_rejected_compaction_leaves_data_unchanged(make, runner, monkeypatch):
    lake = runner.lake
    lake.bronze.append(make.readings(make_reading("A", 0)).drop("event_type"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail)
        maintenance.compact_layers(lake)
    with StreamGroup(runner) as group, pytest.raises(
        BatchRejectedError, match="stop the streams"
    ):
        group.add(start_gold(group.runner, lake.silver.stream()))
        maintenance.compact_layers(lake)
    assert lake.bronze.read().count() == 1


def test_gold_can_be_rebuilt_from_change_feed_despite_batch_failures(
    make, runner, monkeypatch
):
    lake, feed = runner.lake, ChangeFeed(runner.lake)

    def run_gold_stream():
        change_feed_runner = with_settings(runner, record_changes=True)
        return start_gold(change_feed_runner, lake.silver.stream()).drained()

    lake.silver.append(make.windows(window("A", 1, "LOW"), window("B", 1)))
    run_gold_stream()
    delete_last_commit(lake, "gold")
    run_gold_stream()
    lake.silver.append(
        make.windows(window("A", 2, driver_name="Another"), window("C", 2))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "replace", fail)
        run_gold_stream()
    gold_df = run_gold_stream()

    assert values(
        feed.read(), "commit_version", "vehicle_id", "change_type", "severity"
    ) == [
        (1, "A", "insert", "LOW"),
        (1, "B", "insert", "NORMAL"),
        (2, "A", "update_postimage", "NORMAL"),
        (2, "A", "update_preimage", "LOW"),
        (2, "C", "insert", "NORMAL"),
    ]
    assert (
        values(feed.read(2), "commit_time", "driver_name")
        == [(timestamp_at(270), "Driver")] * 3
    )
    assert_same_rows(apply_changes(make.alerts(), feed.read()), gold_df)
    assert not any(key.startswith("None") for key in feed.batch_keys())
