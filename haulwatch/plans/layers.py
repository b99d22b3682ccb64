"""Jobs that run the bronze, silver and gold streams over stored input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from haulwatch.config import HOUR, MAX_CLOCK_LEAD
from haulwatch.functions.times import period_index
from haulwatch.maintenance import compact_layers, layer_inventory
from haulwatch.operators.quality import reconcile_layers
from haulwatch.operators.selection import max_time_subquery
from haulwatch.schemas import MESSAGE_ID
from haulwatch.sources.broker import FolderTopic
from haulwatch.sources.catalog import BRONZE, SILVER
from haulwatch.sources.dataset import Dataset
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.layout import build_partition_inventory
from haulwatch.streaming.changes import ChangeFeed
from haulwatch.streaming.pipeline import StreamGroup, run_pipeline
from haulwatch.streaming.recovery import recover_streams
from haulwatch.streaming.replay import ReplayBatches, create_replay_runner
from haulwatch.streaming.stages import start_bronze, start_gold, start_silver

# The recovery jobs interrupt the streams this long before the last message.
INTERRUPTION_BEFORE_END = timedelta(minutes=30)

# Simulated topic retention: older messages have expired when `recover_lost_progress` restarts.
RETENTION = timedelta(minutes=45)

# `compact_live_tables` stops the streams this long before the last message.
COMPACTION_CUTOFFS = (timedelta(minutes=40), timedelta(minutes=20))


def bronze_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the messages into bronze as typed, classified readings with lineage columns."""
    messages = Dataset(spark, root).messages
    return start_bronze(create_replay_runner(spark), messages.stream()).drained()


def silver_window_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the readings into silver as finalised one-minute aggregates per vehicle and route."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark)
    return start_silver(
        runner, dataset.readings.stream(), dataset.vehicles.read()
    ).drained()


def gold_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the window history into a copy of gold, upserting one alert row per vehicle."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark)
    runner.lake.gold.replace(dataset.alerts.read())
    return start_gold(runner, dataset.windows.stream()).drained()


def messages_to_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Set up an empty lakehouse, run the messages through all three streams and return gold."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark)
    runner.lake.set_up()
    runner.lake.load_vehicles(dataset.vehicles.read())
    run_pipeline(runner, dataset.messages.stream())
    return runner.lake.gold.read()


def restart_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Stop and restart all three streams mid-replay, then reconcile the layers per vehicle."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark, max_clock_lead=MAX_CLOCK_LEAD)
    lake = runner.lake
    lake.load_vehicles(dataset.vehicles.read())
    batches = _split_at_cutoffs(dataset.messages.read())
    for _ in batches:
        run_pipeline(runner, batches.stream())
    return _reconcile_lakehouse(lake)


def bronze_reingest(spark: SparkSession, root: str) -> DataFrame:
    """Simulate losing the bronze checkpoint mid-replay, then reingest the topic idempotently.

    `run_no` indicates whether a row was written before (1) or after (2) the checkpoint loss.
    """
    messages = Dataset(spark, root).messages.read()
    runner = create_replay_runner(spark, skip_stored=True)
    batches = _split_at_cutoffs(messages)
    batches.release(1)
    before = start_bronze(runner, batches.stream()).drained()
    batches.release(2)
    after = start_bronze(
        runner, batches.stream(), name="bronze_from_earliest"
    ).drained()
    is_first_run = col("ingestion_time") <= max_time_subquery(before, "ingestion_time")
    run_no = when(is_first_run, 1).otherwise(2).alias("run_no")
    return after.select(
        *MESSAGE_ID, "vehicle_id", "event_time", "alert_type", "severity", run_no
    )


def recover_lost_progress(spark: SparkSession, root: str) -> DataFrame:
    """Simulate losing all checkpoints and the oldest messages mid-replay; recover and reconcile."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark, max_clock_lead=MAX_CLOCK_LEAD)
    lake = runner.lake
    messages = dataset.messages.read()
    lake.load_vehicles(dataset.vehicles.read())
    batches = _split_at_cutoffs(messages)
    batches.release(1)
    run_pipeline(runner, batches.stream())
    before = _reconcile_lakehouse(lake).selectExpr(
        "vehicle_id", "bronze_rows AS bronze_before", "silver_windows AS windows_before"
    )

    topic = FolderTopic(lake.feed_path("retained_messages"))
    topic.write(messages.where(_is_recently_enqueued(messages, RETENTION)))
    lake_without_checkpoints = Lakehouse(
        spark, lake.root, lake.catalog.prefix, f"{lake.root}/new_checkpoints"
    )
    recover_streams(replace(runner, lake=lake_without_checkpoints), topic)
    after = _reconcile_lakehouse(lake).join(before, "vehicle_id", "left").fillna(0)
    return after.selectExpr(
        "vehicle_id",
        "bronze_before",
        "bronze_rows - bronze_before AS bronze_added",
        "windows_before",
        "silver_windows - windows_before AS windows_added",
        "silver_events",
        "window_end",
        "alert_status",
    )


def compact_live_tables(spark: SparkSession, root: str) -> DataFrame:
    """Compact the layers between stream runs and report counts before, after and once resumed."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark, max_clock_lead=MAX_CLOCK_LEAD)
    runner.lake.load_vehicles(dataset.vehicles.read())
    batches = _split_at_cutoffs(dataset.messages.read(), COMPACTION_CUTOFFS)

    def run_batch(batch_no: int) -> None:
        batches.release(batch_no)
        run_pipeline(runner, batches.stream())

    def build_inventory(stage: str) -> DataFrame:
        counts = layer_inventory(runner.lake)
        return counts.select("layer", lit(stage).alias("stage"), *counts.columns[1:])

    run_batch(1)
    run_batch(2)
    before = build_inventory("before")
    compact_layers(runner.lake)
    compacted = build_inventory("compacted")
    run_batch(3)
    return before.union(compacted).union(build_inventory("resumed"))


def stream_partitioned_layers(spark: SparkSession, root: str) -> DataFrame:
    """Stream the messages into bronze and silver, and summarise each date and route partition."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark)
    lake = runner.lake
    start_bronze(runner, dataset.messages.stream()).drained()
    start_silver(runner, lake.readings.stream(), dataset.vehicles.read()).drained()
    lake.set_up()
    bronze, silver = (
        spark.table(lake.catalog.table_name(layer)) for layer in (BRONZE, SILVER)
    )
    return build_partition_inventory(bronze, silver)


def stream_gold_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stream the windows into gold in hourly batches and return the change feed of the merges.

    The last batch is merged twice to simulate a retry after a crash just before its commit.
    """
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark, record_changes=True)
    runner.lake.gold.replace(dataset.alerts.read())
    windows = dataset.windows.read()
    feed = ChangeFeed(runner.lake)
    hour_index = period_index("ingestion_time", HOUR)
    ReplayBatches(windows, hour_index).play(runner, start_gold)
    for batch_key in feed.batch_keys()[-1:]:
        feed.merge(
            windows.where(hour_index == windows.agg(F.max(hour_index)).scalar()),
            batch_key,
        )
    return feed.read()


def stream_health_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Report status, rates, batch times, lag, state and late rows for the three running streams.

    Messages are replayed in two batches so the second runs against an existing watermark and state.
    """
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark, max_clock_lead=MAX_CLOCK_LEAD)
    runner.lake.load_vehicles(dataset.vehicles.read())
    batches = _split_at_cutoffs(dataset.messages.read())
    with StreamGroup(runner) as group:
        group.add_layers(batches.stream())
        for _ in batches:
            group.catch_up()
        return group.health(batches.read())


def _split_at_cutoffs(
    messages: DataFrame, cutoffs: Sequence[timedelta] = (INTERRUPTION_BEFORE_END,)
) -> ReplayBatches:
    """Split messages into batches numbered from 1, measuring `cutoffs` back from the last message."""
    return ReplayBatches(
        messages,
        1
        + sum(
            _is_recently_enqueued(messages, cutoff).cast("int") for cutoff in cutoffs
        ),
    )


def _is_recently_enqueued(messages: DataFrame, lookback: timedelta) -> Column:
    """Return a predicate matching messages enqueued at most `lookback` before the latest one."""
    return col("kafka_enqueue_time") >= max_time_subquery(
        messages, "kafka_enqueue_time", lookback
    )


def _reconcile_lakehouse(lake: Lakehouse) -> DataFrame:
    return reconcile_layers(lake.bronze.read(), lake.silver.read(), lake.gold.read())
