"""Jobs that run the auxiliary streams (outside bronze, silver and gold) over stored input."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from haulwatch.config import HOUR, MAX_CLOCK_LEAD
from haulwatch.functions.times import floor_time, period_index
from haulwatch.maintenance import load_register_lines
from haulwatch.operators.lateness import count_dropped_readings
from haulwatch.operators.selection import max_time_subquery, drop_future_readings
from haulwatch.schemas import MESSAGE_ID, WINDOW_ID
from haulwatch.sources.dataset import Dataset
from haulwatch.streaming import feeds
from haulwatch.streaming.replay import ReplayBatches, create_replay_runner
from haulwatch.streaming.runner import StreamRunner

# `stream_dimension_refresh` replaces the register this long before the latest ingestion time.
REGISTER_CHANGE_OFFSET = timedelta(hours=2)


def stream_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Emit rule-based alerts directly from the messages, without waiting for a window to close."""
    dataset = Dataset(spark, root)
    runner = create_replay_runner(spark)
    messages = dataset.messages.stream()
    alerts = feeds.start_rule_alerts(
        runner, messages, dataset.vehicles.read(), dataset.routes.read()
    )
    return alerts.drained()


def stream_active_vehicles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Track the message rate and approximate distinct sender count per minute and partition."""
    messages = Dataset(spark, root).messages
    runner = create_replay_runner(spark)
    return feeds.start_partition_activity(runner, messages.stream()).drained()


def stream_dedupe_windows(spark: SparkSession, root: str) -> DataFrame:
    """Build one-minute windows per vehicle, deduplicating producer retries."""
    return feeds.start_deduplicated_windows(
        *_prepare_backlog_replay(spark, root)
    ).drained()


def stream_sliding_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Compute per-vehicle statistics over five-minute windows that slide every minute."""
    return feeds.start_sliding_windows(*_prepare_backlog_replay(spark, root)).drained()


def stream_route_sla(spark: SparkSession, root: str) -> DataFrame:
    """Emit each route's share of anomaly-free minutes for every finalised 15-minute window."""
    vehicles = Dataset(spark, root).vehicles.read()
    return feeds.start_route_sla(
        *_prepare_backlog_replay(spark, root), vehicles
    ).drained()


def stream_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Maintain running counts of readings per route and severity for a live dashboard."""
    return feeds.start_severity_counts(*_prepare_backlog_replay(spark, root)).drained()


def stream_trip_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Sessionise readings into trips at gaps of over five minutes and summarise completed trips."""
    return feeds.start_trips(*_prepare_backlog_replay(spark, root)).drained()


def stream_silent_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Alert when a vehicle sends nothing for over five minutes, even if it never reports again.

    Returns only alerts due before the watermark, rounded down to a whole second.
    """
    runner, readings = _prepare_backlog_replay(spark, root)
    stream = feeds.start_silence_alerts(runner, readings)
    alerts = stream.drained()
    cutoff = floor_time(runner.watermark_of(stream), timedelta(seconds=1))
    return alerts.where(col("alert_time") < cutoff)


def stream_late_data(spark: SparkSession, root: str) -> DataFrame:
    """Stream readings in hourly batches and count those dropped as late per finalised window."""
    readings = Dataset(spark, root).readings.read()
    runner = create_replay_runner(spark, max_clock_lead=MAX_CLOCK_LEAD)
    timestamp_cols = ("event_time", "kafka_enqueue_time", "ingestion_time")
    batches = _split_into_hourly_batches(
        readings.select("vehicle_id", "route_id", "speed_kmh", *timestamp_cols)
    )
    stream = batches.play(runner, feeds.start_window_counts)
    valid_readings = drop_future_readings(readings)
    return count_dropped_readings(
        valid_readings, stream.table.read(), runner.watermark_of(stream)
    )


def stream_alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Stream windows in hourly batches, emitting a row when an alert opens, changes or resolves."""
    windows = Dataset(spark, root).windows.read()
    window_labels = windows.select(
        *WINDOW_ID, "alert_type", "severity", "ingestion_time"
    )
    return (
        _split_into_hourly_batches(window_labels)
        .play(create_replay_runner(spark), feeds.start_alert_transitions)
        .table.read()
    )


def stream_dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Enrich the readings in two batches, reloading the vehicle register from CSV in between."""
    dataset = Dataset(spark, root)
    readings = dataset.readings.read()
    is_before_refresh = col("ingestion_time") < max_time_subquery(
        readings, "ingestion_time", REGISTER_CHANGE_OFFSET
    )
    batch_no = when(is_before_refresh, 1).otherwise(2).alias("delivery_no")
    batched_readings = readings.select(*MESSAGE_ID, "vehicle_id", batch_no)
    runner = create_replay_runner(spark)
    batches = ReplayBatches(batched_readings, col("delivery_no"))

    runner.lake.load_vehicles(dataset.vehicles.read())
    batches.release(1)
    feeds.start_enriched_readings(runner, batches.stream()).drained()

    load_register_lines(runner.lake, dataset.register_lines.read())
    batches.release(2)
    return feeds.start_enriched_readings(runner, batches.stream()).drained()


def _prepare_backlog_replay(
    spark: SparkSession, root: str
) -> tuple[StreamRunner, DataFrame]:
    """Return a runner that drops future-dated rows, and all readings as a single-batch stream."""
    readings = Dataset(spark, root).readings
    return create_replay_runner(spark, max_clock_lead=MAX_CLOCK_LEAD), readings.stream()


def _split_into_hourly_batches(rows: DataFrame) -> ReplayBatches:
    return ReplayBatches(rows, period_index("ingestion_time", HOUR))
