"""The bronze, silver and gold streams that transform raw messages into alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from haulwatch.functions.times import utc_date
from haulwatch.maintenance import merge_into_gold
from haulwatch.operators.messages import classify_severity, decode_messages
from haulwatch.operators.offsets import filter_new_offsets
from haulwatch.operators.windows import enrich_window_stats, window_stats
from haulwatch.streaming.aggregates import aggregate_with_watermark
from haulwatch.streaming.changes import ChangeFeed
from haulwatch.streaming.monitor import observe_arrivals, observe_windows
from haulwatch.streaming.runner import Stream, StreamRunner

log = logging.getLogger(__name__)


def start_bronze(
    runner: StreamRunner, messages: DataFrame, name: str = "bronze"
) -> Stream:
    """Decode and classify a stream of messages, and append the readings to bronze.

    With a new `name`, the stream has no checkpoint and starts from the earliest offset.
    """
    observed_df = observe_arrivals(messages, "kafka_enqueue_time")
    bronze = runner.lake.bronze
    if not runner.settings.skip_stored:
        return runner.append(
            name, classify_severity(decode_messages(observed_df)), bronze
        )

    def append_new_messages(batch_df: DataFrame, _: int) -> None:
        min_enqueue_micros = batch_df.agg(
            F.min(unix_micros("kafka_enqueue_time"))
        ).first()[0]
        if min_enqueue_micros is None:
            return
        # Duplicates have the same enqueue time, so older bronze partitions can be pruned.
        min_enqueue_time = timestamp_micros(lit(min_enqueue_micros))
        recent_df = bronze.read_with_layout().where(
            col("enqueue_date") >= utc_date(min_enqueue_time)
        )
        new_messages = filter_new_offsets(
            batch_df, recent_df.where(col("kafka_enqueue_time") >= min_enqueue_time)
        )
        bronze.append(classify_severity(decode_messages(new_messages)))

    return runner.for_each_batch(name, observed_df, append_new_messages, bronze)


def start_silver(
    runner: StreamRunner, readings: DataFrame, vehicles: DataFrame, name: str = "silver"
) -> Stream:
    """Aggregate a stream of readings and append each window to silver once it closes."""
    settings = runner.settings
    observed_df = observe_windows(
        observe_arrivals(readings, "ingestion_time"), settings
    )
    stats = aggregate_with_watermark(
        observed_df, settings, window_stats, settings.window, settings.label_pick
    )
    return runner.append(name, enrich_window_stats(stats, vehicles), runner.lake.silver)


def start_gold(runner: StreamRunner, windows: DataFrame) -> Stream:
    """Upsert a stream of windows into gold, which holds each vehicle's current alert."""
    gold, settings = runner.lake.gold, runner.settings

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if settings.record_changes:
            # Batch IDs reset after checkpoint loss, but the new query ID keeps the key unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            change_feed = ChangeFeed(runner.lake)
            counts = change_feed.merge(
                batch_df, f"{query_id}_{batch_id}", settings.keep_newer
            )
        else:
            counts = merge_into_gold(gold, batch_df, settings.keep_newer)
        log.info("gold batch %d: %d rows, %d open, %d resolved", batch_id, *counts)

    return runner.for_each_batch(
        "gold", observe_arrivals(windows, "ingestion_time"), upsert_batch, gold
    )
