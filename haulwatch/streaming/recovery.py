"""Recover the bronze, silver and gold streams from their tables after checkpoint loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from haulwatch.functions.times import utc_date
from haulwatch.maintenance import merge_into_gold
from haulwatch.schemas import MESSAGE_ID
from haulwatch.sources.broker import Topic
from haulwatch.sources.files import Folder
from haulwatch.sources.lakehouse import BronzeReadings, Lakehouse
from haulwatch.sources.live import LiveTable
from haulwatch.streaming.pipeline import run_pipeline
from haulwatch.streaming.runner import StreamRunner
from haulwatch.streaming.stages import start_bronze, start_gold, start_silver


def recover_streams(runner: StreamRunner, topic: Topic) -> None:
    """Rebuild any missing bronze, silver or gold checkpoints, then drain the topic.

    Existing rows and alert IDs are preserved, and the streams resume normally afterwards. A failed
    recovery is safe to retry. Other consumers of bronze or silver should be caught up before
    recovery starts.
    """
    lake = runner.lake
    lake.require_stopped()
    runner = replace(runner, settings=replace(runner.settings, drain=True))
    # Recover downstream first: a stream must consume all output from its source table's old writer
    # before that table gets a new one.
    if lake.has_progress("gold"):
        start_gold(runner, lake.silver.stream()).drained()
    else:
        merge_into_gold(lake.gold, lake.silver.read(), keep_newer=True)
    if lake.has_progress("silver"):
        start_silver(runner, lake.readings.stream(), lake.vehicles.read()).drained()
    else:
        _rebuild_window_state(runner)
    if not lake.has_progress("bronze"):
        _ingest_missing_offsets(runner, topic)
    run_pipeline(runner, topic.stream(lake.spark))


def _rebuild_window_state(runner: StreamRunner) -> None:
    """Restore state and watermark by replaying bronze readings after the last silver window."""
    lake = runner.lake
    in_closed_window = col("event_time") < _collect_timestamp_literal(
        lake.silver.read().agg(F.max("window_end"))
    )
    with _staged_checkpoint(lake, "silver", lake.silver) as staging_name:
        for writer_output in lake.bronze.streamed():
            readings = (
                BronzeReadings(writer_output)
                .stream()
                .where(~in_closed_window.eqNullSafe(True))
            )
            start_silver(runner, readings, lake.vehicles.read(), staging_name).drained()


def _ingest_missing_offsets(runner: StreamRunner, topic: Topic) -> None:
    """Read all messages retained in the topic and ingest the offsets missing from bronze."""
    lake = runner.lake
    min_enqueue_time = _collect_timestamp_literal(
        topic.read(lake.spark).agg(F.min("kafka_enqueue_time"))
    )
    existing_df = lake.bronze.read_with_layout().where(
        col("enqueue_date") >= utc_date(min_enqueue_time)
    )
    missing_df = topic.stream(lake.spark).join(
        existing_df, list(MESSAGE_ID), "left_anti"
    )
    with _staged_checkpoint(lake, "bronze", lake.bronze) as staging_name:
        start_bronze(runner, missing_df, staging_name).drained()


@contextmanager
def _staged_checkpoint(lake: Lakehouse, stream: str, table: LiveTable) -> Iterator[str]:
    """Yield a temporary stream name and promote its checkpoint to `stream` only on success."""
    staging_name = f"{stream}_recovery_{uuid.uuid4().hex[:8]}"
    checkpoint_dir = Folder(lake.spark, lake.checkpoint(staging_name))
    checkpoint_dir.create()
    table.begin_writer()
    yield staging_name
    checkpoint_dir.move_to(Folder(lake.spark, lake.checkpoint(stream)))


def _collect_timestamp_literal(scalar_df: DataFrame) -> Column:
    """Collect a single timestamp as a literal, since a stream cannot contain a subquery."""
    micros = scalar_df.toDF("time").select(unix_micros("time")).first()[0]
    return timestamp_micros(lit(micros).cast("long"))
