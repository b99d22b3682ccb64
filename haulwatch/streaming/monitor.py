"""Health metrics for streaming queries, derived from Spark's recent progress reports."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from haulwatch.config import StreamSettings
from haulwatch.functions.times import floor_time, shift_time
from haulwatch.operators.selection import drop_future_readings
from haulwatch.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, schema_of
from haulwatch.session import create_local_df

ARRIVALS = "arrivals"
WINDOWS = "windows"
CLOCK = "clock"

# Per-window counts are exact as long as a batch has at most this many distinct windows.
MAX_WINDOWS_PER_BATCH = 10_000

HEALTH_SCHEMA = schema_of(
    stream=STRING,
    query_id=STRING,
    is_active=BOOLEAN,
    status=STRING,
    batch_count=BIGINT,
    input_rows=BIGINT,
    input_rows_per_s=DOUBLE,
    processed_rows_per_s=DOUBLE,
    last_batch_s=DOUBLE,
    longest_batch_s=DOUBLE,
    lag_s=DOUBLE,
    watermark=TIMESTAMP,
    state_rows=BIGINT,
    state_bytes=BIGINT,
    late_rows_dropped=BIGINT,
)


def observe_arrivals(df: DataFrame, arrival_time_col: str) -> DataFrame:
    """Record each batch's latest source arrival time as an observed metric, to measure lag."""
    return df.observe(ARRIVALS, F.max(unix_micros(arrival_time_col)).alias("newest"))


def observe_windows(readings: DataFrame, settings: StreamSettings) -> DataFrame:
    """Drop future-dated readings and record each batch's per-window counts, to measure late data.

    Spark's built-in metric counts partially aggregated rows, so it undercounts large bursts.
    """
    window_end = shift_time(
        floor_time("event_time", settings.window), settings.window + settings.time_shift
    )
    window_counts = call_function(
        "approx_top_k", unix_millis(window_end), *[lit(MAX_WINDOWS_PER_BATCH)] * 2
    )
    valid_df = drop_future_readings(readings, settings.max_clock_lead)
    return valid_df.observe(WINDOWS, to_json(window_counts).alias("ends"))


def observe_watermark_shift(df: DataFrame, shift: timedelta) -> DataFrame:
    """Record the offset between the watermark and actual event time as an observed metric."""
    return df.observe(
        CLOCK, lit(shift.days).alias("shift_days"), count("*").alias("rows")
    )


def get_stream_health(
    spark: SparkSession,
    queries: Mapping[str, StreamingQuery] | None = None,
    sources: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one `HEALTH_SCHEMA` row per query, defaulting to the session's active queries.

    Counts cover the progress reports Spark retains (the last 100 by default), and rates come from
    the last non-empty batch. `late_rows_dropped` counts readings for streams that use
    `observe_windows`, such as silver. Otherwise it is Spark's count of dropped partial aggregates.

    `lag_s` is the latest arrival time in the source minus the latest one the stream has processed.
    It is reported only for streams in `sources`, which maps stream names to single-column
    DataFrames of arrival times.
    """
    if queries is None:
        queries = {query.name or query.id: query for query in spark.streams.active}
    records = []
    for name, query in queries.items():
        # Idle streams also report progress, so keep only reports that ran a batch.
        batches = [
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        record = {
            "stream": name,
            "query_id": query.id,
            "is_active": query.isActive,
            "status": query.status["message"],
            "lag_s": _lag_s(batches, (sources or {}).get(name)),
        }
        records.append(record | _compute_batch_metrics(batches))
    return create_local_df(spark, records, HEALTH_SCHEMA)


def _compute_batch_metrics(
    batches: Sequence[StreamingQueryProgress],
) -> dict[str, object]:
    metrics = {
        "batch_count": len(batches),
        "input_rows": sum(batch.numInputRows for batch in batches),
        "late_rows_dropped": sum(
            map(_count_late_rows, batches, [*batches[:1], *batches])
        ),
    }
    if batches:
        last_batch = batches[-1]
        shift_days = _get_observed_values(batches, CLOCK, "shift_days")
        watermark = _get_watermark(last_batch)
        metrics |= {
            "last_batch_s": _batch_duration_s(last_batch),
            "longest_batch_s": max(map(_batch_duration_s, batches)),
            "watermark": watermark
            and watermark - timedelta(max(shift_days, default=0)),
            "state_rows": sum(
                state.numRowsTotal for state in last_batch.stateOperators
            ),
            "state_bytes": sum(
                state.memoryUsedBytes for state in last_batch.stateOperators
            ),
        }
    if non_empty_batches := [batch for batch in batches if batch.numInputRows]:
        metrics |= {
            "input_rows_per_s": non_empty_batches[-1].inputRowsPerSecond,
            "processed_rows_per_s": non_empty_batches[-1].processedRowsPerSecond,
        }
    return metrics


def _count_late_rows(
    batch: StreamingQueryProgress, before: StreamingQueryProgress
) -> int:
    """Count rows dropped because the previous batch's watermark had closed their window."""
    counts_json = _get_observed_values([batch], WINDOWS, "ends")
    watermark = _get_watermark(before)
    if not counts_json or watermark is None:
        return sum(state.numRowsDroppedByWatermark for state in batch.stateOperators)
    watermark_ms = round(watermark.timestamp() * 1000)
    return sum(
        entry["count"]
        for entry in json.loads(counts_json[0])
        if entry["item"] <= watermark_ms
    )


def _lag_s(
    batches: Sequence[StreamingQueryProgress], source_df: DataFrame | None
) -> float | None:
    last_read_micros = max(
        _get_observed_values(batches, ARRIVALS, "newest"), default=None
    )
    if source_df is None or last_read_micros is None:
        return None
    backlog_df = source_df.toDF("time").where(
        col("time") > timestamp_micros(lit(last_read_micros))
    )
    return (
        (backlog_df.agg(F.max(unix_micros("time"))).first()[0] or last_read_micros)
        - last_read_micros
    ) / 1e6


def _get_observed_values(
    batches: Sequence[StreamingQueryProgress], name: str, field: str
) -> list:
    rows = (batch.observedMetrics.get(name) for batch in batches)
    return [row[field] for row in rows if row is not None and row[field] is not None]


def _get_watermark(batch: StreamingQueryProgress) -> datetime | None:
    """Return the watermark, or None if unset. Spark reports the epoch until it first advances."""
    text = batch.eventTime.get("watermark")
    return (
        _parse_timestamp(text) if text and _parse_timestamp(text).timestamp() else None
    )


def _batch_duration_s(batch: StreamingQueryProgress) -> float:
    return batch.durationMs["triggerExecution"] / 1000


def _parse_timestamp(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
