"""Row selection: latest record per key, event-time filters and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    min_by,
    row_number,
    struct,
    unix_micros,
)

from haulwatch.config import HOUR, MAX_CLOCK_LAG, MAX_CLOCK_LEAD
from haulwatch.functions import ColumnOrName, alias_columns
from haulwatch.functions.times import is_event_time_valid, shift_time, utc_date, within
from haulwatch.operators.timeline import Timeline
from haulwatch.schemas import MESSAGE_ID, READING_ORDER, WINDOW_ID


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ascending `order`, with the key's row count in `count_as` if set.

    Uses an aggregation, so each task shuffles only one row per key regardless of input size.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_aggs = {count_as: count("*")} if count_as else {}
    first_row = min_by(struct(*value_cols), struct(*order))
    aggregated = df.groupBy(*keys).agg(*alias_columns(_first=first_row, **count_aggs))
    return aggregated.select(*keys, "_first.*", *count_aggs)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, with a 1-based `row_rank`."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("row_rank", row_number().over(Window.orderBy(*order)))


def get_latest_windows(
    windows: DataFrame,
    *columns: str,
    per: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the end time, route and `columns` of each vehicle's latest window, overall or per group."""
    keys = (*per, "vehicle_id")
    projected = windows.selectExpr(
        *dict.fromkeys((*keys, "window_end", "route_id", *columns))
    )
    return first_per_key(
        projected, keys, [-unix_micros("window_end"), *_route_tiebreakers()], count_as
    )


def dedupe_vehicle_minutes(windows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate windows by vehicle and start time, returning the window key and `columns`."""
    projected = windows.select(*WINDOW_ID, *columns)
    return first_per_key(
        projected, ("window_start", "vehicle_id"), _route_tiebreakers()
    )


def max_time_subquery(
    df: DataFrame, time_col: str, minus: timedelta = timedelta(0)
) -> Column:
    """Return the maximum of `time_col`, shifted back by `minus`, as a scalar subquery."""
    return df.agg(shift_time(F.max(time_col), -minus)).scalar()


def filter_recent_windows(
    windows: DataFrame, lookback: timedelta = HOUR, now: Column | None = None
) -> DataFrame:
    """Keep windows starting at most `lookback` before `now` (default: the latest ingestion time).

    If `windows` has the partition column `window_date`, earlier partitions are pruned.
    """
    cutoff = (
        max_time_subquery(windows, "ingestion_time", lookback)
        if now is None
        else shift_time(now, -lookback)
    )
    if "window_date" in windows.columns:
        windows = windows.where(col("window_date") >= utc_date(cutoff))
    return windows.where(col("window_start") >= cutoff)


def drop_future_readings(
    readings: DataFrame, max_lead: timedelta | None = MAX_CLOCK_LEAD
) -> DataFrame:
    """Drop readings whose event time is null or more than `max_lead` (if set) ahead of broker time."""
    timestamped = readings.where("event_time IS NOT NULL")
    return (
        timestamped
        if max_lead is None
        else timestamped.where(is_event_time_valid(max_lead))
    )


def filter_plausible_event_times(readings: DataFrame) -> DataFrame:
    """Keep readings whose event time is within the allowed clock skew of the broker's enqueue time."""
    is_within_max_lag = within("event_time", "kafka_enqueue_time", MAX_CLOCK_LAG)
    return drop_future_readings(readings).where(is_within_max_lag)


def distinct_readings(
    readings: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select the message ID and the given columns, then drop duplicate rows."""
    return readings.select(*MESSAGE_ID, *columns, *alias_columns(**derived)).distinct()


def distinct_windows(windows: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Select the window key and the given columns, then drop duplicate rows."""
    return windows.select(*WINDOW_ID, *columns, *alias_columns(**derived)).distinct()


def build_reading_timeline(
    readings: DataFrame, *columns: str, **derived: Column
) -> Timeline:
    """Build a per-vehicle timeline of readings by event time, dropping duplicates and null times."""
    timestamped = readings.where("event_time IS NOT NULL")
    projected = timestamped.select(
        "vehicle_id", *READING_ORDER, *columns, *alias_columns(**derived)
    )
    return Timeline.one_per_place(projected, ["vehicle_id"], READING_ORDER)


def build_window_timeline(
    windows: DataFrame, *columns: str, **derived: Column
) -> Timeline:
    """Build a per-vehicle timeline of windows, deduplicated as in `dedupe_vehicle_minutes`."""
    projected = windows.select(*WINDOW_ID, *columns, *alias_columns(**derived))
    return Timeline.one_per_place(
        projected, ["vehicle_id"], ["window_start"], *_route_tiebreakers()
    )


def build_minute_timeline(minutes: DataFrame) -> Timeline:
    """Build a per-vehicle timeline from input aggregated to one row per vehicle and `window_start`."""
    return Timeline.of(minutes, ["vehicle_id"], ["window_start"])


def _route_tiebreakers() -> list[Column]:
    """Return sort keys that break ties when a vehicle changes route within a minute (nulls last)."""
    return [isnull("route_id"), col("route_id")]
