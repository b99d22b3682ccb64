"""Auxiliary streams that derive tables from messages, readings or windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulwatch.config import DEFAULT_THRESHOLDS, Thresholds
from haulwatch.operators.messages import decode_messages
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.operators.rules import detect_alerts
from haulwatch.sources.workspace import cached
from haulwatch.streaming import aggregates, sessions, transitions
from haulwatch.streaming.aggregates import aggregate_with_watermark
from haulwatch.streaming.runner import Stream, StreamRunner

ENRICHMENT_COLUMNS = ("driver_name", "route_name", "rated_max_speed")


def start_rule_alerts(
    runner: StreamRunner,
    messages: DataFrame,
    vehicles: DataFrame,
    routes: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Stream:
    """Append an alert for each message that matches a rule, within the same micro-batch."""
    alerts = detect_alerts(decode_messages(messages), vehicles, routes, limits)
    return runner.append("rule_alerts", alerts)


def start_partition_activity(runner: StreamRunner, messages: DataFrame) -> Stream:
    """Append the message rate and estimated vehicle count per partition and closed window."""
    settings = runner.settings
    activity = aggregates.compute_partition_activity(
        messages, settings.window, settings.lateness
    )
    return runner.append("partition_activity", activity)


def start_window_counts(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Append the reading count for each closed window."""
    settings = runner.settings
    windows = aggregate_with_watermark(
        readings, settings, aggregates.window_counts, settings.window
    )
    return runner.append("window_counts", windows)


def start_deduplicated_windows(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Append aggregates for closed windows, deduplicating redelivered readings."""
    settings = runner.settings
    windows = aggregate_with_watermark(
        readings, settings, aggregates.deduplicated_windows, settings.window
    )
    return runner.append("deduplicated_windows", windows)


def start_sliding_windows(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Append per-vehicle statistics over five-minute sliding windows."""
    windows = aggregate_with_watermark(
        readings, runner.settings, aggregates.sliding_window_stats
    )
    return runner.append("sliding_windows", windows)


def start_route_sla(
    runner: StreamRunner, readings: DataFrame, vehicles: DataFrame
) -> Stream:
    """Append each route's SLA compliance for every closed 15-minute period."""
    settings = runner.settings
    size = runner.settings.window
    compliance_df = aggregate_with_watermark(
        readings, settings, aggregates.periodic_route_sla, vehicles, size
    )
    return runner.append("route_sla", compliance_df)


def start_trips(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Append a summary of each trip when it ends."""
    trips = aggregate_with_watermark(readings, runner.settings, sessions.trip_summaries)
    return runner.append("trips", trips)


def start_silence_alerts(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Append an alert each time a vehicle stops reporting."""
    alerts = aggregate_with_watermark(
        readings, runner.settings, sessions.silence_alerts
    )
    return runner.append("silence_alerts", alerts)


def start_severity_counts(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Maintain totals per route and severity, overwriting the table on every micro-batch."""
    totals = aggregates.severity_counts(readings)
    table = runner.lake.live_view("severity_counts", totals.schema)
    return runner.for_each_batch(
        "severity_counts",
        totals,
        lambda batch_df, _: table.replace(batch_df),
        table,
        mode="complete",
    )


def start_enriched_readings(runner: StreamRunner, readings: DataFrame) -> Stream:
    """Append readings enriched from the vehicle table, which is reloaded for each micro-batch.

    A plain stream-static join would keep using the table's file listing from query start.
    """

    def enrich_readings(df: DataFrame) -> DataFrame:
        joined_df = with_vehicle_attributes(
            df, runner.lake.vehicles.read(), ENRICHMENT_COLUMNS
        )
        return joined_df.selectExpr(*df.columns, *ENRICHMENT_COLUMNS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(enrich_readings(batch_df), batch_id)

    table = runner.lake.feed("enriched_readings", enrich_readings(readings).schema)
    return runner.for_each_batch("enriched_readings", readings, append_batch, table)


def start_alert_transitions(runner: StreamRunner, windows: DataFrame) -> Stream:
    """Append a row each time a vehicle's severity changes."""
    table = runner.lake.feed("alert_transitions", transitions.TRANSITION_SCHEMA)
    state_table = runner.lake.live_view(
        "alert_transition_state", transitions.VEHICLE_STATE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read()
        with cached(transitions.get_new_minutes(batch_df, state_df)) as minutes_df:
            history_df = transitions.with_alert_history(minutes_df)
            # Append before updating state so retries are idempotent: a committed append is
            # skipped, and the state advances monotonically.
            table.append(transitions.filter_transitions(history_df), batch_id)
            state_table.replace(transitions.advance_state(history_df, state_df))

    input_df = windows.select(
        "vehicle_id", "route_id", "window_start", "alert_type", "severity"
    )
    return runner.for_each_batch("alert_transitions", input_df, process_batch, table)
