"""Detect alert state transitions (opened, changed, resolved) in a stream of windows.

Per-vehicle state is stored in a table and updated each micro-batch using joins and window
functions. Unlike a per-group stateful operator, this never sends a vehicle's backlog to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from haulwatch.functions.severity import NORMAL_SEVERITY, is_open
from haulwatch.operators.selection import first_per_key, dedupe_vehicle_minutes
from haulwatch.operators.timeline import Timeline
from haulwatch.schemas import STRING, TIMESTAMP, schema_of

# Each vehicle's latest processed window and the time its most recent alert was raised.
VEHICLE_STATE_SCHEMA = schema_of(
    vehicle_id=STRING,
    window_start=TIMESTAMP,
    severity=STRING,
    alert_raised_at=TIMESTAMP,
)

TRANSITION_SCHEMA = schema_of(
    vehicle_id=STRING,
    window_start=TIMESTAMP,
    transition=STRING,
    alert_type=STRING,
    severity=STRING,
    previous_severity=STRING,
    alert_raised_at=TIMESTAMP,
)


def get_new_minutes(windows: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return deduplicated vehicle-minutes newer than the stored state, attached as `known`."""
    state_struct_df = state_df.select(
        "vehicle_id", struct(*VEHICLE_STATE_SCHEMA.names[1:]).alias("known")
    )
    return (
        dedupe_vehicle_minutes(windows, "alert_type", "severity")
        .join(state_struct_df, "vehicle_id", "left")
        .where("known IS NULL OR window_start > known.window_start")
    )


def with_alert_history(minutes_df: DataFrame) -> DataFrame:
    """Add `previous_severity` and the most recent alert's `alert_raised_at` to each new minute.

    `minutes_df` is read several times and should be cached.
    """
    previous_severity = coalesce(
        "earlier_severity", "known.severity", lit(NORMAL_SEVERITY)
    )
    opened_at = when(
        is_open("severity") & ~is_open(previous_severity), col("window_start")
    )
    timeline = Timeline.of(
        minutes_df, ["vehicle_id"], ["window_start"], store=lambda df: df
    )
    history = timeline.previous(earlier_severity="severity").previous(opened=opened_at)
    return history.frame().select(
        "vehicle_id",
        "window_start",
        "alert_type",
        "severity",
        previous_severity.alias("previous_severity"),
        coalesce(opened_at, "opened", "known.alert_raised_at").alias("alert_raised_at"),
    )


def filter_transitions(history_df: DataFrame) -> DataFrame:
    """Return the rows where a vehicle's severity changed, labeled with the transition type."""
    transition_type = (
        when(~is_open("previous_severity"), "opened")
        .when(~is_open("severity"), "resolved")
        .otherwise("changed")
    )
    changed_df = history_df.where("severity != previous_severity")
    return changed_df.withColumn("transition", transition_type).select(
        *TRANSITION_SCHEMA.names
    )


def advance_state(history_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the latest state for each vehicle across `history_df` and `state_df`."""
    candidates = history_df.select(*VEHICLE_STATE_SCHEMA.names).unionByName(state_df)
    return first_per_key(candidates, ["vehicle_id"], [-unix_micros("window_start")])
