"""The alert table: one row per vehicle, upserted from its latest window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    nvl2,
    regexp_replace,
    sha2,
    struct,
    when,
    zeroifnull,
)

from haulwatch import schemas
from haulwatch.functions.severity import alert_status, is_open
from haulwatch.operators.changes import (
    explode_change_images,
    diff_snapshots,
    join_snapshots,
)
from haulwatch.operators.selection import first_per_key, get_latest_windows

# Copied from the vehicle register on insert; only `refresh_attributes` updates them.
REGISTER_ATTRIBUTES = ("driver_name", "route_name", "home_depot")

INSERT_ONLY_COLUMNS = ("alert_id", *REGISTER_ATTRIBUTES)

WINDOW_SOURCED_COLUMNS = tuple(
    name for name in schemas.GOLD.names if name in schemas.SILVER.names
)

ALERT_STATE_COLUMNS = ("alert_type", "severity", "alert_status")


def get_current_state(
    windows: DataFrame, *columns: str, count_as: str | None = None
) -> DataFrame:
    """Return the alert type, severity, status and `columns` of each vehicle's latest window."""
    latest = get_latest_windows(
        windows, "alert_type", "severity", *columns, count_as=count_as
    )
    return latest.withColumn("alert_status", alert_status("severity"))


def get_state_as_of(windows: DataFrame, as_of: Column) -> DataFrame:
    """Return each vehicle's state from the windows ending at or before `as_of`."""
    measures = ("avg_speed_kmh", "min_fuel_pct", "last_lat", "last_lon")
    closed_windows = windows.where(col("window_end") <= as_of)
    return get_current_state(closed_windows, "driver_name", *measures).select(
        "vehicle_id",
        "route_id",
        "driver_name",
        "window_end",
        *ALERT_STATE_COLUMNS,
        *measures,
    )


def build_alert_updates(windows: DataFrame, now: Column | None = None) -> DataFrame:
    """Build one gold row to upsert per vehicle in the batch, with the vehicle's `row_count`.

    Rows are timestamped with `now`, which defaults to the processing time.
    """
    now = current_timestamp() if now is None else now
    is_alerting = is_open("severity")
    return get_current_state(
        windows, *WINDOW_SOURCED_COLUMNS, count_as="row_count"
    ).withColumns(
        {
            "alert_id": _alert_id(),
            "alert_raised_at": when(is_alerting, now),
            "last_updated_at": now,
            "resolved_at": when(~is_alerting, now),
        }
    )


def upsert_alerts(
    target: DataFrame, updates: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Return the alert table merged with `updates`, which must have at most one row per vehicle.

    Updates overwrite existing values, even with nulls, except for `INSERT_ONLY_COLUMNS`. With
    `keep_newer`, an update whose window ends before the existing row's window is ignored.
    """
    columns = [name for name in schemas.GOLD.names if name != "vehicle_id"]
    is_stale = lit(keep_newer) & (col("new.window_end") < col("old.window_end"))
    images = join_snapshots(target, updates, columns).select(
        "vehicle_id",
        coalesce("old", "new").alias("inserted"),
        when(is_stale, col("old")).otherwise(coalesce("new", "old")).alias("updated"),
    )
    fields = (
        f"{'inserted' if name in INSERT_ONLY_COLUMNS else 'updated'}.{name}"
        for name in columns
    )
    return images.selectExpr("vehicle_id", *fields)


def compute_upsert_changes(
    target: DataFrame, updates: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Return the change feed for `upsert_alerts`: inserts and update images with `commit_time`."""
    columns = [name for name in schemas.GOLD.names if name != "vehicle_id"]
    is_stale = lit(keep_newer) & (col("new.window_end") < col("old.window_end"))
    postimage_fields = [
        f"{'old' if name in INSERT_ONLY_COLUMNS else 'new'}.{name}" for name in columns
    ]
    return explode_change_images(
        join_snapshots(target, updates, columns)
        .where(isnotnull("new") & ~is_stale.eqNullSafe(True))
        .withColumn("commit_time", col("new.last_updated_at"))
        .withColumn("new", nvl2("old", struct(*postimage_fields), "new"))
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a range of change feed records to the alert table. This operation is idempotent."""
    upserts = changes.where("change_type != 'update_preimage'")
    latest = first_per_key(upserts, ["vehicle_id"], [-col("commit_version")])
    unchanged = target.join(upserts, "vehicle_id", "left_anti")
    return unchanged.unionByName(latest.select(*schemas.GOLD.names))


def refresh_attributes(alerts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Refresh `REGISTER_ATTRIBUTES` from the register, leaving unmatched vehicles unchanged."""
    register = vehicles.select(
        "vehicle_id", struct(*REGISTER_ATTRIBUTES).alias("listed")
    )
    refreshed = {
        name: nvl2("listed", f"listed.{name}", name) for name in REGISTER_ATTRIBUTES
    }
    return (
        alerts.join(register, "vehicle_id", "left")
        .withColumns(refreshed)
        .drop("listed")
    )


def build_refresh_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report each vehicle's alert ID, attributes and status after a refresh, flagging changes."""
    report_columns = ("alert_id", *REGISTER_ATTRIBUTES, "alert_status")
    images = join_snapshots(before, after, report_columns)
    return images.selectExpr("vehicle_id", "new.*", "old != new AS refreshed")


def diff_alert_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the change feed of inserts, deletes and updates between two alert snapshots."""
    return diff_snapshots(
        before, after, compared=ALERT_STATE_COLUMNS, carried=["window_end"]
    )


def status_counts() -> list[Column]:
    """Return aggregates over latest windows: source row count, open count and resolved count."""
    return [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        count_if(is_open("severity")).alias("open_count"),
        count_if(~is_open("severity")).alias("resolved_count"),
    ]


def batch_status_counts(windows: DataFrame) -> DataFrame:
    """Count the rows in each batch and the vehicles whose last status in it is open or resolved."""
    batched = windows.withColumnRenamed("ingestion_time", "batch_time")
    latest = get_latest_windows(
        batched, "severity", per=["batch_time"], count_as="row_count"
    )
    return latest.groupBy("batch_time").agg(*status_counts())


def _alert_id() -> Column:
    """Hash `vehicle_id` into a UUID-formatted ID, so it is deterministic across task retries."""
    digest = sha2("vehicle_id", 256)
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
