"""Batch maintenance jobs that modify lakehouse tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from haulwatch.config import HOUR, StreamSettings
from haulwatch.functions.severity import is_open
from haulwatch.functions.times import period_index
from haulwatch.operators import alerts, register
from haulwatch.operators.lateness import build_repair_report, repair_windows
from haulwatch.operators.messages import check_messages
from haulwatch.operators.selection import (
    max_time_subquery,
    get_latest_windows,
    drop_future_readings,
)
from haulwatch.operators.windows import enrich_window_stats, window_stats
from haulwatch.sources.files import Folder
from haulwatch.sources.guard import InvalidKeyError, SchemaMismatchError
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.layout import COMPACTION_TASK_BYTES
from haulwatch.sources.sizes import estimate_size_bytes
from haulwatch.sources.tables import (
    AppendTable,
    SnapshotTable,
    rebalance_by,
    write_parquet,
)
from haulwatch.sources.workspace import cached, new_workspace_path


class MergeCounts(NamedTuple):
    """A batch's window count, and its counts of vehicles with open and resolved alerts."""

    row_count: int
    open_count: int
    resolved_count: int


class HourlyBatch(NamedTuple):
    """The rows ingested in one hour, and that hour's latest ingestion time."""

    rows: DataFrame
    clock: Column


class QuarantineResult(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame


def merge_into_gold(
    gold: SnapshotTable, windows: DataFrame, keep_newer: bool
) -> MergeCounts:
    """Upsert each vehicle's latest window in a batch. Skip the write if the batch is empty."""
    with cached(alerts.build_alert_updates(windows)) as updates:
        counts = MergeCounts(*updates.agg(*alerts.status_counts()).first())
        if counts.row_count:
            gold.replace(alerts.upsert_alerts(gold.read(), updates, keep_newer))
    return counts


def backfill_gold(gold: SnapshotTable, batches: Iterable[HourlyBatch]) -> None:
    """Upsert historical batches in order, using each batch's own timestamp.

    An older window never overwrites a newer one.
    """
    for batch in batches:
        updates = alerts.build_alert_updates(batch.rows, batch.clock)
        gold.replace(alerts.upsert_alerts(gold.read(), updates, keep_newer=True))


def build_hourly_batches(windows: DataFrame) -> list[HourlyBatch]:
    """Return each vehicle's latest window per UTC hour of `ingestion_time`, oldest hour first.

    The history is aggregated once and written partitioned by hour, so no batch rescans it.
    """
    spark = windows.sparkSession
    hourly = windows.withColumn("hour", period_index("ingestion_time", HOUR))
    latest = get_latest_windows(hourly, *alerts.WINDOW_SOURCED_COLUMNS, per=["hour"])
    batch_times = hourly.groupBy("hour").agg(F.max("ingestion_time").alias("clock"))
    updates = latest.join(batch_times, "hour")
    folder = Folder(spark, new_workspace_path(spark, "hours"))
    write_parquet(rebalance_by(updates, ["hour"]), folder.path, ["hour"])
    names = sorted(
        folder.names("hour="), key=lambda name: int(name.removeprefix("hour="))
    )
    reader = spark.read.schema(updates.drop("hour").schema)
    partitions = (reader.parquet(f"{folder.path}/{name}") for name in names)
    return [HourlyBatch(df, max_time_subquery(df, "clock")) for df in partitions]


def compact_layers(lake: Lakehouse) -> None:
    """Compact small files in bronze, silver and gold. Streams can resume where they stopped."""
    lake.require_stopped()
    lake.bronze.compact()
    lake.silver.compact()
    gold = lake.gold.read()
    target_file_count = max(
        1, math.ceil(estimate_size_bytes(gold) / COMPACTION_TASK_BYTES)
    )
    if len(gold.inputFiles()) > target_file_count:
        lake.gold.replace(gold.coalesce(target_file_count))
    lake.refresh_catalog()


def layer_inventory(lake: Lakehouse) -> DataFrame:
    """Return row, vehicle, alert and file counts per layer, plus the reading count for silver."""
    null_count = lit(None).cast("bigint")
    layers = {
        "bronze": (lake.bronze.read_with_layout(), null_count),
        "silver": (lake.silver.read_with_layout(), zeroifnull(F.sum("event_count"))),
        "gold": (lake.gold.read().withColumn("file", input_file_name()), null_count),
    }
    layer_stats = (
        df.agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            count_if(is_open("severity")).alias("alert_rows"),
            event_count.alias("silver_events"),
            count_distinct(xxhash64("file")).alias("file_count"),
        )
        for layer, (df, event_count) in layers.items()
    )
    return reduce(DataFrame.union, layer_stats)


def get_closed_window_readings(lake: Lakehouse, settings: StreamSettings) -> DataFrame:
    """Return accepted bronze readings up to the end of the latest silver window.

    Later readings are left for the streaming query to process.
    """
    accepted = drop_future_readings(lake.readings.read(), settings.max_clock_lead)
    return accepted.where(
        col("event_time") < max_time_subquery(lake.silver.read(), "window_end")
    )


def rebuild_silver(
    lake: Lakehouse, readings: DataFrame, settings: StreamSettings
) -> None:
    """Overwrite silver with window aggregates of `readings`, using the current vehicle register."""
    stats = window_stats(readings, settings.window, settings.label_pick)
    _replace_silver(
        lake,
        enrich_window_stats(
            stats, lake.vehicles.read(), max_time_subquery(readings, "ingestion_time")
        ),
    )


def backfill_silver(
    lake: Lakehouse, readings: DataFrame, settings: StreamSettings
) -> DataFrame:
    """Recompute silver windows that are missing any of `readings`, and report on all windows."""
    before = lake.silver.read()
    vehicles = lake.vehicles.read()
    repaired = repair_windows(
        before, readings, vehicles, settings.window, settings.label_pick
    )
    _replace_silver(lake, repaired)
    return build_repair_report(before, lake.silver.read())


def _replace_silver(lake: Lakehouse, windows: DataFrame) -> None:
    lake.require_stopped()
    lake.silver.replace(windows)
    lake.refresh_catalog()


def refresh_gold_attributes(gold: SnapshotTable, vehicles: DataFrame) -> DataFrame:
    """Refresh names and depots in the alert table, and report which rows changed."""
    before = gold.read()
    gold.replace(alerts.refresh_attributes(before, vehicles))
    return alerts.build_refresh_report(before, gold.read())


def load_register_lines(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the vehicle register from CSV lines, and return the quarantined invalid lines."""
    parsed = register.parse_register_lines(lines)
    rejected = register.get_rejected_lines(parsed)
    quarantine = lake.live_view("rejected_register_lines", rejected.schema)
    quarantine.replace(rejected)
    lake.vehicles.replace(register.get_accepted_vehicles(parsed))
    return quarantine.read()


def quarantine_messages(messages: DataFrame, destination: str) -> QuarantineResult:
    """Validate messages and write them to `destination`, partitioned into clean and quarantined.

    Both partitions are written in one pass and one commit, so every message is in exactly one.
    """
    verdict = when(isnull("reasons"), "clean").otherwise("quarantined")
    validated = check_messages(messages).withColumn("verdict", verdict)
    write_parquet(validated, destination, ["verdict"])
    stored = messages.sparkSession.read.schema(validated.schema).parquet(destination)
    return QuarantineResult(
        clean=stored.where("verdict = 'clean'").drop("verdict", "reasons"),
        quarantined=stored.where("verdict = 'quarantined'").drop("verdict"),
    )


def append_batches(table: AppendTable, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Append named batches of readings in order, skipping any that fail schema or key validation.

    Returns each batch's outcome, with the table's row and non-null odometer counts after it.
    """
    reports = []
    for name, batch in batches.items():
        try:
            table.append(batch)
            outcome = "appended"
        except SchemaMismatchError:
            outcome = "refused_column"
        except InvalidKeyError:
            outcome = "refused_key"
        report = table.read().agg(
            lit(name).alias("batch_name"),
            lit(outcome).alias("outcome"),
            count("*").alias("target_rows"),
            count("odometer_km").alias("odometer_rows"),
        )
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)
