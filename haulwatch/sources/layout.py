"""Partitioning of stored readings: by route for partition pruning, by date after compaction."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, xxhash64

from haulwatch import schemas
from haulwatch.functions.times import utc_date
from haulwatch.session import session_options
from haulwatch.sources.tables import SnapshotTable, rebalance_by, write_parquet

# Target shuffle bytes per compacted file. Parquet encoding roughly halves the size on disk.
COMPACTION_TASK_BYTES = 256 * 1024 * 1024

# Route IDs come from devices and may not be path-safe, so partition by their hash. This predicate
# holds for all rows and lets Spark infer a partition filter from an equality filter on route_id.
ROUTE_PARTITION_PREDICATE = "route_key = xxhash64(route_id)"


def with_route_key(df: DataFrame) -> DataFrame:
    return df.withColumn("route_key", xxhash64("route_id"))


class RoutePartitionedReadings:
    """A readings table partitioned by route. Empty route IDs are stored as null."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.schema_of(schemas.READINGS, route_key=schemas.BIGINT)
        self.stored = SnapshotTable(spark, path, schema, partition_by=("route_key",))

    def read(self) -> DataFrame:
        return self.stored.read().where(ROUTE_PARTITION_PREDICATE).drop("route_key")

    def replace(self, readings: DataFrame) -> None:
        normalized_df = readings.withColumn("route_id", nullif("route_id", lit("")))
        self.stored.replace(with_route_key(normalized_df))


def advisory_partition_size(
    spark: SparkSession, task_bytes: int = COMPACTION_TASK_BYTES
) -> AbstractContextManager[None]:
    """Temporarily configure AQE to target `task_bytes` per task in rebalanced writes."""
    aqe_options = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
    }
    return session_options(spark, aqe_options)


def build_route_inventory(readings: DataFrame) -> DataFrame:
    """Return the row count, distinct vehicle count and event time range for each route."""
    return readings.groupBy("route_id").agg(
        count("*").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def build_partition_inventory(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return row, vehicle and reading counts and time ranges by layer, partition date and route."""

    def summarize_layer(
        layer: str, df: DataFrame, date_col: str, time_col: str, readings: Column
    ) -> DataFrame:
        keys = (
            lit(layer).alias("layer"),
            col(date_col).alias("partition_date"),
            "route_id",
        )
        return df.groupBy(*keys).agg(
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            readings.alias("reading_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    return summarize_layer(
        "bronze", bronze, "enqueue_date", "event_time", count("*")
    ).union(
        summarize_layer(
            "silver", silver, "window_date", "window_start", F.sum("event_count")
        )
    )


def compact(
    source_df: DataFrame, destination: str, task_bytes: int = COMPACTION_TASK_BYTES
) -> DataFrame:
    """Write and return a compacted copy of streaming output, partitioned by ingestion date.

    `destination` must not exist yet. The source is not modified.
    """
    spark = source_df.sparkSession
    dated_df = source_df.withColumn("ingestion_date", utc_date("ingestion_time"))
    with advisory_partition_size(spark, task_bytes):
        write_parquet(
            rebalance_by(dated_df, ["ingestion_date"]), destination, ["ingestion_date"]
        )
    return spark.read.schema(dated_df.schema).parquet(destination)


def build_compaction_report(source_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Summarize the compacted data by date, with file counts before and after compaction."""
    file_hash = xxhash64("_metadata.file_path").alias("file")
    files_before_df = (
        source_df.select(utc_date("ingestion_time").alias("ingestion_date"), file_hash)
        .groupBy("ingestion_date")
        .agg(count_distinct("file").alias("files_before"))
    )
    files_after_df = (
        compacted_df.select("ingestion_date", file_hash)
        .groupBy("ingestion_date")
        .agg(count_distinct("file").alias("files_after"))
    )
    stats_df = compacted_df.groupBy("ingestion_date").agg(
        count("*").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
    )
    return stats_df.join(files_before_df, "ingestion_date").join(
        files_after_df, "ingestion_date"
    )
