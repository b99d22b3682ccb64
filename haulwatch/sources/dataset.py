"""Input tables for the built-in jobs, stored under a single root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from haulwatch import schemas
from haulwatch.sources.lakehouse import BronzeReadings, Lakehouse
from haulwatch.sources.tables import Table


class ExportedTable(Table):
    """A read-only table backed by a Parquet file or directory. The path must exist."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        parent, _, name = self.path.rpartition("/")
        return self.spark.readStream.schema(self.schema).parquet(f"{parent}/{{{name}}}")


class Dataset:
    """The tables under `root`, each stored as `<name>.parquet`.

    If `root` is a lakehouse, its live tables are used instead of the exports so that jobs can
    also run on streaming output.
    """

    def __init__(self, spark: SparkSession, root: str):
        def get_exported_table(name: str, schema: StructType) -> ExportedTable:
            return ExportedTable(spark, f"{root}/{name}.parquet", schema)

        self.messages = get_exported_table("telemetry_messages", schemas.MESSAGES)
        self.register_lines = get_exported_table(
            "vehicle_csv_lines", schemas.REGISTER_LINES
        )
        self.deliveries = get_exported_table("deliveries", schemas.DELIVERIES)

        lake = Lakehouse(spark, root)
        if lake.bronze.folder.exists():
            self.readings = lake.readings
            self.windows = lake.silver
            self.alerts = lake.gold
            self.vehicles = lake.vehicles
            self.routes = lake.routes
        else:
            self.readings = get_exported_table("raw_telemetry", schemas.READINGS)
            self.windows = get_exported_table("window_history", schemas.SILVER)
            self.alerts = get_exported_table("alert_snapshot", schemas.GOLD)
            self.vehicles = get_exported_table("vehicle_dimension", schemas.VEHICLES)
            self.routes = get_exported_table("route_bounds", schemas.ROUTES)


def read_stored_schema(table: Table | BronzeReadings) -> StructType:
    """Return a table's stored schema. Exports may have columns that the jobs do not read."""
    if isinstance(table, ExportedTable):
        return table.spark.read.parquet(table.path).schema
    return table.read().schema


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as raw lines in the `REGISTER_LINES` schema, with increasing `line_no`."""
    return spark.read.text(path).select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        col("value").alias("csv_line"),
    )
