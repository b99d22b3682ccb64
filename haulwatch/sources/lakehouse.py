"""Lakehouse storage layers for a single deployment."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulwatch import schemas
from haulwatch.sources.catalog import BRONZE, GOLD, REFERENCE, SILVER, Catalog
from haulwatch.sources.files import Folder
from haulwatch.sources.guard import (
    BatchRejectedError,
    conform_to_schema,
    require_unique,
)
from haulwatch.sources.live import LiveTable
from haulwatch.sources.tables import AppendTable, SnapshotTable
from haulwatch.sources.workspace import new_workspace_path

# At one version every 30 seconds, readers have ten minutes before their snapshot is deleted.
RETAINED_VERSIONS = 20


@dataclass
class BronzeReadings:
    """A view of the bronze table that renames `alert_type` to `event_type` and drops `severity`."""

    bronze: LiveTable | AppendTable

    def read(self) -> DataFrame:
        return self._unclassified(self.bronze.read())

    def stream(self) -> DataFrame:
        return self._unclassified(self.bronze.stream())

    @staticmethod
    def _unclassified(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("alert_type", "event_type").drop("severity")


class Lakehouse:
    """Bronze, silver, gold, reference tables and derived feeds under a single root.

    Streaming checkpoints are also stored under the root unless `checkpoints` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace_prefix: str = "",
        checkpoints: str | None = None,
    ):
        self.spark = spark
        # The catalog would resolve a relative path against its warehouse directory.
        self.root = root = Folder(spark, root).full_path
        self.checkpoints = checkpoints or f"{root}/checkpoints"
        self.catalog = catalog = Catalog(spark, root, namespace_prefix)
        self.bronze = LiveTable(
            spark,
            catalog.location(BRONZE),
            schemas.BRONZE,
            date_column="enqueue_date",
            dated_by="kafka_enqueue_time",
            by_route=True,
        )
        self.readings = BronzeReadings(self.bronze)
        self.silver = LiveTable(
            spark,
            catalog.location(SILVER),
            schemas.SILVER,
            date_column="window_date",
            dated_by="window_start",
        )
        self.gold = SnapshotTable(
            spark,
            catalog.location(GOLD),
            schemas.GOLD,
            keep_versions=RETAINED_VERSIONS,
            on_replace=partial(catalog.point_to, GOLD),
        )
        self.vehicles = SnapshotTable(
            spark,
            catalog.location(REFERENCE),
            schemas.VEHICLES,
            on_replace=partial(catalog.point_to, REFERENCE),
        )
        self.routes = SnapshotTable(
            spark, f"{root}/{REFERENCE.name}/route_bounds", schemas.ROUTES
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared directory with a unique namespace prefix."""
        root = new_workspace_path(spark, "scratch")
        return cls(spark, root, namespace_prefix=root.rpartition("/")[2] + "_")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.checkpoints}/{stream_name}"

    def has_progress(self, stream_name: str) -> bool:
        return Folder(self.spark, self.checkpoint(stream_name)).exists()

    def require_stopped(self) -> None:
        """Reject maintenance while a stream writes to a layer. Only this session is checked."""
        query_names = {
            self.catalog.prefix + layer.name for layer in (BRONZE, SILVER, GOLD)
        }
        if running := query_names & {query.name for query in self.spark.streams.active}:
            raise BatchRejectedError(f"stop the streams {sorted(running)} first")

    def feed_path(self, name: str) -> str:
        """Return the storage path of a derived table."""
        return f"{self.root}/feeds/{name}"

    def feed(self, name: str, schema: StructType) -> AppendTable:
        """Return an append-only derived table."""
        return AppendTable(self.spark, self.feed_path(name), schema)

    def live_view(self, name: str, schema: StructType) -> SnapshotTable:
        """Return a derived snapshot table that a stream replaces after each micro-batch."""
        return SnapshotTable(
            self.spark, self.feed_path(name), schema, keep_versions=RETAINED_VERSIONS
        )

    def set_up(self) -> None:
        """Register the namespaces and tables in the catalog without modifying stored data."""
        self.catalog.create_namespaces()
        self.catalog.publish(BRONZE, self.bronze)
        self.catalog.publish(SILVER, self.silver)
        for layer, table in {GOLD: self.gold, REFERENCE: self.vehicles}.items():
            table.folder.create()
            self.catalog.create_table(layer, table.schema)
            self.catalog.point_to(layer, table.current_path())

    def refresh_catalog(self) -> None:
        """Refresh the catalog entries, if registered, to reflect the latest writes."""
        if self.spark.catalog.tableExists(self.catalog.table_name(BRONZE)):
            self.set_up()

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against the latest data, using table names such as `gold.fleet_alerts`."""
        self.set_up()
        return self.spark.sql(query)

    def load_vehicles(self, vehicles: DataFrame) -> None:
        """Replace the vehicle dimension, rejecting a batch with null or duplicate vehicle IDs."""
        self._replace_register(self.vehicles, vehicles, "vehicle_id")

    def load_routes(self, bounds: DataFrame) -> None:
        """Replace the route bounding boxes, rejecting a batch with null or duplicate route IDs."""
        self._replace_register(self.routes, bounds, "route_id")

    @staticmethod
    def _replace_register(table: SnapshotTable, df: DataFrame, key: str) -> None:
        # Duplicate join keys in a reference table would fan out the readings.
        df = conform_to_schema(df, table.schema)
        require_unique(df, key)
        table.replace(df)
