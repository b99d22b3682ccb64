"""Spark catalog registration for the four lakehouse namespaces and their tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from haulwatch.schemas import schema_of
from haulwatch.sources.live import LiveTable


@dataclass(frozen=True)
class Layer:
    """Catalog metadata for a layer's namespace and table."""

    name: str
    comment: str
    table: str
    table_comment: str


BRONZE = Layer(
    "bronze",
    "Readings as they arrived",
    "raw_telemetry",
    "One row per message; only appended to",
)
SILVER = Layer(
    "silver",
    "Statistics derived from the readings",
    "vehicle_window_stats",
    "One row per vehicle, route and closed window",
)
GOLD = Layer(
    "gold",
    "State that dashboards read",
    "fleet_alerts",
    "The current alert of each vehicle",
)
REFERENCE = Layer(
    "reference",
    "Registers that describe the fleet",
    "vehicle_dimension",
    "Driver, route, rating and depot of each vehicle",
)
LAYERS = (BRONZE, SILVER, GOLD, REFERENCE)

COLUMN_COMMENTS = {
    "event_time": "The clock of the device",
    "kafka_enqueue_time": "When the broker stored the message",
    "ingestion_time": "When this row was stored",
    "alert_type": "The label that the device sent",
    "severity": "CRITICAL, HIGH, MEDIUM, LOW or NORMAL",
    "alert_status": "OPEN or RESOLVED",
    "speed_pct_of_max": "Average speed in percent of the rated speed",
}


@dataclass(frozen=True)
class Catalog:
    """Catalog entries for the layers stored under `root`.

    `prefix` is prepended to every namespace so that multiple deployments can share a metastore.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def namespace(self, layer: Layer) -> str:
        return f"`{self.prefix}{layer.name}`"

    def table_name(self, layer: Layer) -> str:
        return f"{self.namespace(layer)}.{layer.table}"

    def location(self, layer: Layer) -> str:
        return f"{self.root}/{layer.name}/{layer.table}"

    def create_namespaces(self) -> None:
        """Create any missing namespaces."""
        for layer in LAYERS:
            location = f"{self.root}/{layer.name}"
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} "
                f"COMMENT {_quote_sql_string(layer.comment)} LOCATION {_quote_sql_string(location)}"
            )

    def create_table(
        self, layer: Layer, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the layer's table if it does not exist. An existing table is left unchanged."""
        name = self.table_name(layer)
        location = self.location(layer)
        self._create(name, schema, partition_by, layer.table_comment, location)

    def publish(self, layer: Layer, table: LiveTable) -> None:
        """Create or replace the layer's view of `table`'s current rows, with its date column."""
        name = self.table_name(layer)
        partitions = table.partitions
        view_columns = [*table.schema.names, table.date_column]
        queries = []
        for segment in table.sections():
            segment_table = f"{name}_{segment.name}"
            schema = schema_of(table.schema, partitions)
            self._create(
                segment_table,
                schema,
                partitions.names,
                f"Read {name}",
                segment.folder.path,
            )
            if segment.is_sink:
                self.spark.catalog.refreshTable(segment_table)
            else:
                self.spark.catalog.recoverPartitions(segment_table)
            queries.append(
                f"SELECT {', '.join(view_columns)} FROM {segment_table} WHERE {segment.condition}"
            )
        columns_ddl = ", ".join(
            _add_column_comment(column, f"`{column}`") for column in view_columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) COMMENT {_quote_sql_string(layer.table_comment)} "
            f"AS {' UNION ALL '.join(queries)}"
        )

    def point_to(self, layer: Layer, path: str) -> None:
        """Set the location of the layer's table to `path` if the table exists."""
        if self.spark.catalog.tableExists(self.table_name(layer)):
            self.spark.sql(
                f"ALTER TABLE {self.table_name(layer)} SET LOCATION {_quote_sql_string(path)}"
            )

    def describe(self) -> DataFrame:
        """Return one row per column of every table in the four namespaces."""
        descriptions = [
            self.spark.sql(f"DESCRIBE TABLE {self.namespace(layer)}.`{table}`").select(
                lit(layer.name).alias("layer"),
                lit(table).alias("table_name"),
                col("col_name").alias("column_name"),
                "data_type",
            )
            for layer in LAYERS
            for table in self._tables_in(layer)
        ]
        # DESCRIBE lists partition columns a second time, under headings that start with '#'.
        return (
            reduce(DataFrame.unionByName, descriptions)
            .where("column_name != '' AND column_name NOT LIKE '#%'")
            .groupBy("layer", "table_name", "column_name", "data_type")
            .agg((count("*") > 1).alias("is_partition"))
        )

    def _create(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        comment: str,
        location: str,
    ) -> None:
        columns_ddl = ", ".join(map(_column_definition, schema))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet "
            f"{partition_clause} COMMENT {_quote_sql_string(comment)} LOCATION {_quote_sql_string(location)}"
        )

    def _tables_in(self, layer: Layer) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace(layer)}").collect()
        return [row.tableName for row in tables if not row.isTemporary]


def _column_definition(column: StructField) -> str:
    return _add_column_comment(
        column.name, f"`{column.name}` {column.dataType.simpleString()}"
    )


def _add_column_comment(column: str, definition: str) -> str:
    comment = COLUMN_COMMENTS.get(column)
    return (
        f"{definition} COMMENT {_quote_sql_string(comment)}" if comment else definition
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
