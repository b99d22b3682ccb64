"""Jobs that create, load, partition and backfill tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatch import maintenance
from haulwatch.config import StreamSettings
from haulwatch.operators import lateness, register
from haulwatch.operators.changes import diff_snapshots
from haulwatch.operators.messages import encode_messages
from haulwatch.schemas import WINDOW_ID
from haulwatch.sources import layout
from haulwatch.sources.broker import FolderTopic, publish
from haulwatch.sources.catalog import BRONZE, GOLD, REFERENCE, SILVER
from haulwatch.sources.dataset import Dataset, read_stored_schema
from haulwatch.sources.lakehouse import Lakehouse


def setup_vehicle_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Create the four namespaces and load the vehicle register, rejecting null or duplicate IDs."""
    lake = Lakehouse.scratch(spark)
    lake.set_up()
    lake.load_vehicles(Dataset(spark, root).vehicles.read())
    return spark.table(lake.catalog.table_name(REFERENCE))


def create_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create an empty, commented table from each layer's stored schema and list the columns."""
    dataset = Dataset(spark, root)
    catalog = Lakehouse.scratch(spark).catalog
    catalog.create_namespaces()
    catalog.create_table(
        BRONZE, read_stored_schema(dataset.readings), partition_by=["route_id"]
    )
    catalog.create_table(SILVER, read_stored_schema(dataset.windows))
    catalog.create_table(GOLD, read_stored_schema(dataset.alerts))
    catalog.create_table(REFERENCE, read_stored_schema(dataset.vehicles))
    return catalog.describe()


def load_vehicle_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the register from CSV, quarantining invalid rows and keeping each vehicle's last row."""
    lake = Lakehouse.scratch(spark)
    maintenance.load_register_lines(lake, Dataset(spark, root).register_lines.read())
    return lake.vehicles.read()


def register_changes(spark: SparkSession, root: str) -> DataFrame:
    """Preview the vehicles that loading the CSV export would insert, delete and update."""
    dataset = Dataset(spark, root)
    csv_vehicles = register.get_accepted_vehicles(
        register.parse_register_lines(dataset.register_lines.read())
    )
    return diff_snapshots(
        dataset.vehicles.read(), csv_vehicles, compared=csv_vehicles.columns[1:]
    )


def publish_telemetry_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish stored readings as JSON messages keyed by vehicle, and return them as strings."""
    topic = FolderTopic(Lakehouse.scratch(spark).feed_path("messages"))
    publish(encode_messages(Dataset(spark, root).readings.read()), topic)
    return topic.read(spark).selectExpr(
        "kafka_partition",
        "kafka_offset",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


def write_bronze_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Write the readings partitioned by route and summarise each partition."""
    table = layout.RoutePartitionedReadings(
        spark, Lakehouse.scratch(spark).feed_path("by_route")
    )
    table.replace(Dataset(spark, root).readings.read())
    return layout.build_route_inventory(table.read())


def rebuild_silver_windows(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all of silver from the readings in batch, including late data and open windows."""
    dataset = Dataset(spark, root)
    lake = Lakehouse.scratch(spark)
    lake.load_vehicles(dataset.vehicles.read())
    maintenance.rebuild_silver(lake, dataset.readings.read(), StreamSettings())
    return lake.silver.read()


def silver_late_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Build silver from on-time readings, then backfill the windows affected by late readings."""
    readings = Dataset(spark, root).readings.read()
    lake = Lakehouse.scratch(spark)
    maintenance.rebuild_silver(
        lake, lateness.filter_on_time_readings(readings), StreamSettings()
    )
    count_cols = ("event_count", "anomaly_event_count", "late_events")
    metric_cols = ("avg_speed_kmh", "max_engine_temp_c", "min_fuel_pct")
    backfilled = maintenance.backfill_silver(lake, readings, StreamSettings())
    return backfilled.select(*WINDOW_ID, *count_cols, *metric_cols, "outcome")


def gold_replay_safe_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert windows into gold in hourly batches; an older window never overwrites a newer one.

    The last batch is merged twice to simulate a retry after a crash just before its commit.
    """
    dataset = Dataset(spark, root)
    gold = Lakehouse.scratch(spark).gold
    gold.replace(dataset.alerts.read())
    batches = maintenance.build_hourly_batches(dataset.windows.read())
    maintenance.backfill_gold(gold, batches + batches[-1:])
    return gold.read()


def refresh_alert_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Refresh driver, route name and depot in gold, which the alert merge never updates."""
    dataset = Dataset(spark, root)
    gold = Lakehouse.scratch(spark).gold
    gold.replace(dataset.alerts.read())
    return maintenance.refresh_gold_attributes(gold, dataset.vehicles.read())
