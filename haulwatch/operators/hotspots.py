"""Grid-based detection of geographic anomaly hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, floor

from haulwatch.functions.severity import is_anomaly
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.regions import label_regions
from haulwatch.operators.selection import distinct_readings

CELLS_PER_DEGREE = 100


def find_hotspot_regions(
    readings: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    min_anomalies: int = 3,
    min_anomaly_pct: int = 10,
) -> DataFrame:
    """Return one row per region of adjacent hotspot cells, identified by its minimum cell.

    A grid cell is a hotspot if its readings meet both `min_anomalies` and `min_anomaly_pct`.
    """
    min_cell_lat = -90 * cells_per_degree
    min_cell_lon = -180 * cells_per_degree
    gridded = readings.where(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    ).withColumns(
        {
            "y": (floor(col("lat") * cells_per_degree) - min_cell_lat).cast("int"),
            "x": (floor(col("lon") * cells_per_degree) - min_cell_lon).cast("int"),
            "is_anomaly": is_anomaly("event_type"),
        }
    )
    anomaly_count = col("anomalies")
    hotspot_cells = (
        distinct_readings(gridded, "y", "x", "is_anomaly")
        .groupBy("y", "x")
        .agg(count("*").alias("readings"), count_if("is_anomaly").alias("anomalies"))
        .where(anomaly_count >= min_anomalies)
        .where(anomaly_count * 100 >= col("readings") * min_anomaly_pct)
    )
    regions = label_regions(hotspot_cells, extent=360 * cells_per_degree + 1)

    totals = regions.groupBy("region").agg(
        count("*").alias("cell_count"),
        F.sum("readings").alias("reading_count"),
        F.sum(anomaly_count).alias("anomaly_count"),
    )
    anomalous_vehicles = (
        gridded.where("is_anomaly").select("y", "x", "vehicle_id").distinct()
    )
    vehicle_counts = (
        lookup_join(
            anomalous_vehicles,
            regions.select("y", "x", "region"),
            ["y", "x"],
            ["vehicle_id"],
            "inner",
        )
        .groupBy("region")
        .agg(count_distinct("vehicle_id").alias("vehicle_count"))
    )
    return totals.join(vehicle_counts, "region").select(
        (col("region.y") + min_cell_lat).alias("cell_lat"),
        (col("region.x") + min_cell_lon).alias("cell_lon"),
        "cell_count",
        "reading_count",
        "anomaly_count",
        "vehicle_count",
    )
