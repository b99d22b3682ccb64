"""Nearest-neighbour search for healthy vehicles that can take over a load, without a cross join.

Positions are indexed in a hierarchical grid of cubic cells, traversed top-down for each vehicle that
needs relief. At each level, a cell is pruned if enough eligible vehicles are provably closer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
)

from haulwatch.functions.positions import (
    AXES,
    EARTH_RADIUS_KM,
    great_circle_distance_km,
    is_valid_coordinate,
    vector_norm,
    to_cartesian,
)
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.sources.workspace import materialized

# Cell side length at each grid level. The root cell contains the whole globe.
CELL_SIDES_KM = (16384, 1024, 128, 16, 1, 1 / 16)

# Distances are ranked in whole metres, so a candidate up to a metre farther can still win a tie.
DISTANCE_TOLERANCE_KM = 0.0011


def find_nearest_relief_vehicles(
    alerts: DataFrame, vehicles: DataFrame, k: int = 3
) -> DataFrame:
    """Find the `k` nearest relief vehicles for each vehicle with an open critical alert.

    Candidates must have a resolved alert status and at least the same capacity. A vehicle with
    unknown capacity can be relieved by any with known capacity, but is never a candidate itself.
    Distances are ranked in whole metres, with ties broken by the lowest vehicle ID. Vehicles without
    valid coordinates are excluded.
    """
    position_columns = "last_lat", "last_lon"
    located_alerts = alerts.where(is_valid_coordinate(*position_columns)).withColumn(
        "point", to_cartesian(*position_columns)
    )
    fleet = with_vehicle_attributes(
        located_alerts.select(
            "vehicle_id", "alert_status", "severity", "window_end", "point"
        ),
        vehicles,
        ["capacity_kg", "driver_name"],
        spread_by=(),
    )
    # Among vehicles with the same position and capacity (e.g. at a depot), only the first k qualify.
    colocated_rank = row_number().over(
        Window.partitionBy("point", "capacity_kg").orderBy("vehicle_id")
    )
    healthy_vehicles = fleet.where(
        "alert_status = 'RESOLVED' AND capacity_kg IS NOT NULL"
    )
    candidates = materialized(
        healthy_vehicles.withColumn("turn", colocated_rank).where(col("turn") <= k)
    )
    cells = materialized(_summarise_cells(candidates, k))

    critical_vehicles = fleet.where("alert_status = 'OPEN' AND severity = 'CRITICAL'")
    frontier = critical_vehicles.select(
        "vehicle_id", "point", "capacity_kg", _cell_id(0).alias("parent")
    )
    for level in range(1, len(CELL_SIDES_KM)):
        frontier = _expand_to_child_cells(
            frontier, cells.where(col("level") == level), k
        )

    candidates_by_cell = candidates.select(
        _cell_id(-1).alias("parent"), struct("*").alias("relief")
    )
    sort_keys = F.round(col("distance_km") * 1000), "relief.vehicle_id"
    rank = row_number().over(Window.partitionBy("vehicle_id").orderBy(*sort_keys))
    return (
        lookup_join(frontier, candidates_by_cell, ["parent"], ["vehicle_id"], "inner")
        .where(_has_sufficient_capacity(col("relief.capacity_kg")))
        .withColumn(
            "distance_km", great_circle_distance_km(col("point"), col("relief.point"))
        )
        .withColumn("relief_rank", rank)
        .where(col("relief_rank") <= k)
        .selectExpr(
            "vehicle_id",
            "relief_rank",
            "relief.vehicle_id AS relief_vehicle_id",
            "relief.driver_name AS relief_driver_name",
            "relief.capacity_kg AS relief_capacity_kg",
            "relief.window_end AS relief_seen_at",
            "distance_km",
        )
    )


def _summarise_cells(candidates: DataFrame, k: int) -> DataFrame:
    """Return each non-empty cell with its parent, candidate bounding box and top `k` capacities."""
    levels = (
        struct(
            lit(n).alias("level"),
            _cell_id(n - 1).alias("parent"),
            _cell_id(n).alias("cell"),
        )
        for n in range(1, len(CELL_SIDES_KM))
    )
    keys = ["level", "parent", "cell"]
    cell_members = candidates.select("point.*", "capacity_kg", inline(array(*levels)))
    bounding_boxes = cell_members.groupBy(*keys).agg(
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("capacity_kg")))
    top_by_capacity = (
        cell_members.withColumn("rank", rank).where(col("rank") <= k).groupBy(*keys)
    )
    return bounding_boxes.join(
        top_by_capacity.agg(collect_list("capacity_kg").alias("capacities")), keys
    )


def _expand_to_child_cells(frontier: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Expand the search frontier one level, pruning cells that cannot contain a top-`k` candidate."""
    axis_deltas = [
        (col("low")[axis] - col("point")[axis], col("point")[axis] - col("high")[axis])
        for axis in AXES
    ]
    min_distance = vector_norm([greatest(*deltas, lit(0.0)) for deltas in axis_deltas])
    max_distance = vector_norm([least(*deltas) for deltas in axis_deltas])
    vehicle_window = Window.partitionBy("vehicle_id")
    cumulative_count = F.sum("suitable").over(vehicle_window.orderBy("farthest"))
    search_radius = F.min(when(col("within_reach") >= k, col("farthest"))).over(
        vehicle_window
    )
    return (
        lookup_join(frontier, cells, ["parent"], ["vehicle_id"], "inner")
        .withColumn("suitable", size(F.filter("capacities", _has_sufficient_capacity)))
        .where("suitable > 0")
        .withColumn("farthest", max_distance)
        .withColumn("within_reach", cumulative_count)
        .withColumn("reach", search_radius)
        .where(isnull("reach") | (min_distance <= col("reach") + DISTANCE_TOLERANCE_KM))
        .select("vehicle_id", "point", "capacity_kg", col("cell").alias("parent"))
    )


def _cell_id(level: int) -> Column:
    """Return the ID of the cell containing `point` at `level`, packed as 20 bits per axis."""
    side_km = CELL_SIDES_KM[level]
    x, y, z = (floor((col("point")[axis] + EARTH_RADIUS_KM) / side_km) for axis in AXES)
    return (x * 2**20 + y) * 2**20 + z


def _has_sufficient_capacity(capacity: Column) -> Column:
    return isnull("capacity_kg") | (capacity >= col("capacity_kg"))
