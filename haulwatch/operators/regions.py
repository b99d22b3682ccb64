"""Connected-component labelling of adjacent grid cells.

Cells are first labelled locally within small square tiles. Only edges at tile boundaries go through
the distributed connected-components step, so no task needs more than one tile's cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, floor, struct

from haulwatch.operators.components import (
    contract_to_stars,
    connected_components,
    with_component,
)
from haulwatch.sources.workspace import interim_steps, materialized

TILE_SIZE = 32


def label_regions(cells: DataFrame, extent: int, tile: int = TILE_SIZE) -> DataFrame:
    """Add a `region` column to `cells`, which must be distinct with `y` and `x` in `range(extent)`.

    Cells are adjacent if they share an edge or a corner (8-connectivity). Each region is identified
    by the (y, x) struct of its minimum cell.
    """
    # Pad by one column so the end of a row is not adjacent to the start of the next.
    stride = extent + 1
    neighbour_offsets = (1, stride - 1, stride, stride + 1)
    y, x, cell, min_cell = map(col, ("y", "x", "cell", "component"))
    index_columns = {
        "cell": y.cast("bigint") * stride + x,
        "tile": floor(y / tile) * stride + floor(x / tile),
    }
    with interim_steps(cells.sparkSession) as materialize:
        indexed_cells = materialize(cells.withColumns(index_columns))
        tiles = indexed_cells.select("tile", "cell").groupBy("tile")
        local_labels = tiles.applyInArrow(
            _make_tile_labeler(neighbour_offsets), "cell long, node long"
        )
        joined = indexed_cells.join(local_labels, "cell", "left")
        local_components = materialize(
            joined.withColumn("node", coalesce("node", cell))
        )

        boundary_cells = local_components.where(
            (y % tile).isin(0, tile - 1) | (x % tile).isin(0, tile - 1)
        )
        neighbour_cell = explode(
            array(*(cell + offset for offset in neighbour_offsets))
        )
        neighbours = boundary_cells.select("node", neighbour_cell).toDF("a", "cell")
        edges = neighbours.join(
            boundary_cells.select("node", cell).toDF("b", "cell"), "cell"
        )
        components = connected_components(
            edges.select("a", "b").distinct(), materialize
        )
        region = struct(floor(min_cell / stride), min_cell % stride).cast(
            "struct<y:int,x:int>"
        )
        labelled = with_component(local_components, components)
        return materialized(labelled.select(*cells.columns, region.alias("region")))


def _make_tile_labeler(
    neighbour_offsets: tuple[int, ...],
) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow function that labels the connected components within a tile.

    It maps each cell to its component's minimum cell (`node`), omitting the minimum cell itself.
    """

    def label_tile(tile: pa.Table) -> pa.Table:
        cells = tile["cell"].to_numpy()
        candidate_edges = np.hstack(
            [np.stack([cells, cells + offset]) for offset in neighbour_offsets]
        )
        stars = contract_to_stars(
            candidate_edges[:, np.isin(candidate_edges[1], cells)]
        )
        return pa.table(stars).rename_columns(["cell", "node"])

    return label_tile
