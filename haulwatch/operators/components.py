"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from haulwatch.operators.joins import join_aggregate
from haulwatch.sources.workspace import Materialiser

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000
EDGE_SCHEMA = "a long, b long"


def connected_components(
    edges: DataFrame, materialize: Materialiser, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the minimum node ID reachable over edges `a`-`b`.

    The minimum node of each component is omitted from the output; see `with_component`.

    Edges are contracted within each partition, then large-star and small-star steps (Kiveris et
    al., 2014) propagate minima until the graph is a star forest. Neighbours are only combined in
    aggregations, so high-degree nodes are safe. Each iteration is persisted with `materialize`.
    """
    contract = partial(_contract_blocks, block_size=edges_per_task)
    edges = materialize(edges.select("a", "b").where("a != b"))
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    edges = materialize(
        edges.coalesce(num_partitions).mapInArrow(contract, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        updated_edges = _small_star(_large_star(edges)).repartition(num_partitions, "a")
        edges = materialize(updated_edges.mapInArrow(contract, EDGE_SCHEMA))
    return edges.toDF("node", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node pointing to a smaller node has degree 1. Assumes `a` > `b`."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return nodes.where("side = 0 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("a").agg(F.min("b")).toDF("b", "least")
    joined = join_aggregate(edges, min_neighbours, "b", "left")
    return joined.select("a", coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_aggregate(
        edges, edges.groupBy("a").agg(F.min("b").alias("least")), "a"
    )
    source_node = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return joined.select(source_node, "least").toDF("a", "b").distinct()


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    block, edge_count = [], 0
    for batch in batches:
        block.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        edge_count += len(batch)
        if edge_count >= block_size:
            yield contract_to_stars(np.hstack(block))
            block, edge_count = [], 0
    if edge_count:
        yield contract_to_stars(np.hstack(block))


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star whose edges point directly to its minimum node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[parent[is_leaf]]})
