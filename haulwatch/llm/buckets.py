"""Build verified connected components from candidate buckets without a full self-join per bucket.

The functions take entries with the columns `bucket`, `node` (the item ID, a long), `traits`
(features for a cheap pairwise prefilter), `priority` (the highest is the bucket's leader) and
`previous` (the item's previous bucket, or null).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from haulwatch.llm.words import SKETCH_LONGS
from haulwatch.operators.components import connected_components, with_component
from haulwatch.operators.joins import join_aggregate
from haulwatch.sources.workspace import Materialiser

# Approximate entries per tile side. Tiling distributes a bucket's comparisons across tasks.
TILE_SIDE = 512

PairPredicate = Callable[[Column, Column], Column]
Verifier = Callable[[DataFrame], DataFrame]
Refiner = Callable[[DataFrame], DataFrame]


def find_verified_components(
    entries: DataFrame,
    prefilter: PairPredicate,
    verify: Verifier,
    store: Materialiser,
    refine: Refiner | None = None,
) -> DataFrame:
    """Return the same connected components as verifying every pair within every bucket.

    Each entry is first compared with its bucket's leader, which merges a group of duplicates in
    linear time. After that, only pairs from different components can change the result.

    Args:
        prefilter: Predicate on two entries' traits; false only if they cannot match.
        verify: Filters candidate node pairs (`a` > `b`) to confirmed matches.
        refine: See `find_cross_component_pairs`.
    """
    leader_pairs = store(_pair_with_leaders(entries, prefilter))
    initial_components = connected_components(verify(leader_pairs), store)
    labelled = store(with_component(entries, initial_components))
    remaining_pairs = find_cross_component_pairs(labelled, prefilter, store, refine)
    remaining_pairs = store(remaining_pairs.join(leader_pairs, ["a", "b"], "left_anti"))
    edges = verify(remaining_pairs).select("a", "b").union(initial_components)
    return connected_components(edges, store)


def find_cross_component_pairs(
    entries: DataFrame,
    prefilter: PairPredicate,
    store: Materialiser,
    refine: Refiner | None = None,
) -> DataFrame:
    """Return candidate pairs (`a` > `b`) that share a bucket and differ in `component`.

    The left side of the join excludes each bucket's largest component, so that component is never
    compared with itself. `refine` can populate large traits for only the entries being compared.
    """
    component_counts = entries.groupBy("bucket", "component").count()
    multi_component_buckets = (
        component_counts.groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .where("size > largest.count")
    )
    candidates = join_aggregate(entries, multi_component_buckets, "bucket")
    candidates = store(refine(candidates) if refine else candidates)
    row_tiles = ceil((col("size") - col("largest.count")) / TILE_SIDE)
    column_tiles = ceil(col("size") / TILE_SIDE)
    entry = struct("node", "component", "previous", "traits")
    non_largest = candidates.where("component != largest.component")
    left = non_largest.select(
        "bucket", _assign_tile(row_tiles), _explode_tiles(column_tiles), entry
    )
    right = candidates.select(
        "bucket", _explode_tiles(row_tiles), _assign_tile(column_tiles), entry
    )
    join_keys = ["bucket", "row", "column"]
    pairs = left.toDF(*join_keys, "one").join(
        right.toDF(*join_keys, "other"), join_keys
    )
    # Skip pairs that share a previous bucket, as they were already considered there.
    new_pairs = pairs.where("(one.previous = other.previous) IS NOT TRUE")
    return _filter_candidate_pairs(
        new_pairs.where("one.component != other.component"), prefilter
    )


def overlap_upper_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the overlap of two shingle sets from their `size` and `sketch`."""
    hamming_distance = sum(
        bit_count(one["sketch"][index].bitwiseXOR(other["sketch"][index]))
        for index in range(SKETCH_LONGS)
    )
    sketch_bound = shiftright(one["size"] + other["size"] - hamming_distance, 1)
    return least(one["size"], other["size"], sketch_bound)


def _pair_with_leaders(entries: DataFrame, prefilter: PairPredicate) -> DataFrame:
    members = entries.select(
        "bucket", struct("priority", "node", "traits").alias("one")
    )
    leaders = members.groupBy("bucket").agg(F.max("one").alias("other"))
    pairs = join_aggregate(members, leaders, "bucket").where("one.node != other.node")
    return _filter_candidate_pairs(pairs, prefilter)


def _filter_candidate_pairs(pairs: DataFrame, prefilter: PairPredicate) -> DataFrame:
    nodes = "one.node", "other.node"
    candidates = pairs.where(prefilter(col("one.traits"), col("other.traits")))
    return candidates.select(
        greatest(*nodes).alias("a"), least(*nodes).alias("b")
    ).distinct()


def _assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return explode(sequence(lit(0), num_tiles - 1))
