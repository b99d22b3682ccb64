"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index for one shard. For each query in one block, it accumulates every term's
weighted postings into a dense score array and selects the top k with a partial sort. The per-shard
results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from haulwatch.llm.words import sizes_to_offsets

# Inner products cannot overflow int64 if both vectors' squared norms are below this limit.
MAX_SQUARED_NORM = 9e18

HIT_COLUMNS = ("query_id", "id", "score")


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors to sparse integer form: `id`, `terms` and their non-zero `weights`.

    Each component x becomes floor(scale * x). Rows are dropped if the id or vector is null, or if
    the vector has a null or non-finite component or a norm large enough for scores to overflow.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    dense_vectors = df.select(col(id_column).cast("long"), scaled).toDF("id", "scaled")
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = dense_vectors.where(
        col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    entries = transform(
        "scaled",
        lambda x, index: struct(index.alias("terms"), floor(x).alias("weights")),
    )
    sparse_vectors = valid_vectors.withColumn(
        "entries", F.filter(entries, lambda entry: entry["weights"] != 0)
    )
    return sparse_vectors.select("id", "entries.terms", "entries.weights")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `id` and `score` for each query's top `k` candidates.

    Both inputs are sparse vectors as returned by `quantize_vectors`; other columns are ignored.
    Every candidate is ranked, with a score of 0 if it shares no terms with the query. Ties go to
    the lower id. Inputs are deduplicated by id, keeping the lexicographically greatest vector. If
    there are fewer than `k` candidates, all are returned; if there are none, the result is empty.
    """
    queries, n_blocks = _partition_vectors(queries, block_queries, "block")
    candidates, n_shards = _partition_vectors(candidates, shard_rows, "shard")
    hits = (
        queries.withColumn("shard", _explode_partition_ids(n_shards))
        .groupBy("block", "shard")
        .cogroup(
            candidates.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            lambda query_block, shard: _search_shard(
                query_block, shard, k, exclude_own_id
            ),
            "query_id long, id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int, partition_column: str
) -> tuple[DataFrame, int]:
    """Return the vectors deduplicated by id with a hash partition id, and the partition count."""
    n_partitions = max(1, math.ceil(vectors.count() / rows_per_partition))
    unique_vectors = vectors.groupBy("id").agg(
        F.max(struct("terms", "weights")).alias("vector")
    )
    partition_id = pmod(xxhash64("id"), lit(n_partitions)).cast("int")
    return (
        unique_vectors.select("id", "vector.*", partition_id.alias(partition_column)),
        n_partitions,
    )


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    hits = [np.empty((len(HIT_COLUMNS), 0), np.int64)]
    if len(query_block) and len(shard):
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        postings = _build_inverted_index(shard)
        offsets, terms, weights = (
            column.tolist() for column in _to_csr_arrays(query_block)
        )
        for query_id, start, end in zip(
            query_block["id"].to_pylist(), offsets, offsets[1:]
        ):
            scores = np.zeros(len(ids), np.int64)
            for term, query_weight in zip(terms[start:end], weights[start:end]):
                if term in postings:
                    row_indices, posting_weights = postings[term]
                    np.add.at(scores, row_indices, query_weight * posting_weights)
            top_indices = _top_k_indices(scores, k + 1)
            top_indices = (
                top_indices[ids[top_indices] != query_id]
                if exclude_own_id
                else top_indices
            )[:k]
            hits.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    ]
                )
            )
    return pa.table(list(np.hstack(hits)), names=HIT_COLUMNS)


def _to_csr_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors in CSR format: row offsets, flattened terms and flattened weights."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        sizes_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy()),
        terms,
        weights,
    )


def _build_inverted_index(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    offsets, terms, weights = _to_csr_arrays(shard)
    row_indices = np.repeat(np.arange(len(shard)), np.diff(offsets))
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    posting_lists = (
        np.split(column[order], starts[1:])
        for column in (row_indices, weights.astype(np.int64))
    )
    return dict(zip(unique_terms.tolist(), zip(*posting_lists)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, breaking ties by lower index."""
    cutoff_index = max(0, len(scores) - k)
    candidate_indices = np.flatnonzero(
        scores >= np.partition(scores, cutoff_index)[cutoff_index]
    )
    return candidate_indices[np.argsort(-scores[candidate_indices], kind="stable")[:k]]
