"""Arrow UDFs for the Jaccard join: range-partition sets by n-gram hash and count per fragment."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from haulwatch.llm.bundles import SHARED_NODE, compute_bundle_hashes, max_bundle_counts
from haulwatch.llm.words import (
    ShingleSets,
    TokenizedTexts,
    iter_chunks,
    list_array,
    sizes_to_offsets,
    run_offsets,
)

# A block holds two packed arrays of equal length, with `part` as the shuffle key.
BLOCK_SCHEMA = "part long, nodes binary, values binary"

SET_SCHEMA = "node long, size long, sketch array<long>, segments array<array<long>>"

Batches = Iterator[pa.RecordBatch]


def name_sets(batches: Batches, width: int, threshold: Fraction) -> Batches:
    """Yield each `row_key` with its set's digest (`node`), `size` and maximum `bundles` count."""
    for chunk in iter_chunks(batches):
        sets = _build_shingle_sets(chunk, width)
        columns = {
            "row_key": chunk["row_key"],
            "node": sets.digests(),
            "size": sets.sizes,
        }
        yield pa.record_batch(
            columns | {"bundles": max_bundle_counts(sets.sizes, threshold)}
        )


def cut_corpus(
    batches: Batches, width: int, threshold: Fraction, parts: int
) -> Batches:
    """Deduplicate each chunk's n-gram bundles and pack them into blocks by fragment.

    Within a fragment, a bundle is identified by the low 32 bits of its hash. Colliding bundles
    both count as shared, which at worst prevents a set from being pruned.
    """
    for chunk in iter_chunks(batches):
        bundles, owners = _find_unique_owners(
            *compute_bundle_hashes(_build_shingle_sets(chunk, width), threshold)
        )
        yield _pack_blocks(
            _assign_fragments(bundles, parts), owners, bundles.astype(np.uint32)
        )


def count_private_ngrams(fragment: pa.Table, parts: int) -> pa.Table:
    """Count the n-gram bundles unique to each node in this fragment and pack them as blocks."""
    nodes, ngrams = _unpack_blocks(fragment)
    nodes, counts = np.unique(_find_unique_owners(ngrams, nodes)[1], return_counts=True)
    return pa.table(_pack_blocks(nodes % parts, nodes, counts.astype(np.uint32)))


def sum_private_ngrams(blocks: pa.Table) -> pa.Table:
    counts = pa.table(list(_unpack_blocks(blocks)), names=["node", "count"])
    sums = counts.group_by("node", use_threads=False).aggregate([("count", "sum")])
    return pa.table(
        {"node": sums["node"], "private": sums["count_sum"].cast(pa.int64())}
    )


def cut_sets(batches: Batches, width: int, fragments: int) -> Batches:
    """Yield each text's shingle set as a `SET_SCHEMA` row, with one segment per fragment."""
    for chunk in iter_chunks(batches):
        sets = _build_shingle_sets(chunk, width)
        row_offsets = np.arange(len(chunk) + 1)
        segment_ids = sets.owners() * fragments + _assign_fragments(
            sets.shingles, fragments
        )
        lengths = np.bincount(segment_ids, minlength=len(chunk) * fragments)
        segments = list_array(sizes_to_offsets(lengths), sets.shingles.view(np.int64))
        yield pa.record_batch(
            {
                "node": sets.digests(),
                "size": sets.sizes,
                "sketch": sets.sketches(),
                "segments": list_array(row_offsets * fragments, segments),
            }
        )


def _build_shingle_sets(chunk: pa.RecordBatch, width: int) -> ShingleSets:
    tokens = TokenizedTexts(chunk["text"])
    return tokens.shingle_sets(tokens.offsets[:-1], np.diff(tokens.offsets), width)


def _assign_fragments(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """Assign each 64-bit hash to one of `fragments` equal-width ranges."""
    shift = np.uint64(32)
    return (((hashes >> shift) * np.uint64(fragments)) >> shift).astype(np.int64)


def _find_unique_owners(
    ngrams: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct n-gram with its owning node, or `SHARED_NODE` if it has several."""
    order = np.argsort(ngrams)
    ngrams, nodes = ngrams[order], nodes[order]
    starts = run_offsets(ngrams)[:-1]
    min_nodes = np.minimum.reduceat(nodes, starts)
    max_nodes = np.maximum.reduceat(nodes, starts)
    return ngrams[starts], np.where(min_nodes == max_nodes, min_nodes, SHARED_NODE)


def _pack_blocks(
    parts: np.ndarray, nodes: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per partition, clustering equal nodes to improve shuffle compression."""
    order = np.argsort((parts << 32) | (nodes & 0xFFFFFFFF))
    parts, nodes, values = parts[order], nodes[order], values[order]
    offsets = run_offsets(parts)
    packed = (
        pa.array(
            [column[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )
        for column in (nodes, values)
    )
    return pa.record_batch(
        [parts[offsets[:-1]], *packed], names=["part", "nodes", "values"]
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    nodes, values = (b"".join(blocks[name].to_pylist()) for name in ("nodes", "values"))
    return np.frombuffer(nodes, np.int64), np.frombuffer(values, np.uint32)
