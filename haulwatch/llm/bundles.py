"""Partition-based signatures (n-gram bundles) for cheaply pruning sets from a similarity join.

At a given `level`, the n-gram hash space is partitioned into 2**level equal ranges. A bundle is a
set's n-grams within one range. It is private if no other set has the same bundle, meaning the set
differs from all others in that range. Similar sets differ in few n-grams, so a set with many
private bundles cannot have a match.

As a corpus grows, common n-grams stop being unique to one set, but combinations usually stay so.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from haulwatch.llm.words import ShingleSets, ranges, run_offsets, mix_hashes

# Sentinel node ID for bundles not attributed to any set. Equal to the ID of the empty set.
SHARED_NODE = 0

# Below this threshold, ranges are too narrow to save any work, so each n-gram is its own bundle.
MIN_THRESHOLD = Fraction(4, 5)


def max_private_ratio(threshold: Fraction) -> Fraction:
    """Return the maximum ratio of private bundles to n-grams for a set that has a match."""
    if threshold < MIN_THRESHOLD:
        return 1 - threshold
    # A range can also differ because of an n-gram present only in the other set.
    return (1 - threshold) / threshold


def compute_bundle_hashes(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bundle's hash and the node ID it is attributed to if private.

    A set's bundles are counted at the level determined by its size. The set is also partitioned at
    the levels of its potential matches, so their bundles can be detected as shared.
    """
    if threshold < MIN_THRESHOLD:
        return sets.shingles, sets.digests()[sets.owners()]
    # Build one group per (set, level) combination.
    min_levels, max_levels = _candidate_level_bounds(sets.sizes, threshold)
    set_idx = np.repeat(np.arange(len(sets.sizes)), max_levels - min_levels + 1)
    levels = ranges(min_levels, max_levels - min_levels + 1)
    sizes = sets.sizes[set_idx]
    nodes = np.where(
        levels == _level_for_size(sizes, threshold),
        sets.digests()[set_idx],
        SHARED_NODE,
    )

    ngrams = sets.shingles[ranges(sets.offsets[set_idx], sizes)]
    group_ids = np.repeat(np.arange(len(set_idx)), sizes)
    range_ids = ngrams >> np.repeat((64 - levels).astype(np.uint64), sizes)
    bundle_offsets = run_offsets((group_ids << 32) | range_ids.view(np.int64))[:-1]
    hash_sums = np.add.reduceat(ngrams, bundle_offsets)
    group_ids = group_ids[bundle_offsets]
    return mix_hashes(hash_sums + levels[group_ids].astype(np.uint64)), nodes[group_ids]


def max_bundle_counts(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum number of bundles `compute_bundle_hashes` emits for each set size."""
    if threshold < MIN_THRESHOLD:
        return sizes
    min_levels, max_levels = _candidate_level_bounds(sizes, threshold)
    return np.minimum(
        (2 << max_levels) - (1 << min_levels), sizes * (max_levels - min_levels + 1)
    )


def _level_for_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the lowest level whose range count exceeds 1.5x the private-bundle pruning cutoff."""
    ratio = max_private_ratio(threshold)
    prune_cutoff = sizes * ratio.numerator // ratio.denominator + 1
    return np.ceil(np.log2(prune_cutoff + prune_cutoff // 2 + 1)).astype(np.int64)


def _candidate_level_bounds(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the levels of the smallest and largest possible matching sets for each set size."""
    min_sizes = sizes * threshold.numerator // threshold.denominator
    max_sizes = sizes * threshold.denominator // threshold.numerator
    return _level_for_size(min_sizes, threshold), _level_for_size(max_sizes, threshold)
