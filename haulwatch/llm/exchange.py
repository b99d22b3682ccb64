"""Exchange clustering of words for a class bigram model (Kneser and Ney, 1993).

Words are represented by integer ids called units. Spark aggregates their bigram counts by the
neighbour's class, producing a unit-by-class matrix. Each exchange pass runs on that matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit

# Convergence threshold: stop once a pass gains less log-likelihood than this, in nats per bigram.
MIN_GAIN = 1e-3


def exchange_clustering(
    bigrams: DataFrame, n_units: int, n_classes: int, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return each unit's class and the class transition counts.

    `bigrams` has the units `left` and `right` and their `count`. The lowest unit ids, which should
    be the most frequent, start in singleton classes. All others start in the last class.
    """
    classes = np.minimum(np.arange(n_units), n_classes - 1)
    neighbour_counts = _count_neighbours_by_class(bigrams, classes, n_classes)
    transitions = _sum_by_class(neighbour_counts, classes)[:, :n_classes]
    for _ in range(max_passes):
        new_classes = _run_exchange_pass(neighbour_counts, classes)
        if np.array_equal(new_classes, classes):
            break
        neighbour_counts = _count_neighbours_by_class(bigrams, new_classes, n_classes)
        new_transitions = _sum_by_class(neighbour_counts, new_classes)[:, :n_classes]
        gain = log_likelihood(new_transitions) - log_likelihood(transitions)
        if gain > 0:
            classes = new_classes
            transitions = new_transitions
        if gain < MIN_GAIN * transitions.sum():
            break
    return classes, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def _count_neighbours_by_class(
    bigrams: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return one row per unit with counts of each following class, then of each preceding class."""
    class_lookup = from_json(lit(str(classes.tolist())), "array<int>")
    width = 2 * n_classes
    left = col("left").cast("long")
    right = col("right").cast("long")
    cells = array(
        left * width + class_lookup[right],
        right * width + n_classes + class_lookup[left],
    )
    cell_counts = (
        bigrams.select(explode(cells).alias("cell"), "count")
        .groupBy("cell")
        .sum("count")
    )
    cell_ids, counts = map(pa.ChunkedArray.to_numpy, cell_counts.toArrow().columns)
    neighbour_counts = np.zeros(len(classes) * width)
    neighbour_counts[cell_ids] = counts
    return neighbour_counts.reshape(-1, width)


def _run_exchange_pass(neighbour_counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Greedily reassign each unit to the class with the largest log-likelihood gain.

    Neighbour counts are not updated during the pass, so they reflect the classes at its start.
    """
    classes, counts = classes.copy(), _sum_by_class(neighbour_counts, classes)
    terms = _x_log_x(counts)
    sizes = counts.sum(axis=1) / 2
    for unit in np.flatnonzero(neighbour_counts.any(axis=1)):
        nonzero = np.flatnonzero(neighbour_counts[unit])
        unit_counts = neighbour_counts[unit, nonzero]
        old_class = classes[unit]
        size = unit_counts.sum() / 2
        counts[old_class, nonzero] -= unit_counts
        sizes[old_class] -= size
        terms[old_class] = _x_log_x(counts[old_class])
        gains = (_x_log_x(counts[:, nonzero] + unit_counts) - terms[:, nonzero]).sum(
            axis=1
        )
        best_class = classes[unit] = np.argmax(
            gains - 2 * (_x_log_x(sizes + size) - _x_log_x(sizes))
        )
        counts[best_class, nonzero] += unit_counts
        sizes[best_class] += size
        terms[best_class] = _x_log_x(counts[best_class])
    return classes


def _sum_by_class(neighbour_counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    sums = np.zeros((neighbour_counts.shape[1] // 2, neighbour_counts.shape[1]))
    np.add.at(sums, classes, neighbour_counts)
    return sums


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
