"""Sigma clipping: iteratively remove each key's outliers until convergence.

Values are pre-aggregated into counts per key, which reduces even a hot key to the distinct values
its sensor can report. Low-cardinality keys run all passes on an array in a single row. The other
keys run the same passes as distributed aggregations, so no task holds a large group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    when,
)

from haulwatch.functions import alias_columns
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.workspace import materialized

MAX_VALUES_IN_ROW = 50_000


@dataclass(frozen=True)
class ClipRule:
    """Clipping settings: a pass keeps values within `deviations * stddev + slack` of the mean."""

    deviations: float = 3
    slack: float = 0.001
    max_passes: int = 10

    def __post_init__(self) -> None:
        if self.deviations < 1:
            raise ValueError("under one deviation, a pass could discard every value")

    def keeps(self, value: Column, moments: Column) -> Column:
        threshold = moments["deviation"] * self.deviations + self.slack
        return F.abs(value - moments["mean"]) <= threshold


def sigma_clip(
    df: DataFrame,
    key: str,
    value_column: str,
    rule: ClipRule,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Sigma-clip `value_column`, which must be non-null, and return one summary row per key.

    Each row has `initial_count`; `passes_used`, the number of passes that removed values; and the
    `kept_count`, `mean` and population standard `deviation` of the remaining values.
    """
    value_counts = materialized(
        df.groupBy(key, col(value_column).cast("double").alias("value")).agg(
            F.count("*").alias("weight")
        )
    )
    high_cardinality_keys = (
        value_counts.groupBy(key)
        .count()
        .where(col("count") > max_values_in_row)
        .select(key)
    )
    if high_cardinality_keys.isEmpty():
        return _clip_in_arrays(value_counts, key, rule)
    key_flags = materialized(high_cardinality_keys.withColumn("is_wide", lit(True)))
    flagged_counts = lookup_join(value_counts, key_flags, [key], spread_by=["value"])
    array_results = _clip_in_arrays(flagged_counts.where("is_wide IS NULL"), key, rule)
    return array_results.unionByName(
        _clip_distributed(flagged_counts.where("is_wide").drop("is_wide"), key, rule)
    )


def _clip_in_arrays(value_counts: DataFrame, key: str, rule: ClipRule) -> DataFrame:
    def build_state(inliers: Column, passes_used: Column) -> Column:
        return struct(
            *alias_columns(
                kept=inliers, moments=_array_moments(inliers), passes_used=passes_used
            )
        )

    def apply_pass(state: Column, _: Column) -> Column:
        def is_inlier(entry: Column) -> Column:
            return rule.keeps(entry["value"], state["moments"])

        # The values are sorted, so clipping has converged if the first and last are inliers.
        values = state["kept"]
        has_converged = is_inlier(element_at(values, 1)) & is_inlier(
            element_at(values, -1)
        )
        next_state = build_state(F.filter(values, is_inlier), state["passes_used"] + 1)
        return when(has_converged, state).otherwise(next_state)

    passes = array_repeat(lit(0), rule.max_passes)
    return (
        value_counts.groupBy(key)
        .agg(
            F.sum("weight").alias("initial_count"),
            sort_array(collect_list(struct("value", "weight"))).alias("tallies"),
        )
        .withColumn(
            "end", aggregate(passes, build_state(col("tallies"), lit(0)), apply_pass)
        )
        .select(key, "initial_count", "end.passes_used", "end.moments.*")
    )


def _array_moments(value_counts: Column) -> Column:
    """Compute the count, mean and stddev of a value-count array with weighted Welford updates."""

    def merge(acc: Column, entry: Column) -> Column:
        count = acc["count"] + entry["weight"]
        delta = entry["value"] - acc["mean"]
        mean_increment = delta * entry["weight"] / count
        sum_squares = acc["squares"] + delta * mean_increment * acc["count"]
        return struct(
            *alias_columns(
                count=count, mean=acc["mean"] + mean_increment, squares=sum_squares
            )
        )

    def finish(acc: Column) -> Column:
        stddev = sqrt(acc["squares"] / acc["count"])
        return struct(
            *alias_columns(kept_count=acc["count"], mean=acc["mean"], deviation=stddev)
        )

    initial_value = expr("struct(0L AS count, 0D AS mean, 0D AS squares)")
    return aggregate(value_counts, initial_value, merge, finish)


def _clip_distributed(value_counts: DataFrame, key: str, rule: ClipRule) -> DataFrame:
    moments = col("moments")
    has_converged = rule.keeps(col("lowest"), moments) & rule.keeps(
        col("highest"), moments
    )
    inliers = materialized(value_counts)
    history = latest_stats = _compute_moments_by_key(inliers, key)
    for _ in range(rule.max_passes):
        unconverged = latest_stats.where(~has_converged)
        if unconverged.isEmpty():
            break
        joined = lookup_join(
            inliers, unconverged, [key], spread_by=["value"], how="inner"
        )
        inliers = materialized(
            joined.where(rule.keeps(col("value"), moments)).select(*inliers.columns)
        )
        latest_stats = _compute_moments_by_key(inliers, key)
        history = history.unionByName(latest_stats)
    results = history.groupBy(key).agg(
        F.max("moments.kept_count").alias("initial_count"),
        (F.count("*") - 1).cast("int").alias("passes_used"),
        min_by(moments, "moments.kept_count").alias("moments"),
    )
    return results.select(key, "initial_count", "passes_used", "moments.*")


def _compute_moments_by_key(value_counts: DataFrame, key: str) -> DataFrame:
    """Compute each key's min, max and moments, using two-pass variance for numerical stability."""
    means = value_counts.groupBy(key).agg(
        expr("sum(value * weight) / sum(weight) AS mean")
    )
    moments = struct(
        F.sum("weight").alias("kept_count"),
        F.min("mean").alias("mean"),
        expr("sqrt(sum(weight * pow(value - mean, 2)) / sum(weight))").alias(
            "deviation"
        ),
    )
    return materialized(
        lookup_join(value_counts, means, [key], spread_by=["value"], how="inner")
        .groupBy(key)
        .agg(
            *alias_columns(
                lowest=F.min("value"), highest=F.max("value"), moments=moments
            )
        )
    )
