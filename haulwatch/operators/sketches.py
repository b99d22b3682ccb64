"""Approximate percentiles per group, using a two-stage aggregation of KLL sketches.

Each map task emits one sketch per group. On a very large table these would overload the group's
single reduce task, so they are first merged into a fixed number of salt buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from haulwatch.functions import ColumnOrName, column

# At this size, a sketch takes under 200 KB and has a rank error below 0.04% with 99% confidence.
# It is exact for up to this many values.
SKETCH_SIZE = 8192

NUM_SALTS = 256


def group_with_salt(df: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by `keys` and a salt column for the first stage of a two-stage aggregation."""
    return df.withColumn("_lane", spark_partition_id() % NUM_SALTS).groupBy(
        *keys, "_lane"
    )


def quantile_sketch_agg(value: ColumnOrName) -> Column:
    """Return the first-stage aggregate, which builds a KLL sketch of the non-null values."""
    return kll_sketch_agg_double(column(value).cast("double"), SKETCH_SIZE)


def estimated_percentiles(sketch_col: str, **quantiles: float) -> list[Column]:
    """Return a named second-stage aggregate per quantile. Groups with no values yield null."""
    merged = kll_merge_agg_double(sketch_col, SKETCH_SIZE)
    has_values = kll_sketch_get_n_double(merged) > 0
    ranks = lit(list(quantiles.values()))
    estimates = when(has_values, kll_sketch_get_quantile_double(merged, ranks))
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
