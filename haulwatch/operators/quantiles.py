"""Exact percentiles of large integer columns, without a global sort or single-task aggregation.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module uses
iterative histogram refinement instead. The first pass counts values in logarithmic buckets, so
outliers add no cost. Each later pass splits only the buckets that contain a target rank. Only
bucket counts are shuffled or collected, and their number is bounded by the two constants below.
Two or three passes are typical, and six are enough for any bigint.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, signum

from haulwatch.functions.conditions import first_match

BUCKETS_PER_DOUBLING = 256
BUCKETS_PER_SPLIT = 4096


class _Bucket(NamedTuple):
    """A histogram bucket of `size` values from `column`, with observed min `low` and max `high`."""

    column: str
    low: int
    high: int
    size: int


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at zero-based `rank` within `bucket`."""

    bucket: _Bucket
    rank: int

    @property
    def is_done(self) -> bool:
        return self.bucket.low == self.bucket.high or self.rank in (
            0,
            self.bucket.size - 1,
        )

    @property
    def value(self) -> int:
        return self.bucket.high if self.rank else self.bucket.low

    def narrowed(self, buckets: Iterable[_Bucket]) -> _RankSearch:
        """Return a search over the sub-bucket containing the target rank. `buckets` must be sorted."""
        rank = self.rank
        for sub_bucket in buckets:
            if (
                sub_bucket.column == self.bucket.column
                and sub_bucket.low >= self.bucket.low
            ):
                if rank < sub_bucket.size:
                    return _RankSearch(sub_bucket, rank)
                rank -= sub_bucket.size
        raise RuntimeError("the rows changed between two passes")


def exact_percentiles(
    df: DataFrame, fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated percentiles for each column of `df`.

    All columns must be integers. Nulls are ignored, and columns with no non-null values are omitted.
    """
    values = df.unpivot([], df.columns, "column", "value").where("value IS NOT NULL")
    buckets = _count_buckets(values, _log_bucket())
    positions = {
        root: [fraction * (root.size - 1) for fraction in fractions]
        for root in _merge_buckets_by_column(buckets)
    }
    searches = {
        (root, rank): _RankSearch(root, rank).narrowed(buckets)
        for root in positions
        for position in positions[root]
        for rank in (math.floor(position), math.ceil(position))
    }
    while pending := {
        key: search for key, search in searches.items() if not search.is_done
    }:
        sub_buckets = _count_buckets(
            values, _sub_bucket_start({search.bucket for search in pending.values()})
        )
        searches |= {
            key: search.narrowed(sub_buckets) for key, search in pending.items()
        }

    def interpolate(root: _Bucket, position: float) -> float:
        lower = searches[root, math.floor(position)].value
        upper = searches[root, math.ceil(position)].value
        return lower + (upper - lower) * (position % 1)

    return {
        root.column: [interpolate(root, position) for position in positions[root]]
        for root in positions
    }


def _log_bucket() -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in `value`."""
    value = col("value").cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * BUCKETS_PER_DOUBLING)


def _sub_bucket_start(buckets: Iterable[_Bucket]) -> Column:
    """Return the lower bound of the value's equal-width sub-bucket, or null if outside `buckets`."""
    column = col("column")
    value = col("value").cast("bigint")
    return first_match(
        (
            (column == name) & value.between(low, high),
            value - (value - low) % ((high - low) // BUCKETS_PER_SPLIT + 1),
        )
        for name, low, high, _ in sorted(buckets)
    )


def _count_buckets(values: DataFrame, bucket_key: Column) -> list[_Bucket]:
    counts = (
        values.where(bucket_key.isNotNull())
        .groupBy("column", bucket_key.alias("bucket"))
        .agg(F.min("value"), F.max("value"), count("*"))
        .drop("bucket")
    )
    return sorted(_Bucket(*row) for row in counts.collect())


def _merge_buckets_by_column(buckets: Sequence[_Bucket]) -> Iterable[_Bucket]:
    """Merge the sorted `buckets` into one root bucket per column."""
    for column in {bucket.column for bucket in buckets}:
        children = [bucket for bucket in buckets if bucket.column == column]
        yield _Bucket(
            column,
            children[0].low,
            children[-1].high,
            sum(child.size for child in children),
        )
