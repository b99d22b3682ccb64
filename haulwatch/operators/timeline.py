"""Skew-resistant window functions over each key's ordered rows.

`Window.partitionBy("vehicle_id")` sorts all of a vehicle's rows in one task, and one high-volume
device can account for a third of the table. A `Timeline` splits such a hot key into slices of
consecutive rows, evaluates the window function within each slice, and corrects the result with a
one-row summary of the other slices. Slice boundaries are sampled, but they affect only load
balancing, not the results.

Only keys larger than a partition are split. The number of boundaries and summaries therefore depends
on the shuffle partition count rather than the data size, so they are safe to collect and broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulwatch.functions import ColumnOrName, alias_columns
from haulwatch.operators.joins import null_safe_join
from haulwatch.sources.workspace import Materialiser, materialized

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

# Slicing needs a second pass over a key's rows, so it only pays off for keys well above partition size.
MIN_SLICE_BOUNDARIES = 6

# Identifies a slice: its index within the key, and the hot key's ID (null for unsliced keys).
SLICE_ID = ("_slice", "_busy_key")


@dataclass(frozen=True)
class _SlicedWindowFunction:
    """A window function on a named column, split into four steps to give exact results over slices.

    Attributes:
        within: Evaluates the window function within one slice.
        summary: Aggregates a slice to a single value. Also receives each row's sort key.
        across: Evaluates a window function over the slice summaries of one key.
        merge: Combines the `within` and `across` columns into the final result.
    """

    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[str, str], Column]


def _lag(name: str, window: WindowSpec) -> Column:
    return expr(f"lag(`{name}`) IGNORE NULLS").over(window)


def _lead(name: str, window: WindowSpec) -> Column:
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _max_before(name: str, window: WindowSpec) -> Column:
    return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_before(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _running_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _last_non_null(name: str, place: Column) -> Column:
    return max_by(name, when(isnotnull(name), place))


def _first_non_null(name: str, place: Column) -> Column:
    return min_by(name, when(isnotnull(name), place))


def _add_slice_offset(within: str, across: str) -> Column:
    return col(within) + zeroifnull(across)


_PREVIOUS = _SlicedWindowFunction(_lag, _last_non_null, _lag, coalesce)
_FOLLOWING = _SlicedWindowFunction(_lead, _first_non_null, _lead, coalesce)
_MAX_BEFORE = _SlicedWindowFunction(
    _max_before, lambda name, _: F.max(name), _max_before, greatest
)
_RUNNING_SUM = _SlicedWindowFunction(
    _running_sum, lambda name, _: F.sum(name), _sum_before, _add_slice_offset
)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key, in ascending order. Construct with `of` or `one_per_place`.

    A row's sort key ("place") is its values in the `order` columns. Rows with the same key and sort
    key have no deterministic order and always fall in the same slice.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        store: Materialiser = materialized,
    ) -> Timeline:
        """Build a timeline from `df`, slicing hot keys. With no `keys`, all rows form one sequence.

        `df` is materialised once with `store`, then counted and sampled.
        """
        unsliced = cls._whole(store(df), keys, order)
        return unsliced._sliced(unsliced._cut_points())

    @classmethod
    def one_per_place(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *tiebreakers: Column,
    ) -> Timeline:
        """Like `of`, but deduplicate on `keys` and `order`, keeping the first row by `tiebreakers`."""
        unsliced = cls._whole(materialized(df), keys, order)
        hot_keys = unsliced._cut_points()
        if any(hot_keys["_is_crowded"].to_pylist()):
            # Duplicates could fill a whole slice, so drop them before the window shuffle.
            unsliced = replace(unsliced, rows=unsliced.rows.distinct())
        return unsliced._sliced(hot_keys)._first_per_place(tiebreakers)

    @classmethod
    def _whole(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        if keys:
            return cls(df, tuple(keys), tuple(order))
        return cls(df.withColumn("_all", lit(0)), ("_all",), tuple(order))

    def frame(self) -> DataFrame:
        """Return the DataFrame with all columns added so far, excluding internal ones."""
        return self.rows.drop("_all", *SLICE_ID)

    def where(self, condition: Column | str) -> Timeline:
        return replace(self, rows=self.rows.where(condition))

    def previous(self, **exprs: ColumnOrName) -> Timeline:
        """Add the previous non-null value of each expression."""
        return self._add(_PREVIOUS, exprs)

    def following(self, **exprs: ColumnOrName) -> Timeline:
        """Add the next non-null value of each expression."""
        return self._add(_FOLLOWING, exprs)

    def max_before(self, **exprs: ColumnOrName) -> Timeline:
        """Add the maximum of each expression over all preceding rows."""
        return self._add(_MAX_BEFORE, exprs)

    def running_sum(self, **exprs: ColumnOrName) -> Timeline:
        """Add the running sum of each expression, including the current row. Values must be non-null."""
        return self._add(_RUNNING_SUM, exprs)

    def dense_rank(self, score_col: str, name: str) -> Timeline:
        """Add the dense rank of `score_col`, which must be the first order column and non-null.

        Ranks start at 1 and have no gaps; ties share a rank. Additional order columns allow a
        large group of tied rows to be split across slices.
        """
        is_new_score = ~equal_null(score_col, "_earlier")
        return (
            self.previous(_earlier=score_col)
            ._count(is_new_score, name)
            ._drop("_earlier")
        )

    def runs(self, flag_col: str, name: str) -> Timeline:
        """Number each key's runs of consecutive rows where `flag_col` is true, starting at 1.

        Keeps only the rows in each run and the row that terminates it, which shares its number.
        """
        is_set = col(flag_col)
        was_set = col("_earlier").eqNullSafe(True)
        run_rows = self.previous(_earlier=flag_col).where(is_set | was_set)
        return run_rows._count(is_set & ~was_set, name)._drop("_earlier")

    def _first_per_place(self, tiebreakers: Sequence[Column]) -> Timeline:
        sort_key = struct(*self.order)
        window = self._window.orderBy(*self.order, *tiebreakers)
        flagged = self.rows.withColumn(
            "_is_repeat", sort_key.eqNullSafe(lag(sort_key).over(window))
        )
        return replace(self, rows=flagged.where("NOT _is_repeat").drop("_is_repeat"))

    def _count(self, condition: Column, name: str) -> Timeline:
        return self.running_sum(**{name: condition.cast("int")})

    def _drop(self, name: str) -> Timeline:
        return replace(self, rows=self.rows.drop(name))

    @property
    def _window(self) -> WindowSpec:
        # Partition by `_busy_key` too, so that filters on it can be pushed down through windows.
        partition_cols = (*self.keys, *SLICE_ID) if self.is_sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _add(
        self, function: _SlicedWindowFunction, exprs: Mapping[str, ColumnOrName]
    ) -> Timeline:
        inputs = self.rows.select("*", *alias_columns(**exprs))
        window = self._window
        df = inputs.withColumns({name: function.within(name, window) for name in exprs})
        if not self.is_sliced:
            return replace(self, rows=df)

        across_cols = {name: f"_across_{name}" for name in exprs}
        sort_key = struct(*self.order)
        across_window = Window.partitionBy("_busy_key").orderBy("_slice")
        summaries = (
            inputs.where("_busy_key IS NOT NULL")
            .groupBy(*SLICE_ID)
            .agg(
                *(
                    function.summary(name, sort_key).alias(across_cols[name])
                    for name in exprs
                )
            )
            .coalesce(1)
            .withColumns(
                {
                    name: function.across(name, across_window)
                    for name in across_cols.values()
                }
            )
        )
        # Collect to truncate lineage; otherwise reusing the rows would double the plan on every call.
        corrections = df.sparkSession.createDataFrame(summaries.toArrow())
        corrected = (
            df.join(broadcast(corrections), list(SLICE_ID), "left")
            .withColumns(
                {name: function.merge(name, across_cols[name]) for name in exprs}
            )
            .drop(*across_cols.values())
        )
        return replace(self, rows=corrected)

    def _sliced(self, hot_keys: pa.Table) -> Timeline:
        if not hot_keys.num_rows:
            return self
        indexed_keys = hot_keys.append_column(
            "_busy_key", pa.array(range(len(hot_keys)), pa.int32())
        )
        boundaries = self.rows.sparkSession.createDataFrame(indexed_keys).drop(
            "_is_crowded"
        )
        df = null_safe_join(self.rows, broadcast(boundaries), self.keys, "left")
        max_boundaries = max(map(len, hot_keys["_cuts"]))
        return replace(self, rows=self._with_slice(df, max_boundaries), is_sliced=True)

    def _with_slice(self, df: DataFrame, max_boundaries: int) -> DataFrame:
        """Replace `_cuts` with `_slice`, the count of boundaries at or before the row (binary search)."""
        sort_key = struct(*self.order)
        slice_index = col("_slice")
        df = df.withColumn("_slice", lit(0))
        for power in reversed(range(max_boundaries.bit_length())):
            candidate_index = slice_index + 2**power
            is_at_or_after = get("_cuts", candidate_index - 1) <= sort_key
            df = df.withColumn(
                "_slice", when(is_at_or_after, candidate_index).otherwise(slice_index)
            )
        # The optimizer traces join keys back through projections, which would triple the size of
        # this expression on every iteration. `explode` acts as an optimization barrier.
        return df.drop("_cuts").withColumn("_slice", explode(array(slice_index)))

    def _cut_points(self) -> pa.Table:
        """Return each hot key's sorted slice boundaries and whether they contain duplicates."""
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_size = num_partitions * SLICES_PER_PARTITION * SAMPLES_PER_SLICE
        sort_keys = sort_array(collect_list(struct(*self.order)))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        duplicates = F.filter(
            "_cuts", lambda boundary, index: boundary == get("_cuts", index + 1)
        )
        return (
            self.rows.select(*self.keys, *self.order)
            .sample(fraction=sample_size / max(sample_size, self.rows.count()), seed=0)
            .groupBy(*self.keys)
            .agg(boundaries.alias("_cuts"))
            .where(size("_cuts") >= MIN_SLICE_BOUNDARIES)
            .withColumn("_is_crowded", size(duplicates) > 0)
            .toArrow()
        )
