"""Sample from possibly overlapping sources to match target mixture weights.

Document sizes are aggregated by pattern: the set of sources a document belongs to. A min-cost flow
over these totals allocates each pattern's words to its sources while minimising repetition. Each
pattern's documents are then assigned cumulative offsets in a seeded order, and its sources get
consecutive intervals that wrap around at the pattern's total size. A document is sampled once for
each time an interval covers its midpoint.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulwatch.llm.flow import (
    Arc,
    Pattern,
    Source,
    allocate_capped_targets,
    min_cost_max_flow,
)
from haulwatch.session import create_local_df
from haulwatch.sources.workspace import materialized

# The flow is solved on the driver, so the number of source combinations must be capped.
MAX_PATTERNS = 100_000

# Sort key ranges per shuffle partition for each pattern. Each range is summed independently.
RANGES_PER_PARTITION = 16


@dataclass(frozen=True)
class Mix:
    """The sampling plan returned by `mix_sources`.

    Attributes:
        documents: Each input row as the struct `document`, with its `size`, its sample count
            (`repeats`) and a breakdown of that count by source (`draws`).
        sources: Each `source` with its `source_size`, `target` and allocated words (`routed`).
            Allocations fall short only if overlapping sources together need more than is available.
    """

    documents: DataFrame
    sources: DataFrame

    def corpus(self) -> DataFrame:
        """Return one row per sampled copy, adding or overwriting a 1-based `copy` column."""
        copy_number = explode(sequence(lit(1), "repeats")).alias("copy")
        sampled_docs = self.documents.where("repeats > 0").select(
            "document", copy_number
        )
        numbered_doc = col("document").withField("copy", col("copy"))
        return sampled_docs.select(numbered_doc.alias("document")).select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    sources: Column,
    size: Column,
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> Mix:
    """Sample whole documents so that each source's word count approximates its share of `budget`.

    A source deviates from its allocation by at most one document's size per contributing pattern.
    The result is deterministic for a given seed and input, regardless of row order or partitioning;
    ties on id are broken by the other columns. Duplicate rows count as separate documents, and null
    is a valid source. Documents with a null or zero size, or with no weighted source, are never
    sampled. Empty input yields empty output.

    Args:
        weights: The weight of each source. Unlisted sources are ignored.
        sources: An array of the sources that a document belongs to.
        size: A document's word or token count.
        budget: Number of words to sample. Defaults to the total size of documents in `weights`'
            sources.
        max_repeats: Maximum number of times a document is sampled. Targets are capped to match.
    """
    spark = docs.sparkSession
    weighted_sources = from_json(lit(json.dumps(list(weights))), "array<string>")
    n_ranges = RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1)
    keyed_docs = docs.select(
        struct("*").alias("document"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        to_json(
            array_sort(array_intersect(coalesce(sources, array()), weighted_sources))
        ).alias("pattern"),
        sort_key.alias("place"),
        floor(sort_key / 2.0**63 * n_ranges).alias("range"),
    )
    range_totals = materialized(
        keyed_docs.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
    )

    pattern_keys, pattern_sizes = _collect_patterns(range_totals)
    source_sizes = dict.fromkeys(weights, 0)
    for pattern, n_words in pattern_sizes.items():
        for source in pattern:
            source_sizes[source] += n_words
    if budget is None:
        budget = sum(n_words for pattern, n_words in pattern_sizes.items() if pattern)
    limits = {source: max_repeats * n_words for source, n_words in source_sizes.items()}
    targets = allocate_capped_targets(weights, limits, budget)
    quotas = {source: round(n_words) for source, n_words in targets.items()}
    flow = min_cost_max_flow(pattern_sizes, quotas, max_repeats)
    return Mix(
        _sample_documents(
            keyed_docs,
            range_totals,
            _build_source_intervals(spark, flow, pattern_keys, pattern_sizes),
        ),
        _build_summary(spark, flow, source_sizes, targets),
    )


def _collect_patterns(
    range_totals: DataFrame,
) -> tuple[dict[Pattern, str], dict[Pattern, int]]:
    """Collect each pattern's JSON key and word count, ordered by ascending number of sources."""
    rows = (
        range_totals.groupBy("pattern")
        .agg(F.sum("words"))
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"over {MAX_PATTERNS} combinations of sources: merge the smaller sources"
        )
    parsed = [(tuple(json.loads(key)), key, n_words) for key, n_words in sorted(rows)]
    parsed.sort(key=lambda entry: len(entry[0]))
    return {pattern: key for pattern, key, _ in parsed}, {
        pattern: n_words for pattern, _, n_words in parsed
    }


def _build_source_intervals(
    spark: SparkSession,
    flow: Mapping[Arc, int],
    pattern_keys: Mapping[Pattern, str],
    pattern_sizes: Mapping[Pattern, int],
) -> DataFrame:
    """Return each pattern's total size (`loop`) and consecutive source intervals (`stretches`)."""
    records = []
    for pattern, pattern_size in pattern_sizes.items():
        intervals, start = [], 0
        for source in pattern:
            if n_words := flow.get((pattern, source)):
                intervals.append(
                    {"source": source, "start": start, "end": start + n_words}
                )
                start += n_words
        records.append(
            {
                "pattern": pattern_keys[pattern],
                "loop": pattern_size,
                "stretches": intervals,
            }
        )
    schema = "pattern string, loop long, stretches array<struct<source:string,start:long,end:long>>"
    return create_local_df(spark, records, StructType.fromDDL(schema))


def _sample_documents(
    keyed_docs: DataFrame, range_totals: DataFrame, intervals: DataFrame
) -> DataFrame:
    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative_words = F.sum("words").over(
        cumulative_window.partitionBy("pattern").orderBy("range")
    )
    range_offsets = range_totals.select(
        "pattern", "range", (cumulative_words - col("words")).alias("before")
    )
    range_window = cumulative_window.partitionBy("pattern", "range").orderBy(
        "place", xxhash64("document")
    )
    midpoint = col("before") + F.sum("size").over(range_window) - ceil(col("size") / 2)

    def count_repeats(interval: Column) -> Column:
        start, end = (
            ceil((interval[bound] - col("middle")) / col("loop"))
            for bound in ("start", "end")
        )
        repeats = when(col("size") > 0, end - start).otherwise(0).cast("int")
        return struct(interval["source"].alias("source"), repeats.alias("repeats"))

    draws = F.filter(
        transform("stretches", count_repeats), lambda draw: draw["repeats"] > 0
    )
    total_repeats = aggregate("draws", lit(0), lambda acc, draw: acc + draw["repeats"])
    return (
        keyed_docs.join(range_offsets.join(intervals, "pattern"), ["pattern", "range"])
        .withColumn("middle", midpoint)
        .select("document", "size", draws.alias("draws"))
        .withColumn("repeats", total_repeats)
    )


def _build_summary(
    spark: SparkSession,
    flow: Mapping[Arc, int],
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
) -> DataFrame:
    allocations: dict[Source, int] = defaultdict(int)
    for (_, source), n_words in flow.items():
        allocations[source] += n_words
    records = [
        {
            "source": name,
            "source_size": size,
            "target": targets[name],
            "routed": allocations[name],
        }
        for name, size in source_sizes.items()
    ]
    schema = StructType.fromDDL(
        "source string, source_size long, target double, routed long"
    )
    return create_local_df(spark, records, schema)
