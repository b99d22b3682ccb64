"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

The sets are partitioned vertically (Rong et al., 2017): n-grams are range-partitioned into
fragments by their 64-bit hash, and each fragment is processed independently.

1. Pruning: each fragment counts the n-gram bundles unique to one set. The total bounds that set's
   overlap with any other, which eliminates documents that cannot have a match.
2. Prefix filtering: the remaining sets are paired on their rarest n-grams, since similar sets must
   share at least one of them.
3. Verification: each pair's per-fragment overlaps are summed and checked against the threshold.

No step produces false negatives, barring a 64-bit hash collision. Documents with identical sets
share one `node` throughout, so exact duplicates are never expanded into pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    lead,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from haulwatch.llm.buckets import (
    overlap_upper_bound,
    find_cross_component_pairs,
    find_verified_components,
)
from haulwatch.llm.bundles import max_private_ratio
from haulwatch.llm.documents import (
    to_fraction,
    wrap_with_row_key,
    meets_jaccard_threshold,
    row_key,
    text_bytes,
)
from haulwatch.llm.fragments import (
    BLOCK_SCHEMA,
    SET_SCHEMA,
    count_private_ngrams,
    cut_corpus,
    cut_sets,
    name_sets,
    sum_private_ngrams,
)
from haulwatch.operators.components import with_component
from haulwatch.operators.joins import (
    join_aggregate,
    apply_bloom_filter,
    bloom_filtered_join,
)
from haulwatch.sources.workspace import Materialiser, interim_steps, materialized

# Target bundle count per fragment, which determines how many fragments the corpus is split into.
BUNDLES_PER_FRAGMENT = 2_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is tokenised on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with
    fewer than `width` words produces one shingle. A null or blank text has an empty set and matches
    nothing. Repeated rows are treated like any other duplicates, and a null `doc_id` is used as the
    component ID only if the component has no non-null ID. Columns other than `doc_id` and `text`
    are ignored, and empty input produces empty output.

    Attributes:
        fragments: Number of partitions used to compute each candidate pair's overlap.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Run the full similarity join and return the membership and links DataFrames.

        Membership has `doc_id`, `n_shingles` and `set_id` for each row. Links has `set_a` >
        `set_b`, `overlap` and `jaccard` for each pair of distinct sets that meets the threshold.
        """
        members = materialized(self._members(docs))
        with interim_steps(docs.sparkSession) as materialize:
            sets = materialize(self._linkable_sets(docs, members, materialize))
            entries = materialize(self._rarest_ngrams(sets)).withColumn(
                "component", col("node")
            )
            add_sketches = partial(_with_sketches, sets=sets)
            pairs = materialize(
                find_cross_component_pairs(
                    entries, self._may_link, materialize, add_sketches
                )
            )
            links = materialized(self._similar(pairs, sets))
        return (
            members.select("row_key.doc_id", "size", "node").toDF(
                "doc_id", "n_shingles", "set_id"
            ),
            links.toDF("set_a", "set_b", "overlap", "jaccard"),
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum connected ID).

        Pairs that are already connected are skipped, so this is much cheaper than `links` for
        large clusters of near-duplicates.
        """
        assignments = self._grouped(docs).select(
            "row_key.doc_id", "size", "keeper.doc_id"
        )
        return assignments.toDF("doc_id", "n_shingles", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest `doc_id` in each component, preserving all columns."""
        duplicate_keys = (
            self._grouped(docs).where("row_key != keeper").select("row_key")
        )
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy(xxhash64("document"))
        )
        unique_rows = (
            wrap_with_row_key(docs).withColumn("number", row_number).where("number = 1")
        )
        return unique_rows.join(duplicate_keys, "row_key", "left_anti").select(
            "document.*"
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's `row_key`, `size` and `keeper` (its component's canonical row key)."""
        with interim_steps(docs.sparkSession) as materialize:
            members = materialize(self._members(docs))
            sets = materialize(self._linkable_sets(docs, members, materialize))
            components = find_verified_components(
                materialize(self._rarest_ngrams(sets)),
                self._may_link,
                lambda pairs: self._similar(
                    materialize(self._close_by_sketch(pairs, sets)), sets
                ),
                materialize,
                refine=partial(_with_sketches, sets=sets),
            )
            assignments = materialized(
                with_component(members.drop("bundles"), components)
            )
        sort_key = struct(col("row_key.doc_id").isNull(), "row_key")
        first_keys = assignments.groupBy("component").agg(
            F.min(sort_key)["row_key"].alias("first")
        )
        canonical_key = when(col("size") > 0, col("first")).otherwise(col("row_key"))
        joined = join_aggregate(assignments, first_keys, "component")
        return joined.select("row_key", "size", canonical_key.alias("keeper"))

    def _members(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(row_key(), text_bytes())
        schema = texts.select("row_key").schema.add("node", "long").add("size", "long")
        assign_set_ids = partial(
            name_sets, width=self.width, threshold=to_fraction(self.threshold)
        )
        return texts.mapInArrow(assign_set_ids, schema.add("bundles", "long"))

    def _linkable_sets(
        self, docs: DataFrame, members: DataFrame, materialize: Materialiser
    ) -> DataFrame:
        """Return the distinct sets that share enough n-grams with the corpus to be candidates."""
        threshold = to_fraction(self.threshold)
        total_bundles = members.agg(F.sum("bundles")).first()[0] or 0
        # Each set's ID is shuffled to and from all of its fragments, so use no more than needed.
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, math.ceil(total_bundles / BUNDLES_PER_FRAGMENT))
        partition_bundles = partial(
            cut_corpus, width=self.width, threshold=threshold, parts=n_partitions
        )
        private_counts = (
            docs.select(text_bytes())
            .mapInArrow(partition_bundles, BLOCK_SCHEMA)
            .groupBy("part")
            .applyInArrow(
                lambda blocks: count_private_ngrams(blocks, n_partitions), BLOCK_SCHEMA
            )
            .groupBy("part")
            .applyInArrow(sum_private_ngrams, "node long, private long")
        )
        n_private = coalesce("private", lit(0))
        max_ratio = max_private_ratio(threshold)
        representative_keys = materialize(
            members.where("size > 0")
            .groupBy("node")
            .agg(F.min("row_key").alias("row_key"), F.min("size").alias("size"))
            .join(private_counts, "node", "left")
            .where(
                n_private * max_ratio.denominator <= col("size") * max_ratio.numerator
            )
            .select("row_key")
        )
        partition_sets = partial(cut_sets, width=self.width, fragments=self.fragments)
        texts = bloom_filtered_join(
            docs.select(row_key(), text_bytes()), representative_keys, "row_key"
        )
        return (
            texts.select("text")
            .mapInArrow(partition_sets, SET_SCHEMA)
            .dropDuplicates(["node"])
        )

    def _rarest_ngrams(self, sets: DataFrame) -> DataFrame:
        """Build a bucket entry for each n-gram that could be a similar pair's rarest shared one.

        `reach` counts the set's n-grams that are at least as frequent, bounding the pair's overlap.
        Each set has many entries, so `sketch` is left null (imposing no bound) until it is needed.
        """
        threshold = to_fraction(self.threshold)
        postings = sets.select("node", explode(flatten("segments")).alias("bucket"))
        shared_ngrams = postings.groupBy("bucket").count().where("count > 1")
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
        null_sketch = lit(None).cast("array<long>").alias("sketch")
        return (
            join_aggregate(postings, shared_ngrams, "bucket")
            .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
            .withColumn("previous", lead("bucket").over(frequency_window))
            .join(sets.select("node", "size"), "node")
            .where(
                col("reach") * threshold.denominator
                >= col("size") * threshold.numerator
            )
            .select(
                "bucket",
                "node",
                "previous",
                (col("reach") - col("size")).alias("priority"),
                struct("size", "reach", null_sketch).alias("traits"),
            )
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        max_overlap = least(
            left["reach"], right["reach"], overlap_upper_bound(left, right)
        )
        return meets_jaccard_threshold(
            max_overlap, left["size"] + right["size"], self.threshold
        )

    def _close_by_sketch(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the pairs whose sketch-based upper bound on overlap meets the threshold."""
        sketches = sets.select("node", struct("size", "sketch"))
        joined = pairs.join(sketches.toDF("a", "one"), "a").join(
            sketches.toDF("b", "other"), "b"
        )
        left, right = col("one"), col("other")
        max_overlap = overlap_upper_bound(left, right)
        total_size = left["size"] + right["size"]
        return joined.where(
            meets_jaccard_threshold(max_overlap, total_size, self.threshold)
        ).select("a", "b")

    def _similar(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the materialised `pairs` whose summed per-fragment overlap meets the threshold."""
        total_size = col("size_a") + col("size_b")
        overlap = col("overlap")
        return (
            pairs.join(_get_pair_segments(sets, pairs, "a"), "a")
            .join(_get_pair_segments(sets, pairs, "b"), ["b", "fragment"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(
                F.sum(size(array_intersect("segment_a", "segment_b"))).alias("overlap")
            )
            .where(meets_jaccard_threshold(overlap, total_size, self.threshold))
            .select(
                "a", "b", "overlap", (overlap / (total_size - overlap)).alias("jaccard")
            )
        )


def _with_sketches(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Populate each entry's `traits.sketch` field from its set."""
    traits = col("traits").withField("sketch", col("sketch"))
    joined = entries.join(sets.select("node", "sketch"), "node")
    return joined.withColumn("traits", traits).drop("sketch")


def _get_pair_segments(sets: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Return non-empty set segments for one `side` of the pairs, plus Bloom false positives."""
    candidate_sets = apply_bloom_filter(
        sets.withColumnRenamed("node", side), pairs, side
    )
    segments = candidate_sets.select(side, "size", posexplode("segments")).where(
        "size(col) > 0"
    )
    return segments.toDF(side, f"size_{side}", "fragment", f"segment_{side}")


def with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other similar rows, to the `JaccardJoin.links` membership."""
    member_counts = members.where("n_shingles > 0").groupBy("set_id").count()
    edges = links.select("set_a", "set_b")
    neighbours = edges.union(edges.select("set_b", "set_a")).toDF("set_id", "partner")
    neighbour_counts = neighbours.join(
        member_counts.toDF("partner", "count"), "partner"
    ).select("set_id", "count")
    totals = (
        neighbour_counts.union(member_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return join_aggregate(members, totals, "set_id", "left").fillna({"n_links": 0})
