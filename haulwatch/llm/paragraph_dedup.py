"""Deduplicate paragraphs and long passages across documents.

Candidate paragraph pairs are found with MinHash LSH, verified by exact Jaccard similarity and
clustered into connected components. Each cluster is kept only in its first document.

Paragraph-level LSH misses a passage copied into two unrelated paragraphs, because they remain
dissimilar overall. Each run (a sliding window of `min_words` words) therefore gets its own MinHash.
Consecutive runs usually share a MinHash and are merged into spans, stored in `stretches`. Colliding
spans are compared in full, falling back to run-by-run comparison only where they differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from haulwatch.llm.buckets import overlap_upper_bound, find_verified_components
from haulwatch.llm.documents import meets_jaccard_threshold, row_key, text_bytes
from haulwatch.llm.minhash import (
    DETAIL_COLUMNS,
    SIGNATURE_COLUMNS,
    SPAN_FIELDS,
    MinHasher,
    tune_lsh_bands,
)
from haulwatch.operators.components import with_component
from haulwatch.operators.joins import join_aggregate, bloom_filtered_join
from haulwatch.sources.workspace import Materialiser, interim_steps, materialized


@dataclass(frozen=True)
class ParagraphDedup:
    """Removes paragraphs and passages that also appear in a document with a lower `doc_id`.

    A paragraph is a line of at least `min_paragraph_words` words. Consecutive shorter lines are
    merged up to a blank line, or across blank lines if both sides are still too short. A passage is
    a run of `min_words` words and may span lines. Text is tokenized on ASCII whitespace, with A-Z
    lowercased, and is searched without truncation.

    Attributes:
        width: Shingle size in words.
        threshold: Minimum Jaccard similarity of two paragraphs' shingle sets for them to match.
        recall: Probability of detecting a paragraph pair exactly at the threshold. Recall is much
            higher for more similar pairs, and identical paragraphs and passages are always found.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    seed: int = 0
    min_paragraph_words: int = 20

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, deduplicated `text` and details of the duplicates found.

        `removed` lists the removed spans as UTF-8 byte offsets into the original text, and
        `removed_bytes` is their total length. `has_repeats` is also true for the document that
        retains the first occurrence.

        Null, empty and short texts are unchanged, and text repeated only within one document is
        kept. Rows with the same id are not deduplicated against each other, and rows with a null id
        are neither modified nor cause removals. Other columns are ignored, and empty input yields
        empty output.
        """
        removals = self._cuts(docs.select(row_key(), text_bytes()))
        joined_docs = docs.select(row_key(), col("text").cast("binary")).join(
            removals, "row_key", "left"
        )
        removed_spans = coalesce("removed", array())
        retained_segments = zip_with(
            concat(array(lit(0)), removed_spans["end"]),
            concat(removed_spans["start"], array(length("text"))),
            lambda start, end: substr("text", start + 1, end - start).cast("string"),
        )
        removed_bytes = aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        return joined_docs.select(
            "row_key.doc_id",
            when(col("text").isNotNull(), array_join(retained_segments, "")).alias(
                "text"
            ),
            col("removed").isNotNull().alias("has_repeats"),
            removed_bytes.alias("removed_bytes"),
            removed_spans.alias("removed"),
        )

    def _cuts(self, texts: DataFrame) -> DataFrame:
        """Return the `removed` spans for each row that shares content with another document."""
        bands, rows_per_band = tune_lsh_bands(
            self.threshold, self.recall, self.max_hashes
        )
        hasher = MinHasher(
            self.min_words,
            self.min_paragraph_words,
            self.width,
            bands,
            rows_per_band,
            self.seed,
        )
        key_ddl = f"row_key {texts.schema['row_key'].dataType.simpleString()}"
        with interim_steps(texts.sparkSession) as materialize:
            with interim_steps(texts.sparkSession) as materialize_temp:
                signatures = materialize_temp(
                    texts.mapInArrow(hasher.sign, f"{key_ddl}, {SIGNATURE_COLUMNS}")
                )
                bands = signatures.select("row_key", explode("buckets").alias("bucket"))
                run_spans = signatures.select("row_key", inline("stretches"))
                run_spans = materialize(
                    _filter_bucket_collisions(run_spans, materialize_temp)
                )
                candidates = _filter_bucket_collisions(
                    bands, materialize_temp
                ).unionByName(_find_bucket_variants(run_spans))
                buckets_by_row = candidates.groupBy("row_key").agg(
                    collect_set("bucket").alias("shared")
                )
                shared_buckets = materialize(buckets_by_row)
            candidate_texts = bloom_filtered_join(texts, shared_buckets, "row_key")
            details = materialize(
                candidate_texts.mapInArrow(
                    hasher.detail, f"{key_ddl}, {DETAIL_COLUMNS}"
                )
            )
            paragraphs = details.select("row_key", inline("paragraphs"))
            clustered = with_component(
                paragraphs, self._clusters(paragraphs, materialize)
            )
            paragraph_spans = clustered.select(
                "row_key", "start", "end", col("component").alias("content")
            )
            passage_spans = details.select("row_key", inline("runs")).unionByName(
                run_spans.drop("bucket")
            )
            return materialized(
                _merge_spans(
                    _find_duplicate_spans(paragraph_spans.unionByName(passage_spans))
                )
            )

    def _clusters(self, paragraphs: DataFrame, materialize: Materialiser) -> DataFrame:
        """Return connected components of similar paragraphs. Equal shingle sets share a `node`."""
        unique_paragraphs = paragraphs.drop("row_key", "start", "end").dropDuplicates(
            ["node"]
        )
        nodes = materialize(
            unique_paragraphs.withColumn("size", size("shingles").cast("long"))
        )
        bucket_entries = nodes.select(
            "*", posexplode("buckets").alias("band", "bucket")
        ).select(
            "bucket",
            "node",
            get("buckets", col("band") - 1).alias("previous"),
            # The paragraph that collides in the most bands is closest to its cluster's centre.
            size("buckets").alias("priority"),
            struct("size", "sketch").alias("traits"),
        )

        def can_meet_threshold(left: Column, right: Column) -> Column:
            total_size = left["size"] + right["size"]
            return meets_jaccard_threshold(
                overlap_upper_bound(left, right), total_size, self.threshold
            )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            shingle_sets = nodes.select("node", "size", "shingles")
            overlap = size(array_intersect("of_a", "of_b")).cast("long")
            return (
                pairs.join(shingle_sets.toDF("a", "size_a", "of_a"), "a")
                .join(shingle_sets.toDF("b", "size_b", "of_b"), "b")
                .where(
                    meets_jaccard_threshold(
                        overlap, col("size_a") + col("size_b"), self.threshold
                    )
                )
            )

        return find_verified_components(
            bucket_entries, can_meet_threshold, verify_pairs, materialize
        )


def _filter_bucket_collisions(
    entries: DataFrame, materialize: Materialiser
) -> DataFrame:
    """Return the entries that share a `bucket` with at least one other entry."""
    colliding_buckets = materialize(
        entries.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return bloom_filtered_join(entries, colliding_buckets, "bucket")


def _find_bucket_variants(run_spans: DataFrame) -> DataFrame:
    """Return `bucket` and the lowest `row_key` per content hash, in buckets with several hashes."""
    spans_with_id = run_spans.where("row_key.doc_id IS NOT NULL")
    first_occurrences = spans_with_id.groupBy("bucket", "content").agg(
        F.min("row_key").alias("row_key")
    )
    bucket_flags = spans_with_id.groupBy("bucket").agg(
        (F.min("content") < F.max("content")).alias("is_mixed")
    )
    return join_aggregate(
        first_occurrences, bucket_flags.where("is_mixed"), "bucket"
    ).select("bucket", "row_key")


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return rows sharing `content` with another document, listing spans seen earlier in `cuts`."""
    doc_id = col("row_key.doc_id")
    id_bounds = F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
    shared_content = spans.groupBy("content").agg(*id_bounds).where("first < last")
    span_to_remove = when(doc_id > col("first"), struct("start", "end"))
    duplicate_spans = join_aggregate(spans, shared_content, "content").where(
        doc_id.isNotNull()
    )
    return duplicate_spans.groupBy("row_key").agg(
        collect_list(span_to_remove).alias("cuts")
    )


def _merge_spans(spans_by_row: DataFrame) -> DataFrame:
    """Merge each row's `cuts` into the sorted, non-overlapping spans `removed`."""
    # With starts and ends sorted independently, a gap occurs where a start exceeds the prior end.
    boundaries = spans_by_row.select(
        "row_key", sort_array("cuts.start"), sort_array("cuts.end")
    )
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    merged_spans = arrays_zip(merged_starts, merged_ends).cast(
        f"array<struct<{SPAN_FIELDS}>>"
    )
    return boundaries.toDF("row_key", "starts", "ends").select(
        "row_key", merged_spans.alias("removed")
    )
