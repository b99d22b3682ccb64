"""Detect benchmark items in documents, using only built-in Spark functions.

A short item in a long document has a Jaccard similarity near zero, so the search uses containment
instead: the fraction of the item's shingles that appear in the document.

Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and indexed by a bottom-k
MinHash sketch whose length is tuned per partition. The threshold bounds how many of an item's
shingles a matching document can lack. The sketch is longer than that, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    when,
    xxhash64,
)

from haulwatch.llm.documents import (
    to_fraction,
    wrap_with_row_key,
    row_key,
    text_or_empty,
)
from haulwatch.operators.joins import apply_bloom_filter, bloom_filtered_join
from haulwatch.sources.workspace import interim_steps, materialized

# Letters, combining marks and digits. Matching ignores case, punctuation and whitespace.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each character is a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]\p{M}*"
)


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents that contain at least `threshold` of a benchmark item's `width`-word shingles.

    A benchmark has the columns `item_id` and `text`. Texts are searched in full, without truncation.
    An item of fewer than `width` words forms a single shingle, so it must appear in full. Documents
    and items with null text or no words never match.
    The threshold is inclusive. Null ids are reported as null, and duplicate rows match only once.
    Other columns are ignored. With an empty benchmark, no document is flagged.

    Attributes:
        min_hits: Sketches are sized so that a match hits at least this many of their hashes, which
            keeps a common phrase from making a document a candidate.
        max_broadcast_entries: Maximum number of index entries, 32 bytes each, for a broadcast join.
            A larger index uses a shuffle join.
        min_chars: Minimum number of letters and digits for an item of fewer than `width` words.
            Shorter items are skipped as common phrases. Set to 0 to search for every item.
    """

    width: int = 5
    threshold: float = 0.8
    min_hits: int = 2
    max_broadcast_entries: int = 2_000_000
    min_chars: int = 12

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id` and the exact `containment` of every match."""
        return self._matches(docs, benchmark).select(
            "row_key.doc_id", "item_id", "containment"
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and the maximum `containment` per row."""
        grouped = self._matches(docs, benchmark).groupBy("row_key")
        summary = grouped.agg(
            count("*").alias("n_items"), F.max("containment").alias("highest")
        )
        return (
            docs.select(row_key())
            .join(summary, "row_key", "left")
            .select(
                "row_key.doc_id",
                col("n_items").isNotNull().alias("contaminated"),
                coalesce("n_items", lit(0)).alias("n_items"),
                coalesce("highest", lit(0.0)).alias("containment"),
            )
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark item, preserving all columns."""
        matched_keys = self._matches(docs, benchmark).select("row_key")
        return (
            wrap_with_row_key(docs)
            .join(matched_keys, "row_key", "left_anti")
            .select("document.*")
        )

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        item_key = xxhash64("item_id", "text").alias("item")
        texts = docs.select(row_key(), "text")
        n_chars = length(array_join("words", ""))
        is_long_enough = (F.size("words") >= self.width) | (n_chars >= self.min_chars)
        with interim_steps(docs.sparkSession) as store:
            items = store(
                benchmark.select(item_key, "item_id", _tokenize()).distinct()
            ).where(is_long_enough)
            index = store(self._index(items))
            widths = sorted(index.agg(collect_set("width")).first()[0]) or [self.width]
            candidates = store(self._candidates(texts, index, widths))
            return materialized(self._verified(candidates, texts, items, widths))

    def _index(self, items: DataFrame) -> DataFrame:
        """Build the index: one row per `item` and sketch `hash`, with `width` and match thresholds."""
        size = F.size("hashes").cast("long")
        hashes = array_sort(self._item_shingles(xxhash64))
        width = least(F.size("words"), lit(self.width)).alias("width")
        hashed = items.select("item", width, hashes.alias("hashes")).where(size > 0)
        size_upper_bound = F.pow(2, ceil(log2(size))).cast("long")
        sketch_length = (
            size_upper_bound - self._needed(size_upper_bound) + self.min_hits
        )
        return hashed.select(
            "item",
            "width",
            self._needed(size).alias("needed_shingles"),
            (least(sketch_length, size) - (size - self._needed(size))).alias(
                "needed_hits"
            ),
            explode(F.slice("hashes", 1, sketch_length.cast("int"))).alias("hash"),
        )

    def _candidates(
        self, texts: DataFrame, index: DataFrame, widths: list[int]
    ) -> DataFrame:
        """Return the (`row_key`, `item`) pairs with enough sketch hits to be a possible match."""
        n_entries, max_hash = index.agg(count("*"), F.max("hash")).first()
        if n_entries <= self.max_broadcast_entries:
            index = broadcast(index)
        hashes = _all_shingles(xxhash64, widths)
        probes = (
            texts.select("row_key", _tokenize())
            .select("row_key", F.size("words").alias("n_words"), "words")
            .select("row_key", "n_words", explode(hashes).alias("hash"))
            .where(col("hash") <= lit(max_hash))
        )
        return (
            probes.join(index, "hash")
            .where(col("n_words") - col("width") + 1 >= col("needed_shingles"))
            .groupBy("row_key", "item", "needed_hits")
            .agg(F.size(collect_set("hash")).alias("hits"))
            .where("hits >= needed_hits")
            .select("row_key", "item")
        )

    def _verified(
        self,
        candidates: DataFrame,
        texts: DataFrame,
        items: DataFrame,
        widths: list[int],
    ) -> DataFrame:
        """Verify candidates against the actual shingles rather than their hashes.

        Shingles that appear in no item are filtered out before the shuffle. The rest are partitioned
        by document, so each pair is counted in one task regardless of the number of partitions.
        """
        shingles = array_distinct(_all_shingles(_join_words, widths))
        shingled = items.select(
            "item", "item_id", self._item_shingles(_join_words).alias("shingles")
        )
        shingle = explode("shingles").alias("shingle")
        item_shingles = shingled.join(candidates, "item").select(
            "row_key", "item", "item_id", shingle
        )
        doc_shingles = (
            bloom_filtered_join(
                texts, candidates.select("row_key").distinct(), "row_key"
            )
            .select("row_key", _tokenize())
            .select("row_key", explode(shingles).alias("shingle"))
        )
        filtered_doc_shingles = apply_bloom_filter(
            doc_shingles, shingled.select(shingle), "shingle"
        )
        # Rows with a null item come from the document side of the union.
        is_in_doc = bool_or(isnull("item")).over(
            Window.partitionBy("row_key", "shingle")
        )
        return (
            item_shingles.unionByName(filtered_doc_shingles, allowMissingColumns=True)
            .repartition("row_key")
            .withColumn("is_held", is_in_doc)
            .where("item IS NOT NULL")
            .groupBy("row_key", "item", "item_id")
            .agg(count_if("is_held").alias("count"), count("*").alias("size"))
            .where(col("count") >= self._needed(col("size")))
            .select(
                "row_key", "item_id", (col("count") / col("size")).alias("containment")
            )
        )

    def _item_shingles(self, combine: Callable[..., Column]) -> Column:
        """Return the distinct shingles at the largest width that fits `words`, or null if empty."""
        widest_first = (_shingles(combine, width) for width in range(self.width, 0, -1))
        return array_distinct(coalesce(*widest_first))

    def _needed(self, size: Column) -> Column:
        ratio = to_fraction(self.threshold)
        return ceil(size * ratio.numerator / ratio.denominator)


def _shingles(combine: Callable[..., Column], width: int) -> Column:
    """Apply `combine` to each sliding window of `width` words. Return null if `words` is too short."""
    words = col("words")
    last_start = F.size("words") - width
    return transform(
        when(last_start >= 0, sequence(lit(0), last_start)),
        lambda start: combine(*(words[start + offset] for offset in range(width))),
    )


def _all_shingles(combine: Callable[..., Column], widths: list[int]) -> Column:
    return concat(*(coalesce(_shingles(combine, width), array()) for width in widths))


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _tokenize() -> Column:
    spaced = regexp_replace(lower(text_or_empty()), UNSPACED_SCRIPT_PATTERN, " $0 ")
    return regexp_extract_all(spaced, lit(TOKEN_PATTERN), 0).alias("words")
