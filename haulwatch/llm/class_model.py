"""A class-based bigram language model (Brown et al., 1992), for scoring documents by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Every training word is counted, and the vocabulary stays in a DataFrame. Exchange clustering assigns
the most frequent words individually and all other words in suffix buckets. Bucketed words that
occur often enough are then reassigned to the class that best fits their neighbours. The rest,
including unseen words, keep the class of their suffix bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from haulwatch.llm.documents import text_bytes
from haulwatch.llm.exchange import exchange_clustering
from haulwatch.llm.words import (
    TokenizedTexts,
    iter_chunks,
    list_array,
    sizes_to_offsets,
    run_offsets,
)
from haulwatch.sources.workspace import interim_steps, materialized

# End-of-text token, which also precedes the first word of the next text. Real words are never empty.
END_TOKEN = b""

# Words that are not clustered individually are hashed by suffix into a prime number of buckets.
ENDING_BYTES, ENDING_GROUPS = 3, 1021

# Maximum length in bytes of a broadcast word, which bounds the size of the broadcast.
MAX_COPIED_BYTES = 64

# Minimum number of occurrences for a word to have enough context to be clustered individually.
MIN_CLUSTERED_COUNT = 5

# Number of chunks whose bigrams a task pre-aggregates before returning them to Spark.
CHUNKS_PER_AGGREGATION = 16

# Approximate number of tokens whose class sequences a task processes at once.
CHUNK_TOKENS = 500_000


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words and their counts. The first `clustered` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering unit and its count (0 if it is not a common word)."""
        rank = (
            pc.index_in(words, self.words.cast(words.type))
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffixes = pc.binary_slice(words, -ENDING_BYTES, 2**31 - 1).dictionary_encode()
        suffix_ids = np.fromiter(
            map(int.from_bytes, suffixes.dictionary.to_pylist()), np.int64
        )
        suffix_units = (
            self.clustered + suffix_ids[suffixes.indices.to_numpy()] % ENDING_GROUPS
        )
        return (
            np.where(rank < self.clustered, rank, suffix_units),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Attributes:
        vocabulary: Every distinct training token: `word` as UTF-8, its `count` and `word_class`.
        classes: The class of each common word, followed by the class of each suffix bucket.
        transitions: P(class | previous class), with one row per previous class.
        class_totals: Per-class denominators that normalize a smoothed count to P(word | class).
    """

    vocabulary: DataFrame
    common: CommonWords
    classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    smoothing: float
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        clustered_words: int = 3000,
        max_passes: int = 8,
        smoothing: float = 0.1,
        copied_words: int = 200_000,
    ) -> ClassModel:
        """Fit the model on full texts. With an empty corpus, every token is unknown and scores 0.

        Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended.
        Null text is treated as empty, and duplicate rows are counted each time.

        Args:
            clustered_words: Number of words to cluster individually, in memory. Spark assigns a
                class to all others that occur at least `MIN_CLUSTERED_COUNT` times.
            smoothing: Pseudocount added to each word and to one unknown word per class.
            copied_words: Number of words whose counts are broadcast; the rest are joined.
                Does not affect scores as long as it is at least `clustered_words`.
        """
        spark = docs.sparkSession
        texts = docs.select(text_bytes())
        with interim_steps(spark) as store:
            partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
            counts = store(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            top = _get_top_words(counts, copied_words)[:clustered_words]
            common = _build_common_words(
                top.filter(pc.field("count") >= MIN_CLUSTERED_COUNT)
            )
            common_bc = spark.sparkContext.broadcast(vars(common))
            bigrams = texts.mapInArrow(
                lambda batches: _count_bigrams(batches, CommonWords(**common_bc.value)),
                "left int, right int, count long",
            )
            bigrams = store(
                bigrams.groupBy("left", "right").agg(F.sum("count").alias("count"))
            )
            n_units = common.clustered + ENDING_GROUPS
            classes, transition_counts = exchange_clustering(
                bigrams, n_units, n_classes, max_passes
            )
            vocabulary = materialized(
                _build_vocabulary(texts, common, classes, transition_counts)
            )
            top, suffix_classes = (
                _get_top_words(vocabulary, copied_words),
                classes[common.clustered :],
            )
            common, classes = _build_common_words(top), np.append(
                top["word_class"].to_numpy(), suffix_classes
            )
            contexts = store(_build_bigram_contexts(texts, common, classes, n_classes))
            transition_counts = _count_class_transitions(
                contexts, vocabulary, n_classes
            )
        token_counts, distinct_counts = np.zeros((2, n_classes), np.int64)
        for row in (
            vocabulary.groupBy("word_class").agg(F.sum("count"), F.count("*")).collect()
        ):
            token_counts[row.word_class], distinct_counts[row.word_class] = row[1:]
        totals = token_counts + smoothing * (
            distinct_counts + np.isin(np.arange(n_classes), classes)
        )
        # Smooth each row towards the overall class distribution, with one pseudocount per class.
        smoothed = transition_counts + n_classes * totals / totals.sum()
        transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
        sizes = int(token_counts.sum()), int(distinct_counts.sum())
        return cls(vocabulary, common, classes, transitions, totals, smoothing, *sizes)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `score`, `unigram_score` and `perplexity` per row.

        `score` is the log10 probability of the full, untruncated text. `unigram_score` uses the
        same counts and smoothing without classes. A null or empty text is a single end token. Rows
        are scored independently regardless of their id, and other columns are ignored.
        """
        smoothing = self.smoothing
        factors = self.transitions / np.maximum(self.class_totals, smoothing)
        paths = materialized(
            _build_class_paths(docs, self.common, self.classes, smoothing)
        )

        count = coalesce("count", lit(0))
        occurrences = size("places")
        rare_stats = (
            paths.select("row", inline("rare"))
            .join(self.vocabulary, "word", "left")
            .groupBy("row")
            .agg(
                F.sum(when(count > 0, occurrences)).alias("rare_known"),
                F.sum(occurrences * log10(count + smoothing)).alias("rare_logs"),
                _rare_word_reassignments(),
            )
        )
        doc_stats = paths.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (col("log_counts") + coalesce("rare_logs", lit(0.0))).alias("log_counts"),
            "path",
            "moves",
        )
        scored = doc_stats.mapInArrow(
            lambda batches: _sum_factors(batches, factors),
            "doc_id long, n_tokens long, n_known long, log_counts double, log_factors double",
        )
        log_total = float(np.log10(self.n_tokens + smoothing * (self.n_distinct + 1)))
        score = col("log_counts") + col("log_factors")
        return scored.select(
            "doc_id",
            "n_tokens",
            "n_known",
            score.alias("score"),
            (col("log_counts") - col("n_tokens") * log_total).alias("unigram_score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    # At most 20 * `limit` words can reach this count, so few rows are left to sort.
    min_count = (counts.agg(F.sum("count")).first()[0] or 0) / (20 * limit)
    frequent = counts.where(
        (col("count") >= min_count) & (length("word") <= MAX_COPIED_BYTES)
    )
    return frequent.orderBy(desc("count"), "word").limit(limit).toArrow()


def _build_common_words(top: pa.Table) -> CommonWords:
    return CommonWords(top["word"].combine_chunks(), top["count"].to_numpy(), len(top))


def _build_vocabulary(
    texts: DataFrame,
    common: CommonWords,
    classes: np.ndarray,
    transition_counts: np.ndarray,
) -> DataFrame:
    """Return each `word` with its `count` and the `word_class` inferred from neighbouring classes."""
    common_bc = texts.sparkSession.sparkContext.broadcast(vars(common))
    n_classes = len(transition_counts)
    partial_counts = texts.mapInArrow(
        lambda batches: _count_neighbours(
            batches, CommonWords(**common_bc.value), classes, n_classes
        ),
        "word binary, cells array<long>",
    )
    return (
        partial_counts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            lambda batches: _assign_word_classes(
                batches, CommonWords(**common_bc.value), classes, transition_counts
            ),
            "word binary, count long, word_class long",
        )
    )


def _build_class_paths(
    docs: DataFrame, common: CommonWords, classes: np.ndarray, smoothing: float
) -> DataFrame:
    """Return a `row` id and class sequence (`path`) per text. `rare` words may be reassigned later."""
    common_bc = docs.sparkSession.sparkContext.broadcast(vars(common))
    paths = docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        lambda batches: _encode_class_paths(
            batches, CommonWords(**common_bc.value), classes, smoothing
        ),
        "doc_id long, n_tokens long, path array<int>, n_known long, log_counts double, "
        "rare array<struct<word:binary,places:array<int>>>",
    )
    return paths.withColumn("row", monotonically_increasing_id())


def _rare_word_reassignments() -> Column:
    """Collect the class and positions of a text's rare words that are classified by context."""
    reassignment = when(
        col("count") >= MIN_CLUSTERED_COUNT, struct("word_class", "places")
    )
    return collect_list(reassignment).alias("moves")


def _build_bigram_contexts(
    texts: DataFrame, common: CommonWords, classes: np.ndarray, n_classes: int
) -> DataFrame:
    """Key each bigram by one `word`, either counted in `cells` or listed as a `rare` successor."""
    common_bc = texts.sparkSession.sparkContext.broadcast(vars(common))
    return texts.mapInArrow(
        lambda batches: _count_contexts(
            batches, CommonWords(**common_bc.value), classes, n_classes
        ),
        "word binary, cells array<long>, rare array<binary>",
    )


def _count_class_transitions(
    contexts: DataFrame, vocabulary: DataFrame, n_classes: int
) -> np.ndarray:
    """Count class-to-class transitions using each word's final class.

    Counts are aggregated before classes are joined, so a join produces one row per distinct word or
    per distinct bigram of rare words, regardless of how many texts contain it.
    """
    width = 2 * n_classes
    word_classes = vocabulary.select("word", "word_class")
    rare_counts = (
        contexts.select("word", explode("rare").alias("follower"))
        .groupBy("word", "follower")
        .count()
        .join(word_classes.withColumnRenamed("word", "follower"), "follower")
        .select("word", array(col("count") * width + col("word_class")).alias("cells"))
    )
    partial_counts = (
        contexts.where(size("cells") > 0)
        .select("word", "cells")
        .unionByName(rare_counts)
    )
    counts_by_word = (
        partial_counts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            lambda batches: _sum_cells(batches, width), "word binary, cells array<long>"
        )
    )
    counts_by_class = (
        counts_by_word.join(word_classes, "word")
        .select("word_class", explode("cells").alias("cell"))
        .groupBy("word_class", col("cell") % width)
        .agg(F.sum(expr(f"cell div {width}")))
    )
    neighbour_counts = np.zeros((n_classes, width))
    for word_class, column, count in counts_by_class.collect():
        neighbour_counts[word_class, column] = count
    return neighbour_counts[:, :n_classes] + neighbour_counts[:, n_classes:].T


def _tokenize(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary-encoded token sequence and each text's offset."""
    tokenized = TokenizedTexts(chunk["text"])
    distinct = pa.concat_arrays(
        [tokenized.distinct.cast(pa.binary()), pa.array([END_TOKEN])]
    )
    codes = np.insert(tokenized.codes, tokenized.offsets[1:], len(tokenized.distinct))
    return distinct, codes, tokenized.offsets + np.arange(len(tokenized.offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for distinct, codes, _ in map(_tokenize, iter_chunks(batches)):
        yield pa.record_batch({"word": distinct, "count": np.bincount(codes)})


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], common: CommonWords
) -> Iterator[pa.RecordBatch]:
    def encode_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        distinct, codes, _ = _tokenize(chunk)
        units = common.look_up(distinct)[0][codes]
        return (np.roll(units, 1) << 32) | units

    bigrams = map(encode_bigrams, iter_chunks(batches))
    while buffered := list(islice(bigrams, CHUNKS_PER_AGGREGATION)):
        keys, counts = np.unique(np.concatenate(buffered), return_counts=True)
        left = (keys >> 32).astype(np.int32)
        right = keys.astype(np.int32)
        yield pa.record_batch({"left": left, "right": right, "count": counts})


def _count_neighbours(
    batches: Iterator[pa.RecordBatch],
    common: CommonWords,
    classes: np.ndarray,
    n_classes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's words, with neighbour counts packed in `cells` as `count * width + column`.

    There is one column per following class, then one per preceding class.
    """
    width = 2 * n_classes
    for distinct, codes, _ in map(_tokenize, iter_chunks(batches)):
        sequence = classes[common.look_up(distinct)[0]][codes]
        row_offsets = codes.astype(np.int64) * width
        cell_ids = [
            row_offsets + np.roll(sequence, -1),
            row_offsets + n_classes + np.roll(sequence, 1),
        ]
        keys, counts = np.unique(cell_ids, return_counts=True)
        cells = list_array(run_offsets(keys // width), counts * width + keys % width)
        yield pa.record_batch({"word": distinct, "cells": cells})


def _count_contexts(
    batches: Iterator[pa.RecordBatch],
    common: CommonWords,
    classes: np.ndarray,
    n_classes: int,
) -> Iterator[pa.RecordBatch]:
    """Like `_count_neighbours`, but count each bigram once and use only common words' classes.

    A bigram is keyed by its first word, unless only the second is rare. If both are rare, the second
    is listed under `rare`. In each chunk, one common word represents all common words in its class.
    """
    width = 2 * n_classes
    for distinct, right, _ in map(_tokenize, iter_chunks(batches)):
        units, counts = common.look_up(distinct)
        left = np.roll(right, 1)
        word_classes = classes[units]
        is_common = counts > 0
        representatives = np.zeros(n_classes, np.int64)
        np.maximum.at(
            representatives, word_classes[is_common], np.flatnonzero(is_common)
        )
        rows = (
            np.where(is_common, representatives[word_classes], np.arange(len(distinct)))
            * width
        )
        forward = rows[left] + word_classes[right]
        backward = rows[right] + n_classes + word_classes[left]
        has_class = is_common[left] | is_common[right]
        cell_ids = np.where(is_common[right], forward, backward)[has_class]
        keys, counts = np.unique(cell_ids, return_counts=True)
        positions = np.flatnonzero(~has_class)
        positions = positions[np.argsort(left[positions], kind="stable")]
        output_codes = np.union1d(keys // width, left[positions])
        bounds = np.append(output_codes, len(distinct))
        cells = list_array(
            np.searchsorted(keys // width, bounds), counts * width + keys % width
        )
        rare = list_array(
            np.searchsorted(left[positions], bounds), distinct.take(right[positions])
        )
        yield pa.record_batch(
            {"word": distinct.take(output_codes), "cells": cells, "rare": rare}
        )


def _sum_neighbour_counts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield words with their `cells` summed into dense rows. The input must be sorted by word."""
    last_word = pa.array([], pa.binary())
    last_counts = np.zeros((0, width))
    for batch in batches:
        encoded = pa.concat_arrays([last_word, batch["word"]]).dictionary_encode()
        cells = batch["cells"]
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()[len(last_word) :].astype(np.int64)
        counts, columns = np.divmod(cells.flatten().to_numpy(), width)
        keys = np.repeat(codes, cells.value_lengths().to_numpy()) * width + columns
        neighbour_counts = np.bincount(keys, counts, len(words) * width).reshape(
            -1, width
        )
        neighbour_counts[: len(last_word)] += last_counts
        yield words[:-1], neighbour_counts[:-1]
        last_word = words[-1:]
        last_counts = neighbour_counts[-1:]
    yield last_word, last_counts


def _sum_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for words, neighbour_counts in _sum_neighbour_counts(batches, width):
        rows, columns = np.divmod(np.flatnonzero(neighbour_counts > 0), width)
        cells = neighbour_counts[rows, columns].astype(np.int64) * width + columns
        offsets = np.searchsorted(rows, np.arange(len(words) + 1))
        yield pa.record_batch({"word": words, "cells": list_array(offsets, cells)})


def _assign_word_classes(
    batches: Iterator[pa.RecordBatch],
    common: CommonWords,
    classes: np.ndarray,
    transition_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Assign eligible suffix-bucketed words to the class in which their neighbours are most likely."""
    smoothed = np.hstack([transition_counts, transition_counts.T]) + 1
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    for words, neighbour_counts in _sum_neighbour_counts(
        batches, 2 * len(transition_counts)
    ):
        units = common.look_up(words)[0]
        counts = neighbour_counts.sum(axis=1).astype(np.int64) // 2
        word_classes = classes[units]
        is_eligible = (units >= common.clustered) & (counts >= MIN_CLUSTERED_COUNT)
        word_classes[is_eligible] = np.argmax(
            neighbour_counts[is_eligible] @ log_probs.T, axis=1
        )
        yield pa.record_batch(
            {"word": words, "count": counts, "word_class": word_classes}
        )


def _encode_class_paths(
    batches: Iterator[pa.RecordBatch],
    common: CommonWords,
    classes: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's class sequence and common-word totals, listing rare words for a join."""
    for chunk in iter_chunks(batches):
        distinct, codes, offsets = _tokenize(chunk)
        units, counts = common.look_up(distinct)
        is_common = (counts > 0)[codes]
        log_counts = np.log10(counts + smoothing)[codes] * is_common
        rows = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        keys = (rows << 32) | codes
        positions = np.flatnonzero(~is_common)
        positions = positions[np.argsort(keys[positions], kind="stable")]
        bounds = run_offsets(keys[positions])
        first = positions[bounds[:-1]]
        text_positions = (positions - offsets[rows[positions]]).astype(np.int32)
        rare = [distinct.take(codes[first]), list_array(bounds, text_positions)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "path": list_array(offsets, classes[units].astype(np.int32)[codes]),
                "n_known": np.add.reduceat(is_common, offsets[:-1], dtype=np.int64),
                "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
                "rare": list_array(
                    np.searchsorted(rows[first], np.arange(len(offsets))),
                    pa.StructArray.from_arrays(rare, ["word", "places"]),
                ),
            }
        )


def _iter_class_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk, its flattened `path` with `moves` applied, and each row's start offset."""
    for batch in batches:
        starts = sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        for start, end in pairwise(run_offsets(starts // CHUNK_TOKENS)):
            chunk = batch.slice(start, end - start)
            offsets = starts[start:end] - starts[start]
            sequence = chunk["path"].flatten().to_numpy().astype(np.int64)
            classes, positions = chunk["moves"].flatten().flatten()
            row_offsets = np.repeat(
                offsets, chunk["moves"].value_lengths().fill_null(0).to_numpy()
            )
            occurrences = positions.value_lengths().to_numpy()
            indices = (
                np.repeat(row_offsets, occurrences) + positions.flatten().to_numpy()
            )
            sequence[indices] = np.repeat(classes.to_numpy(), occurrences)
            yield chunk, sequence, offsets


def _sum_factors(
    batches: Iterator[pa.RecordBatch], factors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum log10 factors per text, where P(token) = smoothed count * `factors[previous class, class]`."""
    for chunk, sequence, offsets in _iter_class_sequences(batches):
        sums = np.add.reduceat(
            np.log10(factors[np.roll(sequence, 1), sequence]), offsets
        )
        yield chunk.drop_columns(["path", "moves"]).append_column(
            "log_factors", pa.array(sums)
        )
