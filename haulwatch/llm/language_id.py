"""Compression-based language ID: text compresses best with its own language's dictionary."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    desc,
    exp,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    row_number,
    sqrt,
    substring,
    try_divide,
    when,
    xxhash64,
)

from haulwatch.llm.documents import text_or_empty
from haulwatch.llm.words import list_array

UNDETERMINED = "und"

# Together with `dictionary_bytes`, this bounds the model size.
MAX_LANGUAGES = 1000

# Maximum excerpt length. Each dictionary concatenates excerpts from different documents.
EXCERPT_CHARS = 512

# Compress in chunks so that long texts match against the dictionary rather than their own content.
CHUNK_BYTES = 4096

# Digits and punctuation carry little language signal, and whitespace formatting carries none.
IGNORED_BYTES = (string.digits + string.punctuation).encode()


@dataclass(frozen=True)
class LanguageModel:
    """One Zstandard raw-content dictionary per language, ordered by descending frequency."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(cls, docs: DataFrame, dictionary_bytes: int = 128 * 1024) -> LanguageModel:
        """Build a dictionary for each `lang` from a hash-based sample of its texts.

        The sample is capped at twice the number of full-length excerpts needed to fill
        `dictionary_bytes`. Rows with a null `lang` or no letters are ignored, and duplicate texts
        are sampled at most once. If there are no valid rows, the model has no languages.
        """
        valid_docs = docs.select("lang", "text").where(
            col("lang").isNotNull() & _has_letter()
        )
        counts = valid_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
        languages = [row.lang for row in counts.limit(MAX_LANGUAGES + 1).collect()]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"the column lang has over {MAX_LANGUAGES} different values"
            )

        # Sample one text per hash slot, so duplicates of a text occupy a single slot.
        n_slots = max(1, 2 * dictionary_bytes // EXCERPT_CHARS)
        text_hash = xxhash64("text")
        start = pmod(text_hash, greatest(length("text") - EXCERPT_CHARS, lit(1))) + 1
        excerpts = valid_docs.select(
            "lang",
            text_hash.alias("draw"),
            pmod(text_hash, lit(n_slots)).alias("slot"),
            substring("text", start.cast("int"), EXCERPT_CHARS).alias("excerpt"),
        )
        rank = row_number().over(Window.partitionBy("lang", "slot").orderBy("draw"))
        sampled_excerpts = excerpts.withColumn("rank", rank).where("rank = 1")
        samples = defaultdict(list)
        rows = sampled_excerpts.select(
            "lang", "slot", lower("excerpt").cast("binary")
        ).collect()
        for language, _, excerpt in sorted(rows):
            samples[language].append(_normalise_text(bytes(excerpt)))
        return cls(
            {lang: b"".join(samples[lang])[:dictionary_bytes] for lang in languages}
        )

    def predict(self, docs: DataFrame, min_margin: float = 0.03) -> DataFrame:
        """Return each row's `doc_id`, `closest` language, `margin`, `score` and `language`.

        `margin` is the compressed size saved over the runner-up, minus one byte for rounding, as a
        fraction of the runner-up's size. Below `min_margin` the prediction is rejected and
        `language` is `und`. `score` is a confidence from 0 to 1. Ties go to the language with more
        training rows.

        Texts are never truncated. A text that is null or has no letters gets `und` with score 0, as
        does every text if the model has no languages. IDs are passed through, and other columns
        are ignored.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(
            list(self.dictionaries.values())
        )
        texts = docs.select(
            col("doc_id").cast("long"),
            (_has_letter() & lit(bool(self.dictionaries))).alias("is_decidable"),
            lower(text_or_empty()).cast("binary").alias("text"),
        )
        compressed_sizes = texts.mapInArrow(
            lambda batches: _compute_compressed_sizes(batches, dictionaries.value),
            "doc_id long, is_decidable boolean, sizes array<long>",
        )
        min_size = array_min("sizes")
        runner_up = get(array_sort("sizes"), 1)
        languages = lit(list(self.dictionaries)).cast("array<string>")
        closest = get(languages, array_position("sizes", min_size).cast("int") - 1)
        margin = coalesce(
            greatest(runner_up - min_size - 1, lit(0)) / runner_up, lit(1.0)
        )
        # Softmax over compressed sizes, with the temperature set to their expected random noise.
        temperature = sqrt(min_size) / 2
        exp_sum = aggregate(
            "sizes",
            lit(0.0),
            lambda acc, size: acc + exp((min_size - size) / temperature),
        )
        is_decidable = col("is_decidable")
        predictions = compressed_sizes.select(
            "doc_id",
            when(is_decidable, closest).otherwise(UNDETERMINED).alias("closest"),
            when(is_decidable, margin).otherwise(0.0).alias("margin"),
            when(is_decidable, try_divide(lit(1.0), exp_sum))
            .otherwise(0.0)
            .alias("score"),
        )
        accepted_language = when(col("margin") >= min_margin, col("closest"))
        return predictions.withColumn(
            "language", accepted_language.otherwise(UNDETERMINED)
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalise_text(text: bytes) -> bytes:
    return b" ".join([b"", *text.translate(None, IGNORED_BYTES).split(), b""])


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    # Greedy matching with a four-byte minimum finds short words that the faster levels skip.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=(len(sample) + CHUNK_BYTES).bit_length(),
        hash_log=16,
        chain_log=16,
        search_log=2,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_compressed_sizes(
    batches: Iterator[pa.RecordBatch], samples: list[bytes]
) -> Iterator[pa.RecordBatch]:
    compressors = [_build_compressor(sample) for sample in samples]
    for batch in batches:
        sizes = np.zeros((len(batch), len(compressors)), np.int64)
        for row, value in enumerate(batch["text"]):
            text = _normalise_text(value.as_py())
            chunks = [
                text[offset : offset + CHUNK_BYTES]
                for offset in range(0, len(text), CHUNK_BYTES)
            ]
            sizes[row] = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
        sizes_array = list_array(
            np.arange(len(batch) + 1) * len(compressors), sizes.ravel()
        )
        yield batch.drop_columns("text").append_column("sizes", sizes_array)
