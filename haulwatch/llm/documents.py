"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the text as non-null UTF-8 bytes, the format that Python tasks expect."""
    return text_or_empty().cast("binary").alias("text")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of `n_folds` that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def row_key() -> Column:
    """Return a join key that identifies a document's text even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct next to its `row_key` to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("document"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In a lambda, Spark would recompute it per use."""
    return transform(array(value), body)[0]


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to the fraction it represents, so that comparisons can use integers."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: float
) -> Column:
    """Return whether two sets reach the Jaccard `threshold`, given their overlap and summed sizes."""
    ratio = to_fraction(threshold)
    return overlap * (ratio.denominator + ratio.numerator) >= size_sum * ratio.numerator
