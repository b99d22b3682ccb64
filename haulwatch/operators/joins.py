"""Join helpers that handle key skew and avoid broadcasting tables of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from haulwatch.functions.conditions import all_of
from haulwatch.sources.sizes import estimate_size_bytes, fits_broadcast

# The lookup table is replicated once per salt; this per-task budget limits the number of salts.
REPLICATED_BYTES_PER_TASK = 32 * 1024 * 1024
MIN_SALTS = 4

# Maximum Bloom filter size, in 64-bit words.
BLOOM_WORDS = 2**18


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Left, inner or left semi join a batch or stream to a `lookup` table with few rows per key.

    A small table is broadcast. A larger one uses a salted join, with the salt hashed from the
    `spread_by` columns of `df`, so hot keys spread over more tasks as shuffle partitions increase.
    The salt is deterministic per row, so a retried task sends each row to the same partition.
    Omit `spread_by` if `df` has already been aggregated to a few rows per key.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if not spread_by:
        return df.join(lookup, list(keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_replicas = (
        num_partitions
        * REPLICATED_BYTES_PER_TASK
        // max(1, estimate_size_bytes(lookup))
    )
    num_salts = max(MIN_SALTS, min(num_partitions, max_replicas))
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner joins and all left join types."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `key`, keeping the join eligible for AQE skew handling.

    AQE only splits skewed partitions if both sides come directly from a shuffle. Wrapping the key
    in a no-op expression hides the aggregate's output partitioning, which forces that shuffle.
    """
    return df.join(aggregated.withColumn(key, greatest(key, key)), key, how)


def bloom_filtered_join(df: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Run a selective inner join, pruning `df` with a Bloom filter before the shuffle.

    `build_side` is read twice: once by `apply_bloom_filter` and once by the join.
    """
    # Avoid a semi join, which the optimizer would push below the Bloom filter.
    return apply_bloom_filter(df, build_side, key).join(build_side, key)


def apply_bloom_filter(df: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `build_side`, plus some false positives, without shuffling `df`.

    The Bloom filter has a fixed maximum size, so its false positive rate climbs beyond a few
    million keys.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 18), lit(BLOOM_WORDS)).alias("_word")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = broadcast(
        build_side.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.select("*", word_index).join(bloom_filter, "_word")
    return probed.where(col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")
