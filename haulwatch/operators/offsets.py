"""Find missing and duplicate Kafka offsets, and filter out offsets that are already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_get,
    bit_or,
    call_function,
    col,
    inline,
    lit,
    sequence,
)

from haulwatch.operators.timeline import Timeline
from haulwatch.schemas import MESSAGE_ID

# Each block is a bigint bitmask with one bit per offset.
OFFSETS_PER_BLOCK = 64


def offset_audit(readings: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate offsets for each Kafka partition."""
    return find_missing_offsets(readings).unionByName(find_duplicate_offsets(readings))


def find_duplicate_offsets(readings: DataFrame) -> DataFrame:
    """Return one finding per duplicated offset, with the number of extra copies."""
    duplicates = readings.groupBy(*MESSAGE_ID).count().where("count > 1")
    return duplicates.selectExpr(
        "kafka_partition",
        "'repeat' AS finding",
        "kafka_offset AS first_offset",
        "kafka_offset AS last_offset",
        "count - 1 AS message_count",
    )


def find_missing_offsets(readings: DataFrame) -> DataFrame:
    """Return one finding per range of missing offsets between two stored offsets.

    Offsets are aggregated into one bitmask per block before the shuffle. Only blocks that may
    contain or follow a gap are expanded back into offsets.
    """
    offset = col("kafka_offset")
    block_start = col("block_start")
    bit_index = offset.bitwiseAND(OFFSETS_PER_BLOCK - 1).cast("int")
    blocks = readings.groupBy(
        "kafka_partition", (offset - bit_index).alias("block_start")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
            "mask"
        ),
        F.max(offset).alias("highest"),
    )
    candidate_blocks = (
        Timeline.of(blocks, ["kafka_partition"], ["block_start"])
        .previous(earlier="highest")
        .where("highest - earlier IS DISTINCT FROM bit_count(mask)")
        .frame()
    )
    stored_offsets = F.filter(
        sequence(block_start, "highest"),
        lambda x: bit_get("mask", (x - block_start).cast("int")) == 1,
    )
    adjacent_pairs = arrays_zip(
        array_prepend("after", col("earlier")).alias("before"), "after"
    )
    return (
        candidate_blocks.withColumn("after", stored_offsets)
        .select("kafka_partition", inline(adjacent_pairs))
        .where("after > before + 1")
        .selectExpr(
            "kafka_partition",
            "'gap' AS finding",
            "before + 1 AS first_offset",
            "after - 1 AS last_offset",
            "after - before - 1 AS message_count",
        )
    )


def filter_new_offsets(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate `incoming` by Kafka partition and offset, excluding those already in `stored`."""
    # Offset goes first because rows are sorted by the leading key and partition has low cardinality.
    join_keys = ["kafka_offset", "kafka_partition"]
    return incoming.join(
        stored.select(*join_keys), join_keys, "left_anti"
    ).dropDuplicates(join_keys)
