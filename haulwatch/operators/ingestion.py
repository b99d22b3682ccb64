"""How fast and how evenly data flows from the devices into the tables."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    try_validate_utf8,
)

from haulwatch.config import HOUR, LATENCY_TARGET, MINUTE
from haulwatch.functions import alias_columns
from haulwatch.functions.severity import is_open
from haulwatch.functions.times import (
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
)
from haulwatch.operators.quantiles import exact_percentiles
from haulwatch.operators.selection import distinct_windows
from haulwatch.operators.sketches import (
    estimated_percentiles,
    group_with_salt,
    quantile_sketch_agg,
)

# The stretches of a reading's way, with the clocks at their two ends.
LATENCY_STAGES = {
    "event_to_enqueue": ("event_time", "kafka_enqueue_time"),
    "enqueue_to_ingestion": ("kafka_enqueue_time", "ingestion_time"),
    "event_to_ingestion": ("event_time", "ingestion_time"),
}


def compute_ingest_throughput(readings: DataFrame) -> DataFrame:
    """Readings, their rate and the exact number of senders, per minute and broker partition."""
    minute = floor_time("kafka_enqueue_time", MINUTE).alias("minute_start")
    return readings.groupBy(minute, "kafka_partition").agg(
        count("*").alias("event_count"),
        (count("*") / MINUTE.total_seconds()).alias("events_per_second"),
        count_distinct("vehicle_id").alias("active_vehicles"),
    )


def compute_ingest_latency(
    readings: DataFrame, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """The exact median, 95th percentile and maximum of each leg's delay, and the share on target.

    The percentiles are searched for when this is called.
    """
    delays = readings.select(
        *alias_columns(
            **{leg: micros_between(*ends) for leg, ends in LATENCY_STAGES.items()}
        )
    )
    percentiles = exact_percentiles(delays, [0.5, 0.95])
    legs = []
    for leg in LATENCY_STAGES:
        median, p95 = percentiles.get(leg, (None, None))
        timely = count_if(col(leg) <= to_micros(target))
        figures = alias_columns(
            leg=lit(leg),
            reading_count=count(leg),
            median_s=lit(median) / 1e6,
            p95_s=lit(p95) / 1e6,
            max_s=F.max(leg) / 1e6,
            within_target_share=try_divide(timely, count(leg)),
        )
        legs.append(struct(*figures))
    return delays.agg(array(*legs).alias("legs")).select(inline("legs"))


def estimate_ingest_latency(
    readings: DataFrame, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Estimated percentiles of the delay from device to table, per hour and partition."""
    delay = seconds_between("event_time", "ingestion_time")
    hour = floor_time("ingestion_time", HOUR).alias("hour_start")
    lanes = group_with_salt(
        readings.where("event_time IS NOT NULL"), hour, "kafka_partition"
    ).agg(
        count("*").alias("readings"),
        count_if(delay <= target.total_seconds()).alias("timely"),
        F.max(delay).alias("longest"),
        quantile_sketch_agg(delay).alias("sketch"),
    )
    return lanes.groupBy("hour_start", "kafka_partition").agg(
        F.sum("readings").alias("reading_count"),
        *estimated_percentiles("sketch", p50_s=0.5, p95_s=0.95, p99_s=0.99),
        F.max("longest").alias("max_s"),
        (F.sum("timely") / F.sum("readings")).alias("within_target_share"),
    )


def compute_alert_latency(
    windows: DataFrame,
    target: timedelta = LATENCY_TARGET,
    batch_lag: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """How long after their end alerting windows were stored, per hour and severity."""
    alerting = distinct_windows(
        windows.where(is_open("severity")),
        "severity",
        hour_start=floor_time("ingestion_time", HOUR),
        delay_s=seconds_between("window_end", "ingestion_time"),
    )
    delay = col("delay_s")
    return alerting.groupBy("hour_start", "severity").agg(
        count("*").alias("window_count"),
        F.min(delay).alias("min_delay_s"),
        avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
        count_if(delay > target.total_seconds()).alias("over_target"),
        count_if(delay > batch_lag.total_seconds()).alias("over_batch_lag"),
    )


def find_flooding_devices(messages: DataFrame, share: float = 0.02) -> DataFrame:
    """The keys that send `share` of a partition's messages or more, with estimated counts.

    Each task sends one frequent-items sketch of fixed size per partition, however many devices
    there are. Its error stays under a quarter of `share`, and the cut is at three quarters: so no
    flooding key is missed, and none with under half of `share` is reported.
    """
    reported = math.ceil(2 / share)
    key = try_validate_utf8(col("msg_key").cast("string"))
    busiest = call_function("approx_top_k", key, lit(reported), lit(20 * reported))
    return (
        messages.where(key.isNotNull())
        .groupBy("kafka_partition")
        .agg(busiest.alias("busiest"), count("*").alias("partition_messages"))
        .select(
            "kafka_partition",
            inline("busiest").alias("vehicle_key", "message_estimate"),
            "partition_messages",
        )
        .where(col("message_estimate") >= col("partition_messages") * (0.75 * share))
    )
