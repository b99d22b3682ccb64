"""Data quality jobs that check for malformed, duplicate, missing, late or implausible records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatch.maintenance import quarantine_messages
from haulwatch.operators import ingestion, lateness, messages, offsets, quality
from haulwatch.sources.dataset import Dataset
from haulwatch.sources.lakehouse import Lakehouse


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Store valid messages, quarantine invalid ones and return the failure reasons."""
    output_path = Lakehouse.scratch(spark).feed_path("checked_messages")
    result = quarantine_messages(Dataset(spark, root).messages.read(), output_path)
    return result.quarantined.select("kafka_partition", "kafka_offset", "reasons")


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate redelivered and replayed readings, keeping the first delivery of each."""
    return quality.dedupe_readings(Dataset(spark, root).readings.read())


def clamp_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clamp noisy readings to the route's bounding box, the rated speed and fixed sensor limits."""
    dataset = Dataset(spark, root)
    return quality.clamp_readings(
        dataset.readings.read(), dataset.vehicles.read(), dataset.routes.read()
    )


def offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find missing and duplicate messages by checking each Kafka partition's offsets."""
    return offsets.offset_audit(Dataset(spark, root).readings.read())


def sequence_violations(spark: SparkSession, root: str) -> DataFrame:
    """Find odometer decreases and fuel increases between a vehicle's consecutive readings."""
    return quality.sequence_violations(Dataset(spark, root).readings.read())


def assignment_violations(spark: SparkSession, root: str) -> DataFrame:
    """Find unregistered vehicles and vehicles that report a route they are not assigned to."""
    dataset = Dataset(spark, root)
    return quality.find_assignment_violations(
        dataset.readings.read(), dataset.vehicles.read()
    )


def anomaly_mix(spark: SparkSession, root: str) -> DataFrame:
    """Compute the anomaly rate and each label's share of the anomalies."""
    return quality.compute_anomaly_distribution(Dataset(spark, root).readings.read())


def ingest_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Compute reading counts, readings per second and active vehicles per minute and partition."""
    return ingestion.compute_ingest_throughput(Dataset(spark, root).readings.read())


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Measure exact latency from device to broker to bronze against the 60-second target."""
    return ingestion.compute_ingest_latency(Dataset(spark, root).readings.read())


def ingest_latency_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimate device-to-bronze latency percentiles per hour and partition in a single pass."""
    return ingestion.estimate_ingest_latency(Dataset(spark, root).readings.read())


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count the late readings that one-minute windows would drop under each watermark delay."""
    return lateness.late_arrival_profile(Dataset(spark, root).readings.read())


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Measure how long alerting windows take to reach silver against 1- and 30-minute targets."""
    return ingestion.compute_alert_latency(Dataset(spark, root).windows.read())


def flooding_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    """Find devices that send 2 percent or more of a Kafka partition's messages."""
    return ingestion.find_flooding_devices(Dataset(spark, root).messages.read())


def message_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find vehicles whose messages lack the correct key or partition and may be reordered."""
    return messages.audit_message_keys(Dataset(spark, root).messages.read())


def device_clock_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find devices that need service because their clocks are unreadable, ahead or far behind."""
    return quality.audit_clock_skew(Dataset(spark, root).readings.read())
