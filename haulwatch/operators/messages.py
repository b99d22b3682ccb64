"""Decode, validate and encode the keyed JSON messages that carry readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    from_json,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    md5,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from haulwatch import schemas
from haulwatch.config import FUEL_RANGE_PCT, MAX_CLOCK_LEAD
from haulwatch.functions.conditions import any_of
from haulwatch.functions.numbers import round_fast
from haulwatch.functions.severity import LABELS_BY_SEVERITY, label_to_severity
from haulwatch.functions.times import is_event_time_valid, parse_instant

# Decimal places for each measure in the serialized payload.
PAYLOAD_DECIMAL_PLACES = {
    "lat": 6,
    "lon": 6,
    "speed_kmh": 2,
    "fuel_pct": 2,
    "engine_temp_c": 2,
    "odometer_km": 1,
}

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Spark's parser accepts these two non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parse measures as doubles so range checks see the original value before it is narrowed to a float.
WIDENED_PAYLOAD_SCHEMA = schemas.schema_of(
    schemas.drop_fields(schemas.PAYLOAD, *schemas.MEASURES.names),
    **dict.fromkeys(schemas.MEASURES.names, schemas.DOUBLE),
)

# Minimal payload schema: only the vehicle ID and timestamp.
SENDER_SCHEMA = schemas.schema_of(vehicle_id=schemas.STRING, timestamp=schemas.STRING)


def decode_messages(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Decode a batch or stream of messages into typed readings with lineage columns.

    Messages that are not JSON objects or have no vehicle ID are dropped. Any other error nulls only
    the affected column. `ingestion_time` is set to `now`, which defaults to the processing time.
    """
    return (
        _parse_payloads(messages, schemas.PAYLOAD)
        .where("is_object AND vehicle_id IS NOT NULL")
        .withColumn("ingestion_time", current_timestamp() if now is None else now)
        .selectExpr(*schemas.READINGS.names)
    )


def classify_severity(
    readings: DataFrame,
    labels_by_severity: Mapping[str, Sequence[str]] = LABELS_BY_SEVERITY,
) -> DataFrame:
    """Convert readings to bronze rows: rename `event_type` to `alert_type` and add `severity`."""
    renamed = readings.withColumnRenamed("event_type", "alert_type")
    return renamed.withColumn(
        "severity", label_to_severity("alert_type", labels_by_severity)
    )


def check_messages(
    messages: DataFrame, max_clock_lead: timedelta = MAX_CLOCK_LEAD
) -> DataFrame:
    """Validate messages and add `reasons`: the comma-separated failed checks, or null if valid."""
    field_names = schemas.PAYLOAD.names
    missing_fields = array_except(lit(field_names), json_object_keys(_payload_text()))
    checks = {
        # Re-parse only messages with a null field, to distinguish explicit nulls from missing keys.
        "missing_field": when(
            any_of(map(isnull, field_names)), size(missing_fields) > 0
        ),
        "no_vehicle": isnull("vehicle_id"),
        "bad_time": isnull("event_time"),
        "future_time": ~is_event_time_valid(max_clock_lead),
        # String fields accept any value, so in well-formed JSON only a measure can fail to convert.
        "bad_number": isnotnull("_unconverted"),
        "fuel_range": ~col("fuel_pct").between(*FUEL_RANGE_PCT),
        "negative_speed": col("speed_kmh") < 0,
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    return (
        _parse_payloads(messages, WIDENED_PAYLOAD_SCHEMA)
        .withColumn(
            "reasons", when(col("is_object"), failed_checks).otherwise("bad_json")
        )
        .selectExpr(*messages.columns, "nullif(reasons, '') AS reasons")
    )


def audit_message_keys(messages: DataFrame) -> DataFrame:
    """Find vehicles whose messages are not keyed by vehicle ID or span multiple partitions.

    Kafka guarantees ordering only within a partition, and assigns partitions by key.
    """
    parsed = _parse_payloads(messages, SENDER_SCHEMA).where(
        "is_object AND vehicle_id IS NOT NULL"
    )
    per_vehicle = parsed.groupBy("vehicle_id").agg(
        count("*").alias("message_count"),
        count_if(isnull("msg_key")).alias("unkeyed_count"),
        count_if(col("msg_key") != col("vehicle_id").cast("binary")).alias(
            "miskeyed_count"
        ),
        count_distinct("kafka_partition").alias("partition_count"),
    )
    return per_vehicle.where(
        "unkeyed_count + miskeyed_count > 0 OR partition_count > 1"
    )


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode each reading as a JSON message keyed by vehicle ID, preserving its lineage columns."""
    payload = struct(
        "vehicle_id",
        col("event_time").alias("timestamp"),
        *(
            round_fast(name, scale).alias(name)
            for name, scale in PAYLOAD_DECIMAL_PLACES.items()
        ),
        "event_type",
        "route_id",
    )
    return readings.select(
        *schemas.LINEAGE.names,
        col("vehicle_id").cast("binary").alias("msg_key"),
        to_json(payload, JSON_WRITE_OPTIONS).cast("binary").alias("msg_value"),
    )


def _payload_text() -> Column:
    return col("msg_value").cast("string")


def _parse_payloads(messages: DataFrame, payload_schema: StructType) -> DataFrame:
    """Add the parsed payload fields, plus `event_time`, `is_object` and `_unconverted`.

    `is_object` is true if the message value is exactly one well-formed JSON object in UTF-8.
    `_unconverted` is the corrupt record column, non-null on any parse or type conversion error.
    """
    text = _payload_text()
    parsed = from_json(
        text,
        schemas.schema_of(payload_schema, _unconverted=schemas.STRING),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unconverted"},
    )
    # Skip the second parse if the first succeeded and the only closing brace is the last character.
    prefix = expr("string(substring(msg_value, 1, length(msg_value) - 1))")
    closes_only_at_end = text.endswith("}") & ~prefix.contains("}")
    is_well_formed = when(isnull("_unconverted") & closes_only_at_end, True).otherwise(
        _is_single_json_object(text)
    )
    # `inline` blocks predicate pushdown, which would otherwise re-parse the JSON for each filter.
    return messages.select("*", inline(array(parsed))).withColumns(
        {
            "is_object": is_valid_utf8(text) & is_well_formed,
            "event_time": parse_instant("timestamp"),
        }
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that `text` is a single JSON object with no trailing content.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by a sentinel, which is reached only if nothing follows the object.
    """
    sentinel = md5(text)
    json_array = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    second_item = get(from_json(json_array, "array<string>", STRICT_JSON_OPTIONS), 1)
    return text.rlike(r"\A\s*\{") & (second_item == sentinel)
