"""Explicit schemas for the messages and every stored layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of `schema` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# Partition and offset uniquely identify a message; rows with the same key are duplicates.
MESSAGE_ID = ("kafka_partition", "kafka_offset")

# Sort order for a vehicle's readings. Partition and offset break ties on event time.
READING_ORDER = ("event_time", *MESSAGE_ID)

# Natural key of a silver row; rows with the same key are duplicates.
WINDOW_ID = ("vehicle_id", "route_id", "window_start")

LINEAGE = schema_of(
    kafka_partition=INT, kafka_offset=BIGINT, kafka_enqueue_time=TIMESTAMP
)

MEASURES = schema_of(
    lat=DOUBLE,
    lon=DOUBLE,
    speed_kmh=FLOAT,
    fuel_pct=FLOAT,
    engine_temp_c=FLOAT,
    odometer_km=FLOAT,
)

MESSAGES = schema_of(LINEAGE, msg_key=BINARY, msg_value=BINARY)

# The JSON payload of a message.
PAYLOAD = schema_of(
    schema_of(vehicle_id=STRING, timestamp=STRING),
    MEASURES,
    event_type=STRING,
    route_id=STRING,
)

# Typed readings with the device-reported label.
READINGS = schema_of(
    schema_of(vehicle_id=STRING, event_time=TIMESTAMP),
    MEASURES,
    schema_of(event_type=STRING, route_id=STRING),
    LINEAGE,
    ingestion_time=TIMESTAMP,
)

# Readings as written by the ingest stream: the label is `alert_type` and `severity` is added.
BRONZE = schema_of(
    schema_of(vehicle_id=STRING, event_time=TIMESTAMP),
    MEASURES,
    schema_of(alert_type=STRING, route_id=STRING, severity=STRING),
    LINEAGE,
    ingestion_time=TIMESTAMP,
)

SILVER = schema_of(
    vehicle_id=STRING,
    route_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_speed_kmh=DOUBLE,
    max_speed_kmh=FLOAT,
    avg_engine_temp_c=DOUBLE,
    max_engine_temp_c=FLOAT,
    min_fuel_pct=FLOAT,
    event_count=BIGINT,
    anomaly_event_count=BIGINT,
    alert_type=STRING,
    severity=STRING,
    last_lat=DOUBLE,
    last_lon=DOUBLE,
    driver_name=STRING,
    route_name=STRING,
    vehicle_type=STRING,
    rated_max_speed=BIGINT,
    home_depot=STRING,
    speed_pct_of_max=DOUBLE,
    ingestion_time=TIMESTAMP,
)

GOLD = schema_of(
    vehicle_id=STRING,
    alert_id=STRING,
    driver_name=STRING,
    route_name=STRING,
    home_depot=STRING,
    alert_type=STRING,
    severity=STRING,
    alert_status=STRING,
    avg_speed_kmh=DOUBLE,
    rated_max_speed=BIGINT,
    speed_pct_of_max=DOUBLE,
    avg_engine_temp_c=DOUBLE,
    min_fuel_pct=FLOAT,
    anomaly_event_count=BIGINT,
    last_lat=DOUBLE,
    last_lon=DOUBLE,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    alert_raised_at=TIMESTAMP,
    last_updated_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
)

# Change feed record: the pre-image or post-image of a gold row in a merge.
GOLD_CHANGES = schema_of(
    schema_of(commit_version=BIGINT, commit_time=TIMESTAMP, change_type=STRING), GOLD
)

VEHICLES = schema_of(
    vehicle_id=STRING,
    driver_name=STRING,
    route_id=STRING,
    route_name=STRING,
    vehicle_type=STRING,
    max_speed_kmh=BIGINT,
    capacity_kg=BIGINT,
    home_depot=STRING,
)

REGISTER_LINES = schema_of(line_no=BIGINT, csv_line=STRING)

ROUTES = schema_of(
    route_id=STRING, lat_min=DOUBLE, lat_max=DOUBLE, lon_min=DOUBLE, lon_max=DOUBLE
)

# Dispatched deliveries. Every column except `arrived_at` is known at departure.
DELIVERIES = schema_of(
    delivery_id=BIGINT,
    vehicle_id=STRING,
    route_id=STRING,
    departed_at=TIMESTAMP,
    planned_km=DOUBLE,
    promised_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
)
