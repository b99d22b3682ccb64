"""Builders for synthetic rows with sensible defaults, so tests only set the relevant fields."""

from __future__ import annotations

import itertools
import json
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from haulwatch import schemas
from haulwatch.session import create_local_df

START = datetime(2025, 3, 12, 3, tzinfo=UTC)

Record = dict[str, object]

_offsets = itertools.count(1)


@dataclass(frozen=True)
class DataFrameFactory:
    """Creates test DataFrames with the schema of each table."""

    spark: SparkSession

    def messages(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.MESSAGES)

    def readings(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.READINGS)

    def windows(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.SILVER)

    def alerts(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.GOLD)

    def vehicles(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.VEHICLES)

    def routes(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.ROUTES)

    def deliveries(self, *rows: Record) -> DataFrame:
        return create_local_df(self.spark, rows, schemas.DELIVERIES)

    def lines(self, *csv_lines: str) -> DataFrame:
        rows = [
            {"line_no": line_no, "csv_line": line}
            for line_no, line in enumerate(csv_lines, 1)
        ]
        return create_local_df(self.spark, rows, schemas.REGISTER_LINES)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_reading(vehicle_id: str, seconds: float | None, **fields: object) -> Record:
    """Build a normal reading with a unique offset, enqueued one second after its event time."""
    return {
        "vehicle_id": vehicle_id,
        "event_time": None if seconds is None else timestamp_at(seconds),
        "lat": 0.5,
        "lon": 0.5,
        "speed_kmh": 60.0,
        "fuel_pct": 50.0,
        "engine_temp_c": 80.0,
        "odometer_km": 1000.0,
        "event_type": "normal",
        "route_id": "R1",
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
        "kafka_enqueue_time": timestamp_at((seconds or 0) + 1),
        "ingestion_time": timestamp_at((seconds or 0) + 10),
    } | fields


def make_payload(vehicle_id: object, seconds: float, **fields: object) -> Record:
    """Build the JSON payload of a normal reading as a dict."""
    reading = make_reading(vehicle_id, seconds) | {
        "timestamp": timestamp_at(seconds).isoformat()
    }
    return {name: reading[name] for name in schemas.PAYLOAD.names} | fields


def make_message(
    value: Record | bytes | None, seconds: float = 0, **fields: object
) -> Record:
    """Build a Kafka message with a unique offset, enqueued `seconds` after `START`."""
    return {
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
        "kafka_enqueue_time": timestamp_at(seconds),
        "msg_key": None,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    } | fields


def make_valid_message(
    vehicle_id: str, seconds: float, **payload_fields: object
) -> Record:
    """Build a valid Kafka message whose enqueue time equals its event time."""
    return make_message(
        make_payload(vehicle_id, seconds, **payload_fields),
        seconds,
        msg_key=vehicle_id.encode(),
    )


def window(
    vehicle_id: str, minute: int, severity: str = "NORMAL", **fields: object
) -> Record:
    """Build a silver row for the one-minute window starting `minute` minutes after `START`."""
    return {
        "vehicle_id": vehicle_id,
        "route_id": "R1",
        "window_start": timestamp_at(60 * minute),
        "window_end": timestamp_at(60 * minute + 60),
        "event_count": 6,
        "anomaly_event_count": int(severity != "NORMAL"),
        "alert_type": "normal" if severity == "NORMAL" else "trouble",
        "severity": severity,
        "driver_name": "Driver",
        "route_name": "Route",
        "home_depot": "Depot",
        "ingestion_time": timestamp_at(60 * minute + 150),
    } | fields


def vehicle(vehicle_id: str | None, **fields: object) -> Record:
    return {
        "vehicle_id": vehicle_id,
        "driver_name": f"Driver {vehicle_id}",
        "route_id": "R1",
        "route_name": "Route",
        "vehicle_type": "Van",
        "max_speed_kmh": 100,
        "capacity_kg": 3000,
        "home_depot": "Depot",
    } | fields


def make_delivery(
    vehicle_id: str, departed: float | None, promised: float, arrived: float | None
) -> Record:
    """Build a 5 km delivery with a unique ID. Times are given in seconds after `START`."""
    seconds = {"departed_at": departed, "promised_at": promised, "arrived_at": arrived}
    timestamps = {
        name: timestamp_at(value)
        for name, value in seconds.items()
        if value is not None
    }
    base_fields = {"vehicle_id": vehicle_id, "route_id": "R1", "planned_km": 5.0}
    return {"delivery_id": next(_offsets)} | base_fields | timestamps


def make_unit_bounding_box(route_id: str = "R1") -> Record:
    return {
        "route_id": route_id,
        "lat_min": 0.0,
        "lat_max": 1.0,
        "lon_min": 0.0,
        "lon_max": 1.0,
    }


def records(rows: DataFrame) -> list[Record]:
    """Collect the rows as dicts, preserving order, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    tuples = (tuple(record.values()) for record in records(rows.select(*columns)))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
