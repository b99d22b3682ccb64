"""Synthetic tables with many ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from haulwatch import schemas
from haulwatch.functions.severity import KNOWN_LABELS
from tests.builders import (
    Record,
    timestamp_at,
    make_delivery,
    make_message,
    make_reading,
    make_unit_bounding_box,
    vehicle,
    window,
)

SCHEMAS = {
    "telemetry_messages": schemas.MESSAGES,
    "raw_telemetry": schemas.READINGS,
    "window_history": schemas.SILVER,
    "alert_snapshot": schemas.GOLD,
    "vehicle_dimension": schemas.VEHICLES,
    "vehicle_csv_lines": schemas.REGISTER_LINES,
    "route_bounds": schemas.ROUTES,
    "deliveries": schemas.DELIVERIES,
}

VEHICLE_IDS = [
    "busy",
    "A",
    "a",
    "A ",
    "",
    "Ä",
    "Ａ",
    "\U0001f69a",
    "unrated",
    "unlisted",
]
ROUTE_IDS = ["R1"] * 6 + ["r1", "R2", "", None, "ré/x=1", "007", "100%25", " "]
LABELS = ["normal"] * 12 + [*KNOWN_LABELS, "NORMAL", "normal ", "", None, "door_open"]
SEVERITIES = ["NORMAL"] * 6 + [
    "CRITICAL",
    "HIGH",
    "MEDIUM",
    "LOW",
    "WARNING",
    "normal",
    "",
]
COORDINATES = [0.5] * 6 + [
    0.0,
    1.0,
    0.01,
    -0.01,
    -0.001,
    0.29,
    1.25,
    90.0,
    -181.0,
    None,
]
SPEEDS = [0.0, 40.0, 61.5, 100.0, 110.0, 115.0, 115.25, 125.0, 140.0, -1.0, None]
TEMPERATURES = [80.0, 81.5, 79.25] * 12 + [
    95.0,
    95.5,
    100.0,
    110.0,
    110.5,
    125.0,
    -40.0,
    None,
]
FUEL_LEVELS = [0.0, 5.0, 14.75, 15.0, 20.0, 100.0, 100.5, -1.0, None]
NAMES = ["North", "North", "north", "South", "", None]
CLOCK_RESET_TIMES = [datetime(year, 1, 1, tzinfo=UTC) for year in (1900, 1969, 1970)]

REGISTER_LINES = [
    ",".join(schemas.VEHICLES.names),
    "A,First,R1,North,Van,80,1,Depot",
    'A,"Last, ""quoted""",R1,,Van,000090,"",Depot',
    "A,Rejected,R1,North,Van,-90,1,Depot",
    "A ,  padded ,R1,North,Van,,,",
    'a,"unclosed,R1,North,Van,80,1,Depot',
    "busy,Too big,R1,North,Van,1234567890,1,Depot",
    "#1,\\,R1,North,Van,1,1,Depot",
    '"",Nobody,R1,North,Van,80,1,Depot',
    "",
]


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[Record]], base: Path | None = None
) -> None:
    """Write every input table as Parquet, prepending its existing rows from `base` if given."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        if base:
            base_table = pq.read_table(base / f"{name}.parquet", columns=schema.names)
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    offsets = rng.sample(range(1900), 1500)
    readings = _with_duplicates(
        rng, [_random_reading(rng, offset) for offset in offsets]
    )
    readings += [
        make_reading("reset clock", 0, event_time=time, kafka_partition=12)
        for time in CLOCK_RESET_TIMES
    ]
    window_keys = [
        (_random_vehicle_id(rng), rng.randrange(150), rng.choice(ROUTE_IDS))
        for _ in range(900)
    ]
    rated_speeds = dict.fromkeys(VEHICLE_IDS[:-2], 100) | {
        "a": 0,
        "unrated": None,
        "never heard": 80,
    }
    return {
        "raw_telemetry": readings,
        "telemetry_messages": [_reading_to_message(row) for row in readings],
        "window_history": _with_duplicates(
            rng, [_window(rng, *key) for key in dict.fromkeys(window_keys)]
        ),
        "alert_snapshot": [
            _random_alert(rng, vehicle_id)
            for vehicle_id in [*VEHICLE_IDS[2:], "retired"]
        ],
        "vehicle_dimension": [
            vehicle(
                vehicle_id,
                max_speed_kmh=rated_speed,
                route_id=rng.choice(ROUTE_IDS),
                **_random_names(rng),
            )
            for vehicle_id, rated_speed in rated_speeds.items()
        ],
        "vehicle_csv_lines": [
            {"line_no": n, "csv_line": line}
            for n, line in enumerate(REGISTER_LINES, 9000)
        ],
        "route_bounds": [
            make_unit_bounding_box("R1"),
            make_unit_bounding_box(""),
            make_unit_bounding_box("R2") | {"lat_max": 0.0},
        ],
        "deliveries": [_random_delivery(rng) for _ in range(200)],
    }


def _random_vehicle_id(rng: random.Random) -> str:
    return "busy" if rng.random() < 0.3 else rng.choice(VEHICLE_IDS)


def _with_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    """Duplicate 5% of the rows, repeat one until it is about a third of the table, and shuffle."""
    all_rows = rows + rng.sample(rows, len(rows) // 20) + [rows[0]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _random_reading(rng: random.Random, offset: int) -> Record:
    event_seconds = 60 * rng.randrange(150) + rng.choice([0, 0, 0, 0, 30, 1e-6, -1e-6])
    delay = rng.choice([1] * 12 + [0, 60, 120, 120 + 1e-6, 3600, -300, -300 - 1e-6])
    baseline_fuel_pct = 90 - event_seconds // 60 % 100 / 4
    return make_reading(
        _random_vehicle_id(rng),
        None if rng.random() < 0.03 else event_seconds,
        lat=rng.choice(COORDINATES),
        lon=rng.choice(COORDINATES),
        speed_kmh=rng.choice(SPEEDS),
        fuel_pct=rng.choice(FUEL_LEVELS) if rng.random() < 0.05 else baseline_fuel_pct,
        engine_temp_c=rng.choice(TEMPERATURES),
        odometer_km=rng.choice([event_seconds // 60] * 10 + [0.5, None]),
        event_type=rng.choice(LABELS),
        route_id=rng.choice(ROUTE_IDS),
        kafka_partition=10 + offset % 2,
        kafka_offset=offset // 2,
        kafka_enqueue_time=timestamp_at(event_seconds + delay),
        ingestion_time=timestamp_at(
            (event_seconds + delay) // 30 * 30 + rng.choice([30, 30, 60])
        ),
    )


def _reading_to_message(row: Record) -> Record:
    fields = row | {"timestamp": row["event_time"] and row["event_time"].isoformat()}
    value = json.dumps({name: fields[name] for name in schemas.PAYLOAD.names}).encode()
    lineage = {name: row[name] for name in schemas.LINEAGE.names}
    return make_message(value, msg_key=row["vehicle_id"].encode(), **lineage)


def _random_delivery(rng: random.Random) -> Record:
    departed = 60 * rng.randrange(150)
    promised = departed + rng.choice([-60, 30, 60, 600, 86_400])
    arrived = rng.choice([None, departed, departed + 30, promised, promised + 90])
    delivery = make_delivery(
        _random_vehicle_id(rng), rng.choice([departed] * 9 + [None]), promised, arrived
    )
    return delivery | {"route_id": rng.choice(ROUTE_IDS)}


def _random_names(rng: random.Random) -> Record:
    columns = ("driver_name", "route_name", "vehicle_type", "home_depot")
    return {name: rng.choice(NAMES) for name in columns}


def _window(
    rng: random.Random, vehicle_id: str, minute: int, route_id: str | None
) -> Record:
    event_count = rng.choice([0, 3, 6, 6, 12])
    # Limit long delays to early windows so the hour before the latest ingestion still has windows.
    delay = rng.choice([60, 60, 90, 90, 1800, 1830, 3600]) if minute < 85 else 60
    return window(
        vehicle_id,
        minute,
        rng.choice(SEVERITIES),
        route_id=route_id,
        avg_speed_kmh=rng.choice([0.05, 0.15, 81.25, -2.25, 64.35, None]),
        max_speed_kmh=rng.choice(SPEEDS),
        avg_engine_temp_c=rng.choice(TEMPERATURES),
        max_engine_temp_c=rng.choice(TEMPERATURES),
        min_fuel_pct=rng.choice(FUEL_LEVELS),
        event_count=event_count,
        anomaly_event_count=min(event_count, rng.choice([0, 0, 0, 1, 2, 3])),
        alert_type=rng.choice(LABELS),
        last_lat=rng.choice(COORDINATES),
        rated_max_speed=rng.choice([100, 100, 0, -5, None]),
        speed_pct_of_max=rng.choice(
            [-3.0, 59.9, 60.0, 80.0, 100.0, 114.9, 115.0, None]
        ),
        ingestion_time=timestamp_at(60 * minute + 60 + delay),
        **_random_names(rng),
    )


def _random_alert(rng: random.Random, vehicle_id: str) -> Record:
    row = _window(rng, vehicle_id, rng.choice([-5, 75, 149, 200]), None)
    merged_at = row["window_end"] + timedelta(seconds=45)
    is_open = rng.random() < 0.7
    return row | {
        "alert_id": f"id of {vehicle_id}",
        "alert_status": "OPEN" if is_open else "RESOLVED",
        "last_updated_at": merged_at,
        "alert_raised_at" if is_open else "resolved_at": merged_at,
    }
