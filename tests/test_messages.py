import json
import random
import re
from datetime import datetime

import numpy as np
import pytest

from haulwatch import schemas
from haulwatch.maintenance import quarantine_messages
from haulwatch.operators.messages import (
    PAYLOAD_DECIMAL_PLACES,
    check_messages,
    classify_severity,
    decode_messages,
    encode_messages,
)
from haulwatch.sources.dataset import Dataset
from tests.builders import (
    timestamp_at,
    make_message,
    make_payload,
    make_reading,
    records,
    make_valid_message,
    values,
)

VALID_PAYLOAD = json.dumps(make_payload("A", 0)).encode()

# Synthetic valid and deliberately corrupted payloads, with their expected failure reasons.
VALIDATION_CASES = [
    (VALID_PAYLOAD, None),
    (b" \n" + VALID_PAYLOAD + b"\r\n", None),
    (make_payload("A", 0, trailer={"vehicle_id": None, "fuel_pct": -1}), None),
    (make_payload("A", 0, lat=None, event_type=None), None),
    (make_payload("A", 300, fuel_pct=100, speed_kmh=0), None),
    (None, "bad_json"),
    (b"", "bad_json"),
    (b"null", "bad_json"),
    (VALID_PAYLOAD[:-1], "bad_json"),
    (VALID_PAYLOAD + b" x", "bad_json"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "bad_json"),
    (VALID_PAYLOAD + b"," + VALID_PAYLOAD, "bad_json"),
    (b"[" + VALID_PAYLOAD + b"]", "bad_json"),
    (VALID_PAYLOAD.replace(b'"', b"'"), "bad_json"),
    (VALID_PAYLOAD.replace(b"60.0", b"NaN"), "bad_json"),
    (VALID_PAYLOAD.replace(b"R1", b"R\xff"), "bad_json"),
    (b"{}", "missing_field,no_vehicle,bad_time"),
    (make_payload(None, 0), "no_vehicle"),
    (make_payload("A", 0, timestamp="2025-03-12T03:00:00"), "bad_time"),
    (make_payload("A", 300.000001), "future_time"),
    (make_payload("A", 0, lat="0.5"), "bad_number"),
    (make_payload("A", 0, speed_kmh="NaN"), "bad_number"),
    (make_payload("A", 0, fuel_pct=100.000001), "fuel_range"),
    (
        make_payload("A", 0, lat=[1], fuel_pct=-1, speed_kmh=-1),
        "bad_number,fuel_range,negative_speed",
    ),
]

TIMESTAMP_CASES = {
    "2025-03-12T03:00:00Z": timestamp_at(0),
    "2025-03-12T08:30:00.123456+05:30": timestamp_at(0.123456),
    "2025-03-11T19:00:01.5-08:00": timestamp_at(1.5),
    "2025-03-12T03:00:00.99999999999Z": timestamp_at(0.999999),
    "2025-03-12T03:00:00.Z": None,
    "2025-03-12 03:00:00Z": None,
    "2025-03-12T03:00Z": None,
    "2025-03-12T03:00:00+0000": None,
    "2025-03-12T03:00:00Z\n": None,
    "2025-02-29T03:00:00Z": None,
    "2025-03-12T24:00:00Z": None,
    "2025-03-12T03:00:60Z": None,
    "2025-03-12T03:00:00+00:60": None,
    1741748400: None,
}


def test_validation_reports_all_failure_reasons(make):
    checked_df = check_messages(
        make.messages(*(make_message(value) for value, _ in VALIDATION_CASES))
    )
    assert [row["reasons"] for row in records(checked_df)] == [
        reasons for _, reasons in VALIDATION_CASES
    ]


def test_parses_only_valid_timestamps_with_timezone(make):
    decoded_df = decode_messages(
        make.messages(
            *(make_valid_message("A", 0, timestamp=text) for text in TIMESTAMP_CASES)
        )
    )
    assert [row["event_time"] for row in records(decoded_df)] == list(
        TIMESTAMP_CASES.values()
    )


def test_invalid_field_does_not_affect_other_columns(make):
    mistyped_payload = make_payload(
        17,
        0,
        lat={"x": [1]},
        speed_kmh="fast",
        fuel_pct=True,
        route_id={"a": [1, None]},
    )
    [row] = records(decode_messages(make.messages(make_message(mistyped_payload))))
    assert (row["lat"], row["speed_kmh"], row["fuel_pct"]) == (None, None, None)
    assert (row["lon"], row["engine_temp_c"], row["event_time"]) == (
        0.5,
        80,
        timestamp_at(0),
    )
    assert (row["vehicle_id"], row["route_id"]) == ("17", '{"a":[1,null]}')


def parse_strict_json(value):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(value.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_decoding_matches_strict_parser_on_corrupted_messages(make):
    # Fuzz a valid payload to generate synthetic corrupted messages.
    rng = random.Random(0)
    tokens = [bytes([byte]) for byte in b'{}[]",:\\ \n\t0.-+e\x00\xff']
    tokens += [b"", b"null", "é".encode()]
    fuzzed_messages = []
    for _ in range(6000):
        position = rng.choice(
            [0, len(VALID_PAYLOAD), *rng.sample(range(len(VALID_PAYLOAD)), 20)]
        )
        suffix = VALID_PAYLOAD[position + rng.choice([0, 0, 1, 4]) :]
        fuzzed_messages.append(
            make_message(VALID_PAYLOAD[:position] + rng.choice(tokens) + suffix)
        )

    messages = make.messages(*fuzzed_messages)
    decoded_by_offset = {
        row["kafka_offset"]: row for row in records(decode_messages(messages))
    }
    validation_results = records(check_messages(messages))
    assert 500 < len(decoded_by_offset) < 5500
    for row in validation_results:
        expected = parse_strict_json(row["msg_value"])
        actual = decoded_by_offset.get(row["kafka_offset"])
        assert (row["reasons"] == "bad_json") == (expected is None), row
        assert (actual or {}).get("vehicle_id") == (expected or {}).get(
            "vehicle_id"
        ), row
        for axis in ("lat", "lon") if actual else ():
            is_number = type(expected.get(axis)) in (int, float)
            assert actual[axis] == (expected[axis] if is_number else None), row


def test_severity_requires_exact_label_match(make):
    expected = {
        "engine_overheat": "CRITICAL",
        "battery_failure": "HIGH",
        "harsh_braking": "MEDIUM",
        "gps_signal_loss": "LOW",
        "Engine_Overheat": "NORMAL",
        None: "NORMAL",
    }
    readings = make.readings(
        *(make_reading("A", 0, event_type=label) for label in expected)
    )
    assert (
        dict(values(classify_severity(readings), "alert_type", "severity")) == expected
    )


def test_encode_decode_round_trip_returns_rounded_readings(spark, make, data_dir):
    edge_case = make_reading(
        '"Ä\n\U0001f69a\\', None, lat=1e300, lon=-1.23456789, fuel_pct=None, route_id=""
    )
    readings = (
        Dataset(spark, f"{data_dir}/sf0.001")
        .readings.read()
        .union(make.readings(edge_case))
    )
    messages = encode_messages(readings)
    records_by_stage = map(records, (readings, messages, decode_messages(messages)))
    for original, encoded, decoded in zip(*records_by_stage, strict=True):
        payload = json.loads(encoded["msg_value"])
        assert list(payload) == schemas.PAYLOAD.names
        assert encoded["msg_key"].decode() == original["vehicle_id"]
        if original["event_time"]:
            assert re.fullmatch(r".{19}\.\d{6}\+00:00", payload["timestamp"])
            assert (
                datetime.fromisoformat(payload["timestamp"]) == original["event_time"]
            )
        for name in (
            "vehicle_id",
            "event_time",
            "event_type",
            "route_id",
            "kafka_offset",
        ):
            assert decoded[name] == original[name]
        for name, decimal_places in PAYLOAD_DECIMAL_PLACES.items():
            assert payload[name] == pytest.approx(
                original[name], abs=0.500001 * 10**-decimal_places
            )
            if original[name] is not None:
                assert payload[name] == round(payload[name], decimal_places)
                assert decoded[name] == payload[name] or decoded[name] == np.float32(
                    payload[name]
                )


def test_each_message_is_either_clean_or_quarantined(make, tmp_path):
    messages = make.messages(
        *(make_message(value) for value, _ in VALIDATION_CASES * 2)
    )
    clean_df, quarantined_df = quarantine_messages(messages, f"{tmp_path}/checked")
    assert quarantined_df.count() == 2 * sum(
        reasons is not None for _, reasons in VALIDATION_CASES
    )
    combined_df = clean_df.unionByName(quarantined_df.drop("reasons"))
    assert values(combined_df, *messages.columns) == values(messages, *messages.columns)
