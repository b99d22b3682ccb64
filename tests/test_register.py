import csv
import io
import random

import pytest

from haulwatch import schemas
from haulwatch.maintenance import load_register_lines
from haulwatch.operators.register import get_accepted_vehicles, parse_register_lines
from haulwatch.sources.catalog import REFERENCE
from haulwatch.sources.guard import InvalidKeyError
from tests.builders import values, vehicle

HEADER = ",".join(schemas.VEHICLES.names)


def test_load_quarantines_invalid_lines_and_keeps_last_valid_record(make, lake):
    lines = make.lines(
        HEADER,
        "A,First,R1,North,Van,80,1,Depot",
        'A,"Last, ""quoted""",R1,,Van,090,"",Depot',
        "A,Signed,R1,North,Van,+90,1,Depot",
        "",
        HEADER.replace("vehicle_id", '"vehicle_id"'),
        'B,"Unclosed,R1,North,Van,80,1,Depot',
        'B,"Closed"early,R1,North,Van,80,1,Depot',
        "B,Short,R1",
        "B,Long,R1,North,Van,80,1,Depot,",
        ",Nobody,R1,North,Van,80,1,Depot",
        "B,Other digits,R1,North,Van,٨٠,1,Depot",
    )
    quarantined_df = load_register_lines(lake, lines)
    assert values(lake.vehicles.read(), *schemas.VEHICLES.names) == [
        ("A", 'Last, "quoted"', "R1", None, "Van", 90, None, "Depot")
    ]
    assert values(quarantined_df, "line_no", "problem") == [
        (4, "bad_number"),
        (7, "broken_quoting"),
        (8, "broken_quoting"),
        (9, "field_count"),
        (10, "field_count"),
        (11, "no_vehicle"),
        (12, "bad_number"),
    ]


def test_csv_round_trip_preserves_values(make):
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices("ab ,\"\\#\t'é;", k=rng.randrange(5))) or None

    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [
        (
            f"{generate_text() or ''}{i}",
            generate_text(),
            generate_text(),
            generate_text(),
            generate_text(),
            i,
            None,
            generate_text(),
        )
        for i in range(3000)
    ]
    accepted_df = get_accepted_vehicles(
        parse_register_lines(make.lines(*map(to_csv_line, rows)))
    )
    assert set(values(accepted_df, *schemas.VEHICLES.names)) == set(rows)


def test_load_overwrites_register_only_when_keys_are_valid(spark, make, lake):
    lake.set_up()
    lake.load_vehicles(make.vehicles(vehicle("old")))
    lake.load_vehicles(make.vehicles(vehicle("A"), vehicle("a"), vehicle("A ")))
    for invalid_ids in (["B", "B"], ["B", None]):
        with pytest.raises(InvalidKeyError):
            lake.load_vehicles(make.vehicles(*map(vehicle, invalid_ids)))
    for stored_df in (
        lake.vehicles.read(),
        spark.table(lake.catalog.table_name(REFERENCE)),
    ):
        assert values(stored_df, "vehicle_id") == [("A",), ("A ",), ("a",)]
