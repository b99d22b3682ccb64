"""Comparing results with each other and with DuckDB's, whatever the order of their rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "telemetry_messages",
    "raw_telemetry",
    "window_history",
    "alert_snapshot",
    "vehicle_dimension",
    "vehicle_csv_lines",
    "route_bounds",
    "deliveries",
)


def run_sql(sql: str, root: Path | str) -> pa.Table:
    """The result of a DuckDB query over the tables in a folder."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            database.execute(f"CREATE VIEW {table} AS FROM '{root}/{table}.parquet'")
        return database.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Same columns, types and rows, each row equally often. Doubles may differ by rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Doubles come last in the sort order, so that rounding cannot pair the wrong rows.
    names = sorted(
        expected.column_names, key=lambda name: expected[name].type == pa.float64()
    )
    order = [(name, "ascending") for name in names]
    actual, expected = (
        table.select(names).sort_by(order) for table in (actual, expected)
    )
    for name in names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for place, (one, other) in enumerate(pairs):
                assert _is_close(one, other), (
                    name,
                    one,
                    expected.slice(place, 1).to_pylist(),
                )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-9)
    return one == other
