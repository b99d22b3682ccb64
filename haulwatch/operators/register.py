"""Parse the vehicle register's CSV export and enrich rows with vehicle attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_csv, inline, isnull, lit, nullif

from haulwatch import schemas
from haulwatch.functions.conditions import any_of, first_match
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.selection import first_per_key

INTEGER_FIELDS = ("max_speed_kmh", "capacity_kg")
INTEGER_PATTERN = r"\A[0-9]{1,9}\z"

# A field is either quoted, with embedded quotes escaped by doubling, or contains no quotes.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"
REGISTER_RECORD_PATTERN = (
    rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(schemas.VEHICLES) - 1}}}\z"
)


def with_vehicle_attributes(
    df: DataFrame,
    vehicles: DataFrame,
    attributes: Sequence[str],
    spread_by: Sequence[str] = schemas.MESSAGE_ID,
) -> DataFrame:
    """Join the register's `attributes` on vehicle ID, leaving them null for unregistered vehicles.

    The register's `max_speed_kmh` is exposed as `rated_max_speed`. See `lookup_join` for `spread_by`.
    """
    register = vehicles.withColumnRenamed("max_speed_kmh", "rated_max_speed")
    return lookup_join(
        df, register.select("vehicle_id", *attributes), ["vehicle_id"], spread_by
    )


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into eight string columns, with any rejection reason in `problem`.

    Empty lines and header lines are dropped wherever they appear.
    """
    field_names = schemas.VEHICLES.names
    line, empty = col("csv_line"), lit("")
    record = from_csv(
        line, ", ".join(f"{name} STRING" for name in field_names), {"escape": '"'}
    )
    # Spark's CSV parser silently repairs malformed quoting, so validate the raw line instead.
    has_all_fields = line.rlike(REGISTER_RECORD_PATTERN)
    checks = [
        (~line.rlike(CSV_RECORD_PATTERN), "broken_quoting"),
        (~has_all_fields, "field_count"),
        (isnull("vehicle_id"), "no_vehicle"),
        (
            any_of(~col(name).rlike(INTEGER_PATTERN) for name in INTEGER_FIELDS),
            "bad_number",
        ),
    ]
    is_header = (array(*field_names) == lit(field_names)) & has_all_fields
    return (
        lines.where(line != empty)
        .select("line_no", "csv_line", inline(array(record)))
        .withColumns({name: nullif(name, empty) for name in field_names})
        .where(~is_header)
        .withColumn("problem", first_match(checks))
    )


def get_accepted_vehicles(parsed_lines: DataFrame) -> DataFrame:
    """Build the typed vehicle register, keeping the last valid line for each vehicle."""
    typed_columns = (
        col(field.name).try_cast(field.dataType) for field in schemas.VEHICLES
    )
    accepted = parsed_lines.where("problem IS NULL").select(*typed_columns, "line_no")
    return first_per_key(accepted, ["vehicle_id"], [-col("line_no")]).drop("line_no")


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason."""
    return parsed_lines.where("problem IS NOT NULL").select(
        "line_no", "csv_line", "problem"
    )
