"""Pre-write batch validation, since Parquet enforces neither schema nor key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import DataType, StructType

from haulwatch.functions.conditions import any_of

# (source, target) type pairs that can be cast without losing precision.
LOSSLESS_CASTS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class BatchRejectedError(ValueError):
    """The batch was not written and the table is unchanged."""


class SchemaMismatchError(BatchRejectedError):
    """The batch has a column that is not in the table schema or has an incompatible type."""


class InvalidKeyError(BatchRejectedError):
    """The batch has a null or duplicate key."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema` by column name, filling missing columns with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {field.name: field.dataType for field in schema}
    if list(source_types.items()) == list(target_types.items()):
        return df
    incompatible = [
        name
        for name, dtype in source_types.items()
        if not _is_compatible_type(dtype, target_types.get(name))
    ]
    if incompatible:
        raise SchemaMismatchError(
            f"columns {incompatible} do not fit {schema.simpleString()}"
        )
    missing = {name: lit(None) for name in target_types if name not in source_types}
    return df.withColumns(missing).to(schema.toNullable())


def _is_compatible_type(source_type: DataType, target_type: DataType | None) -> bool:
    if target_type is None:
        return False
    source = source_type.simpleString()
    target = target_type.simpleString()
    return source in (target, "void") or (source, target) in LOSSLESS_CASTS


def require_non_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `InvalidKeyError` if any of `columns` contains a null."""
    if columns and not df.where(any_of(map(isnull, columns))).isEmpty():
        raise InvalidKeyError(f"null in required columns {list(columns)}")


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `InvalidKeyError` if `key` contains null or duplicate values."""
    violation = df.groupBy(key).count().where(isnull(key) | (col("count") > 1)).first()
    if violation is not None:
        raise InvalidKeyError(
            f"{key} {violation[key]!r} occurs {violation['count']} time(s)"
        )
