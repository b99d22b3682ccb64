"""Column expressions for rounding, percentages and clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    nullifzero,
    rint,
    try_divide,
    when,
)

from haulwatch.functions import ColumnOrName, column

# Above this value, a double cannot represent every integer exactly.
LARGEST_EXACT_INTEGER = 2**53


def round_half_up(value: ColumnOrName, decimals: int = 1) -> Column:
    """Cast `value` to double and round it, with ties rounded away from zero."""
    return F.round(column(value).cast("double"), decimals)


def round_fast(value: ColumnOrName, decimals: int) -> Column:
    """Round without the decimal string conversion of `round_half_up`. Ties may round either way."""
    value = column(value).cast("double")
    scale = 10**decimals
    is_safe_to_scale = F.abs(value) < LARGEST_EXACT_INTEGER / scale
    return when(is_safe_to_scale, rint(value * scale) / scale).otherwise(value)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(column(numerator) * 100.0, denominator)


def rounded_percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio of counts as a percentage with one decimal, or null if `denominator` is 0.

    Rounding uses integer arithmetic, so exact ties always round up.
    """
    pct_times_20 = call_function(
        "div", column(numerator) * 2000, nullifzero(denominator)
    )
    return floor((pct_times_20 + 1) / 2) / 10


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [`low`, `high`]. Null values are preserved and null bounds are ignored."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
