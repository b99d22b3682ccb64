"""Alert rules for readings enriched with the vehicle's rated speed and the route's bounding box.

Sensors report floats. Fixed thresholds are cast to the same precision, so rounding error does not
trigger an alert for a reading exactly at the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from haulwatch.config import Thresholds
from haulwatch.functions.conditions import first_match
from haulwatch.functions.numbers import clamp, percentage
from haulwatch.functions.severity import NORMAL_LABEL


def is_above_limit(sensor_col: str, limit: Column | float) -> Column:
    return col(sensor_col) > lit(limit).cast("float")


def is_below_limit(sensor_col: str, limit: Column | float) -> Column:
    return col(sensor_col) < lit(limit).cast("float")


def valid_rated_speed() -> Column:
    """Return the vehicle's rated speed if positive, otherwise null."""
    return expr("IF(rated_max_speed > 0, rated_max_speed, NULL)")


def exceeds_rated_speed(speed_col: str, threshold_pct: float) -> Column:
    """Check whether speed exceeds `threshold_pct` of the rated speed. Null without a valid rating.

    Cross-multiplies instead of dividing to avoid rounding error at the threshold.
    """
    return col(speed_col).cast("double") * 100 > valid_rated_speed() * float(
        threshold_pct
    )


def pct_of_rated_speed(speed_col: str) -> Column:
    """Return speed as a percentage of the rated speed, or null without a valid rating."""
    return percentage(speed_col, valid_rated_speed())


def has_position() -> Column:
    return expr("lat IS NOT NULL AND lon IS NOT NULL")


def is_outside_bbox() -> Column:
    """Check whether a position is outside the route's bounding box.

    Both coordinates must be non-null. Points on the boundary count as inside.
    """
    is_out_of_bounds = expr(
        "lat < lat_min OR lat > lat_max OR lon < lon_min OR lon > lon_max"
    )
    return has_position() & is_out_of_bounds


def axis_excess_degrees(axis: str) -> Column:
    """Return degrees of `lat` or `lon` above (+) or below (-) the bounding box, or 0 if inside."""
    return col(axis) - clamp(axis, col(f"{axis}_min"), col(f"{axis}_max"))


def bbox_excess_degrees() -> Column:
    """Return the largest distance outside the bounding box along either axis, in degrees."""
    return greatest(
        F.abs(axis_excess_degrees("lat")), F.abs(axis_excess_degrees("lon"))
    )


def rule_label(thresholds: Thresholds) -> Column:
    """Return the label of the first matching rule. Rules that evaluate to null do not match."""
    rules = [
        (
            is_above_limit("engine_temp_c", thresholds.critical_temp_c),
            "engine_overheat",
        ),
        (is_below_limit("fuel_pct", thresholds.low_fuel_pct), "fuel_critical"),
        (exceeds_rated_speed("speed_kmh", thresholds.speed_breach_pct), "speed_breach"),
        (is_outside_bbox(), "route_deviation"),
        (~has_position(), "gps_signal_loss"),
    ]
    return first_match(rules, NORMAL_LABEL)
