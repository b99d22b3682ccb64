"""Arrival time and delay forecasts for deliveries in transit.

Every few minutes, each open delivery gets a point-in-time snapshot of its plan and the readings
ingested since departure. Models train on earlier snapshots of deliveries that arrived before the
first forecast, so no future data leaks into a forecast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from haulwatch.config import HOUR
from haulwatch.functions.numbers import clamp
from haulwatch.functions.rules import valid_rated_speed
from haulwatch.functions.severity import is_anomaly
from haulwatch.functions.times import to_micros, micros_between, seconds_between
from haulwatch.models.logistic import LogisticModel
from haulwatch.models.median import MedianModel
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.sources.workspace import materialized

SNAPSHOT_INTERVAL = timedelta(minutes=5)

PLAUSIBLE_SPEED_KMH = (0, 200)

# Defaults for when the plan or rated speed is missing, or a vehicle has no readings.
USUAL_SPEED_KMH, USUAL_RATING_KMH = 48.0, 100.0

# How long a delivery is tracked. One that stays open longer was probably never confirmed.
MAX_TRIP_DURATION = 4 * HOUR

# With fewer training snapshots than this, the forecast falls back to the promised arrival time.
MIN_EXAMPLES = 200

ARRIVAL_TOLERANCE_S = 15.0


def build_delivery_snapshots(
    deliveries: DataFrame,
    readings: DataFrame,
    vehicles: DataFrame,
    now: Column,
    forecast_period: timedelta = HOUR,
) -> DataFrame:
    """Return each delivery's features at every `as_of` time when it was in transit.

    Snapshots are taken at `now` and every `SNAPSHOT_INTERVAL` before it. `is_forecast` flags those
    in the last `forecast_period`, and `is_example` flags earlier ones whose delivery had arrived by
    the start of that period.
    """

    def to_step(time_col: str) -> Column:
        """Return how many intervals before `now` the first snapshot at or after `time_col` is."""
        return floor(micros_between(time_col, now) / to_micros(SNAPSHOT_INTERVAL))

    as_of = timestamp_micros(
        unix_micros(now) - col("step") * to_micros(SNAPSHOT_INTERVAL)
    )
    first = to_step("departed_at")
    last = greatest(to_step("arrived_at") + 1, lit(0))
    tracked_steps = sequence(
        first, greatest(last, first - MAX_TRIP_DURATION // SNAPSHOT_INTERVAL)
    )
    forecast_steps = sequence(
        greatest(last, least(first, lit(forecast_period // SNAPSHOT_INTERVAL))), last
    )
    in_transit = (
        with_vehicle_attributes(
            deliveries, vehicles, ["rated_max_speed"], spread_by=["delivery_id"]
        )
        .where(first >= last)
        .withColumn("steps", array_union(tracked_steps, forecast_steps))
        .withColumn("step", explode("steps"))
        .drop("steps")
    )
    valid = readings.where(col("speed_kmh").between(*PLAUSIBLE_SPEED_KMH))
    ingested = valid.withColumn("step", to_step("ingestion_time")).where(
        col("event_time") <= as_of
    )
    split_flags = {
        "is_forecast": col("step") <= forecast_period // SNAPSHOT_INTERVAL,
        "is_example": (
            to_step("arrived_at") >= forecast_period // SNAPSHOT_INTERVAL
        ).eqNullSafe(True),
    }
    snapshots = _with_progress(in_transit, ingested).withColumn("as_of", as_of)
    return materialized(snapshots.withColumns(split_flags | _build_features()))


def forecast_arrivals(snapshots: DataFrame) -> DataFrame:
    """Return the forecast snapshots with a `predicted_arrival` no earlier than `as_of`."""
    remaining = seconds_between("as_of", "arrived_at")
    examples = snapshots.where("is_example").withColumn("remaining_s", remaining)
    model = MedianModel({"time_left_s": 1.0})
    if examples.count() >= MIN_EXAMPLES:
        model = MedianModel.fit(
            examples, list(_build_features()), "remaining_s", ARRIVAL_TOLERANCE_S
        )
    remaining_micros = (
        F.round(greatest(model.prediction(), lit(0))).cast("long") * 1_000_000
    )
    arrival = timestamp_micros(unix_micros("as_of") + remaining_micros)
    return snapshots.where("is_forecast").withColumn("predicted_arrival", arrival)


def forecast_delays(snapshots: DataFrame) -> DataFrame:
    """Return the forecast snapshots taken before `promised_at`, with a `late_probability`.

    `was_late` is null while a delivery is in transit.
    """
    time_left = col("time_left_s")
    log_features = {
        "log_time_left": log(time_left + 30),
        "log_distance_left": log(col("left_km") + 0.4),
        "log_detour_left": log(col("detour_left_km") + 0.4),
        "log_rating": log(coalesce(valid_rated_speed(), lit(USUAL_RATING_KMH))),
    }
    was_late = col("arrived_at") > col("promised_at")
    not_yet_due = snapshots.where(time_left > 0).withColumns(
        log_features | {"was_late": was_late}
    )
    model = LogisticModel.fit(
        not_yet_due.where("is_example"), [*_build_features(), *log_features], "was_late"
    )
    return not_yet_due.where("is_forecast").withColumn(
        "late_probability", model.probability()
    )


def _with_progress(in_transit: DataFrame, readings: DataFrame) -> DataFrame:
    """Add running totals since departure and the `last` reading, as ingested by each step."""
    # Pre-aggregating by event-time second cuts a high-volume device to a few hundred rows per step.
    per_second = readings.groupBy(
        "vehicle_id", "step", unix_seconds("event_time").alias("second")
    ).agg(
        avg("speed_kmh").alias("speed"),
        F.max(is_anomaly("event_type")).alias("is_anomalous"),
    )
    per_step = (
        in_transit.join(per_second, ["vehicle_id", "step"])
        .where(col("second") >= unix_seconds("departed_at"))
        .groupBy("delivery_id", "step")
        .agg(
            count("*").alias("readings"),
            F.sum("speed").alias("speeds"),
            count_if("is_anomalous").alias("anomalies"),
            F.max(struct("second", "speed")).alias("last"),
        )
    )
    window_spec = Window.partitionBy("delivery_id").orderBy(desc("step"))
    totals = {
        name: F.sum(name).over(window_spec)
        for name in ("readings", "speeds", "anomalies")
    }
    joined = in_transit.join(per_step, ["delivery_id", "step"], "left")
    return joined.withColumns(totals | {"last": F.max("last").over(window_spec)})


def _build_features() -> dict[str, Column]:
    hour_s = HOUR.total_seconds()
    max_trip_s = MAX_TRIP_DURATION.total_seconds()
    elapsed_s = seconds_between("departed_at", "as_of")
    allowed_s = clamp(seconds_between("departed_at", "promised_at"), 0, max_trip_s)
    has_valid_plan = col("planned_km").between(
        1e-3, PLAUSIBLE_SPEED_KMH[1] * MAX_TRIP_DURATION / HOUR
    )
    planned_km = when(has_valid_plan, col("planned_km")).otherwise(
        allowed_s / hour_s * USUAL_SPEED_KMH
    )
    staleness_s = coalesce(unix_seconds("as_of") - col("last.second"), elapsed_s)
    mean_speed = coalesce(col("speeds") / col("readings"), lit(USUAL_SPEED_KMH))
    last_speed = coalesce("last.speed", lit(USUAL_SPEED_KMH))
    covered_km = mean_speed * (elapsed_s - staleness_s) / hour_s
    remaining_km = greatest(planned_km - covered_km, lit(0))
    return {
        "elapsed_s": clamp(elapsed_s, 0, max_trip_s),
        "allowed_s": allowed_s,
        "time_left_s": greatest(seconds_between("as_of", "promised_at"), lit(0)),
        "silent_s": clamp(staleness_s, 0, SNAPSHOT_INTERVAL.total_seconds()),
        "distance_km": planned_km,
        "left_km": remaining_km,
        "root_left_km": sqrt(remaining_km),
        # Planned distances are underestimates, so vehicles often exceed them before arriving.
        "detour_left_km": greatest(1.3 * planned_km - covered_km, lit(0)),
        "unseen_left_km": greatest(
            remaining_km - staleness_s / hour_s * USUAL_SPEED_KMH, lit(0)
        ),
        "rated_hours_left": remaining_km
        / coalesce(valid_rated_speed(), lit(USUAL_RATING_KMH)),
        "left_by_mean_speed": remaining_km * mean_speed,
        "left_by_anomalies": remaining_km
        * zeroifnull(col("anomalies") / col("readings")),
        "last_speed_kmh": last_speed,
        "approach_by_last_speed": least(remaining_km, lit(3)) * last_speed,
        "is_standing": (last_speed < 1).cast("double"),
    }
