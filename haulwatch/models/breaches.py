"""Predict whether a vehicle's next minute will contain an anomaly and therefore breach the SLA."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    least,
    lit,
    log2,
    when,
    zeroifnull,
)

from haulwatch.config import DEFAULT_THRESHOLDS, MINUTE, Thresholds
from haulwatch.functions import alias_columns
from haulwatch.functions.rules import is_above_limit, is_below_limit
from haulwatch.functions.severity import is_open
from haulwatch.functions.times import shift_time
from haulwatch.operators.selection import build_minute_timeline
from haulwatch.schemas import DOUBLE, schema_of
from haulwatch.session import create_local_df

# Percentage of the rated speed above which a vehicle is considered near its limit.
NEAR_RATING_PCT = 85

# Readings per minute are bucketed on a log2 scale, capped at this bucket.
TOP_RATE_CLASS = 5

# Per-minute features and their possible values, most predictive first.
FEATURES = {
    "breached": (False, True),
    "ends_alerting": (False, True),
    "low_fuel": (False, True),
    "runs_hot": (False, True),
    "near_rating": (False, True),
    "rate_class": range(TOP_RATE_CLASS + 1),
}

# Pseudo-count, in observed minutes, given to a coarser estimate when smoothing a finer one.
PRIOR_STRENGTH = 20


def build_minute_features(
    windows: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the `FEATURES` per vehicle minute, with `next_breached` if the next minute exists.

    Features use only that minute's data. Each is a maximum, so duplicate rows have no effect.
    """
    flags = {
        "breached": col("anomaly_event_count") > 0,
        "ends_alerting": is_open("severity"),
        "low_fuel": is_below_limit("min_fuel_pct", limits.low_fuel_pct),
        "runs_hot": is_above_limit("max_engine_temp_c", limits.warning_temp_c),
        "near_rating": col("speed_pct_of_max") > NEAR_RATING_PCT,
    }
    rate_bucket = zeroifnull(floor(log2(F.max("event_count"))))
    minutes = windows.groupBy("vehicle_id", "window_start").agg(
        *alias_columns(
            **{name: F.max(flag.eqNullSafe(True)) for name, flag in flags.items()}
        ),
        least(rate_bucket, lit(TOP_RATE_CLASS)).alias("rate_class"),
    )
    paired = build_minute_timeline(minutes).following(
        next_start="window_start", next_breached="breached"
    )
    is_adjacent = col("next_start") == shift_time("window_start", MINUTE)
    return paired.frame().withColumn(
        "next_breached", when(is_adjacent, col("next_breached"))
    )


@dataclass(frozen=True)
class BreachModel:
    """A lookup table of next-minute breach probabilities for every combination of `FEATURES`.

    Estimates start from the fleet-wide rate and condition on one more feature at each level. Each
    level is smoothed towards the previous one, which handles rare and unseen combinations.
    """

    chances: Mapping[tuple, float]

    @classmethod
    def fit(cls, windows: DataFrame) -> BreachModel:
        """Fit in one pass, collecting only the counts per feature combination and label."""
        examples = build_minute_features(windows).where("next_breached IS NOT NULL")
        depths = range(len(FEATURES) + 1)
        total_counts, breach_counts = Counter(), Counter()
        for *key, label, count in (
            examples.groupBy(*FEATURES, "next_breached").count().collect()
        ):
            for prefix in (tuple(key[:depth]) for depth in depths):
                total_counts[prefix] += count
                breach_counts[prefix] += count * label

        def estimate_probability(key: tuple) -> float:
            probability = 0.5
            for prefix in (key[:depth] for depth in depths):
                denominator = total_counts[prefix] + PRIOR_STRENGTH
                probability = (
                    breach_counts[prefix] + probability * PRIOR_STRENGTH
                ) / denominator
            return probability

        return cls(
            {
                key: estimate_probability(key)
                for key in itertools.product(*FEATURES.values())
            }
        )

    def predict(self, windows: DataFrame) -> DataFrame:
        """Return the next-minute breach probability and actual outcome for each vehicle minute."""
        minutes = build_minute_features(windows)
        schema = schema_of(minutes.select(*FEATURES).schema, breach_probability=DOUBLE)
        lookup_rows = [
            dict(zip(FEATURES, key, strict=True), breach_probability=probability)
            for key, probability in self.chances.items()
        ]
        lookup = broadcast(create_local_df(windows.sparkSession, lookup_rows, schema))
        return minutes.join(lookup, list(FEATURES), "left").select(
            "vehicle_id", "window_start", "breach_probability", "next_breached"
        )


def backtest_breaches(windows: DataFrame, cutoff: Column) -> DataFrame:
    """Train on the minutes that start before `cutoff`, and predict on the rest."""
    is_before_cutoff = col("window_start") < cutoff
    return BreachModel.fit(windows.where(is_before_cutoff)).predict(
        windows.where(~is_before_cutoff)
    )
