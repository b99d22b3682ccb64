"""Unsupervised outlier scoring of sensor readings against fleet-wide percentiles."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, rint, sqrt, zeroifnull

from haulwatch.functions.rules import pct_of_rated_speed
from haulwatch.operators.quantiles import exact_percentiles
from haulwatch.operators.register import with_vehicle_attributes
from haulwatch.operators.selection import distinct_readings
from haulwatch.operators.sensors import SENSORS
from haulwatch.schemas import MESSAGE_ID
from haulwatch.sources.workspace import materialized

MEASURES = (*SENSORS, "speed_share")


class PercentileRange(NamedTuple):
    """The 10th, 50th and 90th percentiles of a measure rounded to whole units."""

    low: float
    median: float
    high: float

    def distance(self, value: Column) -> Column:
        """Return the distance from the median, scaled so that `low` and `high` each map to 1."""
        upper_distance = (value - self.median) / max(self.high - self.median, 1)
        lower_distance = (self.median - value) / max(self.median - self.low, 1)
        return greatest(upper_distance, lower_distance)


@dataclass(frozen=True)
class OutlierModel:
    """Outlier model with a percentile range for each of the `MEASURES` that has non-null values.

    Percentiles are robust to the outliers being detected. Each side of the median is scaled
    separately because speeds are skewed: zero is common, but speeds equally far above are rare.
    """

    ranges: Mapping[str, PercentileRange]

    @classmethod
    def fit(cls, features: DataFrame) -> OutlierModel:
        rounded = features.select(
            *(rint(name).try_cast("bigint").alias(name) for name in MEASURES)
        )
        percentiles = exact_percentiles(rounded, [0.1, 0.5, 0.9])
        return cls(
            {name: PercentileRange(*values) for name, values in percentiles.items()}
        )

    def score(self) -> Column:
        """Return the Euclidean norm of a reading's scaled distances. Nulls contribute zero.

        Speed is relative to the vehicle's rated maximum, falling back to km/h if there is none.
        """
        speed_distance = coalesce(
            self._distance("speed_share"), self._distance("speed_kmh")
        )
        distances = (
            speed_distance,
            self._distance("engine_temp_c"),
            self._distance("fuel_pct"),
        )
        return sqrt(sum(zeroifnull(distance) ** 2 for distance in distances))

    def _distance(self, measure: str) -> Column:
        if measure not in self.ranges:
            return lit(None).cast("double")
        return self.ranges[measure].distance(col(measure).cast("double"))


def score_readings(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fit a model on the deduplicated readings and return an `anomaly_score` for each."""
    enriched = with_vehicle_attributes(readings, vehicles, ["rated_max_speed"])
    features = materialized(
        distinct_readings(
            enriched,
            "vehicle_id",
            *SENSORS,
            speed_share=pct_of_rated_speed("speed_kmh"),
        )
    )
    score = OutlierModel.fit(features).score()
    return features.select(*MESSAGE_ID, "vehicle_id", score.alias("anomaly_score"))
