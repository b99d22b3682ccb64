"""A classifier that predicts device labels from sensor measurements."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    isnull,
    lit,
    sqrt,
    when,
)

from haulwatch.functions.numbers import clamp
from haulwatch.functions.rules import (
    bbox_excess_degrees,
    has_position,
    pct_of_rated_speed,
    valid_rated_speed,
)
from haulwatch.functions.severity import KNOWN_LABELS, NORMAL_LABEL
from haulwatch.operators.rules import with_limits
from haulwatch.operators.selection import distinct_readings
from haulwatch.schemas import MESSAGE_ID
from haulwatch.sources.workspace import materialized

TREE_DEPTH = 8

# Minimum fraction of the total weight per leaf, to avoid overfitting to mislabelled readings.
MIN_LEAF_FRACTION = 0.002

# Bin index for a missing feature value. It is lower than all valid bins.
MISSING = -1


@dataclass(frozen=True)
class LabelModel:
    """A decision tree over readings enriched with the rated speed and the route's bounding box.

    With no training rows, `tree` is None and every reading is predicted to be normal.
    """

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(cls, readings: DataFrame) -> LabelModel:
        """Fit the model on deduplicated readings with a known label.

        Readings are pre-aggregated into coarse feature bins, so the number of bin combinations
        bounds the size of the training table. Each class is weighted by the inverse square root of
        its frequency, so rare labels are predicted where typical without overwhelming `normal`.
        """
        labelled = readings.where(col("event_type").isin(*KNOWN_LABELS))
        label = array_position(lit(list(KNOWN_LABELS)), col("event_type")) - 1
        features = _discretise_features()
        bin_counts = materialized(
            distinct_readings(labelled, label=label, **features)
            .groupBy("label", *features)
            .count()
        )
        if bin_counts.isEmpty():
            return cls(tree=None)
        frequency = F.sum("count").over(Window.partitionBy("label"))
        training = bin_counts.withColumns(
            {
                "features": _assemble_vector(features),
                "weight": col("count") / sqrt(frequency),
            }
        )
        tree = DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=TREE_DEPTH,
            minWeightFractionPerNode=MIN_LEAF_FRACTION,
            maxBins=64,
            seed=0,
        )
        return cls(tree.fit(training))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Return one row per distinct reading, with its `device_label` and `predicted_label`."""
        features = _discretise_features()
        df = distinct_readings(
            readings, "vehicle_id", device_label=col("event_type"), **features
        )
        label = lit(NORMAL_LABEL)
        if self.tree is not None:
            df = self.tree.transform(
                df.withColumn("features", _assemble_vector(features))
            )
            label = lit(list(KNOWN_LABELS))[col("prediction").cast("int")]
        return df.select(
            *MESSAGE_ID, "vehicle_id", "device_label", label.alias("predicted_label")
        )


def relabel_readings(
    readings: DataFrame, vehicles: DataFrame, routes: DataFrame, cutoff: Column
) -> DataFrame:
    """Train on readings with known labels ingested up to `cutoff`, and predict on the rest."""
    enriched = with_limits(readings, vehicles, routes)
    is_historical = col("ingestion_time") <= cutoff
    has_known_label = col("event_type").isin(*KNOWN_LABELS).eqNullSafe(True)
    return LabelModel.fit(enriched.where(is_historical)).predict(
        enriched.where(~is_historical | ~has_known_label)
    )


def _discretise_features() -> dict[str, Column]:
    """Return a reading's features as integer bin indices."""

    def bucketize(value: Column | str, width: float, limit: float) -> Column:
        return coalesce(ceil(clamp(value, 0, limit) / width), lit(MISSING)).cast("int")

    return {
        # If the rated speed is missing, fall back to km/h, equivalent to a rating of 100 km/h.
        "speed_step": bucketize(
            coalesce(pct_of_rated_speed("speed_kmh"), "speed_kmh"), 5, 150
        ),
        "is_unrated": valid_rated_speed().isNull().cast("int"),
        "temp_step": bucketize("engine_temp_c", 5, 140),
        "fuel_step": bucketize("fuel_pct", 5, 30),
        "off_route_step": bucketize(
            when(has_position(), sqrt(bbox_excess_degrees())), 0.25, 1.5
        ),
        "missing_coordinates": isnull("lat").cast("int") + isnull("lon").cast("int"),
    }


def _assemble_vector(features: dict[str, Column]) -> Column:
    return array_to_vector(array(*features).cast("array<double>"))
