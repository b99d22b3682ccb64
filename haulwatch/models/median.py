"""Median regression that is fitted with MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

PASSES = 3
REGULARISATION = 0.01


@dataclass(frozen=True)
class MedianModel:
    """Coefficients keyed by feature column name. Features must be numeric and non-null."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str, tolerance: float
    ) -> MedianModel:
        """Approximate a least absolute deviations fit by iteratively reweighted least squares.

        Each iteration scans the data once. Residuals below `tolerance` are weighted equally.
        """
        vector = array_to_vector(
            array(*(col(name).cast("double") for name in features))
        )
        estimator = LinearRegression(
            solver="normal", regParam=REGULARISATION, weightCol="weight"
        )
        weight = lit(1.0)
        for _ in range(PASSES):
            weighted = examples.select(vector, label, weight).toDF(
                "features", "label", "weight"
            )
            fitted = estimator.fit(weighted)
            model = cls(
                dict(zip(features, fitted.coefficients.tolist())), fitted.intercept
            )
            weight = 1 / greatest(
                F.abs(col(label) - model.prediction()), lit(tolerance)
            )
        return model

    def prediction(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
