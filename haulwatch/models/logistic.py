"""Logistic regression that is fitted with MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from haulwatch.sources.workspace import materialized

REGULARISATION = 0.001
TOLERANCE = 0.001


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients keyed by feature column name. Features must be non-null numbers or booleans."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> LogisticModel:
        """Fit the model to the boolean `label` column.

        One synthetic example per class is added, as in Laplace smoothing, so the model predicts
        0.5 with no training data and never predicts 0 or 1.
        """
        observed = examples.select(
            array(*(col(name).cast("double") for name in features)).alias("values"),
            col(label).cast("double").alias("label"),
        )
        prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
            array_repeat(lit(0.0), len(features)), col("id").cast("double")
        )
        training = materialized(observed.union(prior))
        estimator = LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE)
        fitted = estimator.fit(
            training.withColumn("features", array_to_vector("values"))
        )
        weights = dict(
            zip(features, fitted.coefficients.toArray().tolist(), strict=True)
        )
        return cls(weights, fitted.intercept)

    def probability(self) -> Column:
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
