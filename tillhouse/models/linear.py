"""Linear models: fitted by MLlib, stored as a table of weights, and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Table

INTERCEPT = "(intercept)"

# A small ridge (L2) penalty keeps weights finite when features are constant, collinear or perfectly separate classes.
RIDGE_PENALTY = 1e-3

# Log-odds are clipped to this magnitude to keep probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def least_squares(
        cls, df: DataFrame, features: Sequence[str], label: Column
    ) -> LinearModel:
        """Fit a linear regression. Falls back to a constant model if there are fewer than two distinct labels."""
        training = _prepare_training_data(df, features, label)
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        return (
            cls(min_label or 0.0, {})
            if min_label == max_label
            else cls._fit(training, features, "gaussian")
        )

    @classmethod
    def logistic(
        cls, df: DataFrame, features: Sequence[str], label: Column
    ) -> LinearModel:
        """Fit a logistic regression. Falls back to the smoothed positive rate if either class is missing."""
        training = _prepare_training_data(df, features, label).persist()
        try:
            positives, negatives = training.agg(
                F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)")
            ).first()
            return (
                cls._fit(training, features, "binomial")
                if positives and negatives
                else cls(math.log((positives + 1) / (negatives + 1)), {})
            )
        finally:
            training.unpersist()

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        weights = dict(table.read().collect())
        return cls(weights.pop(INTERCEPT), weights)

    def save(self, table: Table, comment: str) -> None:
        rows = [(INTERCEPT, self.intercept), *self.weights.items()]
        table.replace(
            create_literal_df(
                table.spark, rows, "feature string, weight double"
            ).coalesce(1),
            comment,
        )

    @property
    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    @property
    def probability(self) -> Column:
        return 1 / (
            1
            + F.exp(
                -F.least(
                    F.greatest(self.score, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS)
                )
            )
        )

    @classmethod
    def _fit(
        cls, training: DataFrame, features: Sequence[str], family: str
    ) -> LinearModel:
        # With few features, Newton's method needs a handful of passes over the data; gradient descent needs dozens.
        fitted = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-4
        ).fit(training)
        return cls(
            fitted.intercept, dict(zip(features, map(float, fitted.coefficients)))
        )


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
