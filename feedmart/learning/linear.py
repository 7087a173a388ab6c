"""Linear and logistic models fitted with MLlib, stored as tables and scored with column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.frames import create_local_df

Features = Mapping[str, Column]

# A small L2 penalty keeps the fit solvable when one-hot columns are collinear (sum to 1).
_RIDGE_PENALTY = 1e-4
_INTERCEPT = "(intercept)"


def one_hot_encode(column: str, levels: Sequence) -> dict[str, Column]:
    """Return one indicator feature per level. Nulls and unlisted values are encoded as all zeros."""
    return {
        f"{column}={level}": F.col(column).eqNullSafe(level).cast("double")
        for level in levels
    }


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def least_squares(
        cls, df: DataFrame, features: Features, label: Column
    ) -> "LinearModel":
        """Fit a linear regression in a single pass. Empty input gives a model that always scores 0."""
        return cls._fit(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            df,
            features,
            label,
        )

    @classmethod
    def logistic(
        cls, df: DataFrame, features: Features, label: Column
    ) -> "LinearModel":
        """Fit the log odds of a boolean label. Empty input gives a model that always scores 0."""
        estimator = LogisticRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        return cls._fit(estimator, df, features, label)

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearModel":
        """Load a model from the output of `to_table`."""
        weights = dict(weights_df.collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per feature and one for the intercept."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_local_df(spark, rows, "feature string, weight double").coalesce(1)

    def score(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of the features. Omitted features count as 0."""
        terms = (value * self.weights[name] for name, value in features.items())
        return sum(terms, F.lit(self.intercept))

    @classmethod
    def _fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features: Features,
        label: Column,
    ) -> "LinearModel":
        if df.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        vector = array_to_vector(F.array(*features.values()).cast("array<double>"))
        model = estimator.fit(
            df.select(vector.alias("features"), label.cast("double").alias("label"))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )
