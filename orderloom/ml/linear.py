"""Linear models fitted with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit

from orderloom.sources.scratch import materialized

# A small ridge penalty keeps coefficients finite when features are constant, collinear or separate the classes.
_REG_PARAM = 1e-3
# Round coefficients for reproducibility: task completion order affects the last digits of a distributed fit.
_COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a linear regression on non-null features, or an intercept-only model if labels are constant or absent."""
    with materialized(
        rows.sparkSession, _select_training_examples(rows, features, label)
    ) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return LinearModel(min_label or 0.0)
        return _fit(
            LinearRegression(regParam=_REG_PARAM, solver="normal"), train_df, features
        )


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label, or an intercept-only model if either class is absent."""
    with materialized(
        rows.sparkSession, _select_training_examples(rows, features, label)
    ) as train_df:
        n_positive, n_negative = train_df.agg(
            *(count_if(col("label") == outcome) for outcome in (1, 0))
        ).first()
        if not n_positive or not n_negative:
            return LinearModel(math.log((n_positive + 1) / (n_negative + 1)))
        return _fit(
            LogisticRegression(regParam=_REG_PARAM, tol=1e-4), train_df, features
        )


def _select_training_examples(
    rows: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    return rows.filter(label.isNotNull()).select(
        *features, label.cast("double").alias("label")
    )


def _fit(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> LinearModel:
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    weights = (
        round(float(weight), _COEFFICIENT_DECIMALS)
        for weight in model.coefficients.toArray()
    )
    return LinearModel(
        round(model.intercept, _COEFFICIENT_DECIMALS),
        dict(zip(features, weights, strict=True)),
    )
