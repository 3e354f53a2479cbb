"""Fit linear models with MLlib and apply them as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 1e-3
# Scores are rounded because the last digits of a fit depend on task completion order.
SCORE_DIGITS = 6


def clip(value: Column, bound: float) -> Column:
    """Clip `value` to [-bound, bound], treating null as 0."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(bound)), F.lit(-bound)
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return a probability column.

    Falls back to the smoothed base rate unless both classes are present in the training data.
    """
    n_positive, n_rows = train_df.agg(F.count_if(label_col), F.count("*")).first()
    if n_positive in (0, n_rows):
        return F.lit((n_positive + 1) / (n_rows + 2))
    estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
    log_odds = _linear_predictor(
        estimator.fit(_prepare_training_data(train_df, features, label_col)), features
    )
    return F.round(1 / (1 + F.exp(-log_odds)), SCORE_DIGITS)


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a ridge regression in one pass and return a prediction column (0 if too few rows)."""
    if train_df.count() <= len(features) + 1:
        return F.lit(0.0)
    estimator = LinearRegression(regParam=REGULARIZATION, solver="normal")
    prediction = _linear_predictor(
        estimator.fit(_prepare_training_data(train_df, features, label_col)), features
    )
    return F.round(prediction, SCORE_DIGITS)


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in features])
    )
    return train_df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = zip(features, model.coefficients.toArray().tolist())
    return sum(
        (F.col(name).cast("double") * weight for name, weight in terms), model.intercept
    )
