"""Linear models fitted by MLlib and returned as column expressions, so that scoring is a plain projection."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.schema import DOUBLE
from tracklake.sources.scratch import cached

# Floating-point sums vary slightly with summation order. Round to this many decimals to make fits reproducible.
DIGITS = 6

_RIDGE_PENALTY = 0.001


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Fit a linear regression and return an expression that predicts `label`, or `default` if there are no examples."""
    with cached(_build_training_data(examples, features, label)) as training_data:
        min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return F.lit(default if min_label is None else min_label)
        return _build_linear_predictor(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
                training_data
            ),
            features,
        )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability that `label` is true.

    Falls back to the smoothed positive rate if either class is missing. With so few features, iteratively
    reweighted least squares (IRLS) needs far fewer passes over the data than gradient descent.
    """
    with cached(_build_training_data(examples, features, label)) as training_data:
        total_count, positive_count = training_data.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        if positive_count in (0, total_count):
            return F.lit((positive_count + 1) / (total_count + 2))
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
        ).fit(training_data)
        return 1 / (1 + F.exp(-_build_linear_predictor(model, features)))


def _build_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast(DOUBLE) for feature in features)))
    return examples.select(vector.alias("features"), label.cast(DOUBLE).alias("label"))


def _build_linear_predictor(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
    features: Sequence[Column],
) -> Column:
    weights = (round(float(weight), DIGITS) for weight in model.coefficients)
    terms = (
        weight * feature.cast(DOUBLE)
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(round(model.intercept, DIGITS)))
