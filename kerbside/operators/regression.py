"""Linear and logistic models whose training cost doesn't grow with the number of rows.

Features are functions of a few coarse *bins*, such as the half hour and the distance to the
nearest hundred metres. One aggregation reduces the input to a weighted row per combination of bins,
and MLlib trains on those. The fitted model is a plain column expression.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, cos, count, exp, lit, sin

from kerbside.functions.exact import clamp
from kerbside.sources.scratch import checkpoint_with_metrics

# Just enough regularisation to keep the fit solvable with few rows or collinear features.
_RIDGE_PENALTY = 1e-4


def fourier_features(position: Column, period: float, harmonics: int) -> list[Column]:
    """Return sine and cosine features that let a linear model fit a periodic pattern."""
    angle = position * (2 * math.pi / period)
    return [
        trig_func(angle * order)
        for order in range(1, harmonics + 1)
        for trig_func in (sin, cos)
    ]


def fit_linear(
    df: DataFrame,
    bin_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    prior: float,
) -> Column:
    """Return the least-squares prediction of ``label``, or ``prior`` if ``df`` is empty."""
    binned_df = df.groupBy(*bin_cols).agg(
        avg(label).alias("label"), count("*").alias("weight")
    )
    training_df, constant = _prepare_training_data(binned_df, features, prior)
    if constant is not None:
        return lit(constant)
    estimator = LinearRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return _linear_predictor(estimator.fit(training_df), features)


def fit_logistic(
    df: DataFrame,
    bin_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    prior: float,
) -> Column:
    """Return the predicted probability that ``label`` is true, or ``prior`` if ``df`` is empty."""
    outcome = label.cast("double").alias("label")
    binned_df = df.groupBy(*bin_cols, outcome).agg(count("*").alias("weight"))
    training_df, constant = _prepare_training_data(binned_df, features, prior)
    if constant is not None:
        return lit(constant)
    estimator = LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    log_odds = _linear_predictor(estimator.fit(training_df), features)
    return 1 / (1 + exp(-clamp(log_odds, -30.0, 30.0)))


def _prepare_training_data(
    binned_df: DataFrame, features: Sequence[Column], prior: float
) -> tuple[DataFrame, float | None]:
    """Return MLlib training data, plus a constant prediction if it is empty or all labels are equal."""
    binned_df, label_range = checkpoint_with_metrics(
        binned_df, low=F.min("label"), high=F.max("label")
    )
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    training_df = binned_df.select("label", "weight", vector.alias("features"))
    if label_range["low"] is None:
        return training_df, prior
    return training_df, (
        label_range["low"] if label_range["low"] == label_range["high"] else None
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))
