"""Linear models, fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, greatest, least, lit

# A small L2 penalty prevents constant or duplicate features from making the fit singular.
_RIDGE_PENALTY = 1e-4


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip the value to the bounds as a double, limiting the influence of outliers. Null maps to ``lower``."""
    return least(greatest(value, lit(float(lower))), lit(float(upper)))


def fit_linear_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a least-squares model in one pass and return its prediction column, or 0 if ``train_df`` is empty."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        train_df,
        label,
        features,
    )


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the positive-class probability, or 0.5 if ``train_df`` is empty."""
    log_odds = _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), train_df, label, features
    )
    return 1 / (1 + exp(-log_odds))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
) -> Column:
    if train_df.isEmpty():
        return lit(0.0)
    numeric_features = [feature.cast("double") for feature in features]
    feature_vector = array_to_vector(array(*numeric_features))
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    )
    terms = [
        feature * weight
        for feature, weight in zip(
            numeric_features, model.coefficients.toArray().tolist()
        )
    ]
    return sum(terms, lit(model.intercept))
