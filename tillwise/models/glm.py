"""Generalized linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, least, lit

from tillwise.sources.workspace import cached

# Enough regularization to keep coefficients finite with collinear features or perfect separation.
_L2_PENALTY = 1e-3


def fit_linear_predictor(
    df: DataFrame,
    family: str,
    label: Column,
    features: Sequence[Column],
    weight: Column | float = 1.0,
    extrapolate: bool = True,
) -> Column | None:
    """Fit a GLM of the given ``family`` and return its linear predictor as an expression over ``features``.

    If ``extrapolate`` is false, the predictor clips each feature to its range in the training data.

    Constant features are dropped. Returns ``None`` if ``df`` is empty, the label is constant or no features
    remain. Coefficients are rounded so that summation order does not affect predictions.
    """
    feature_columns = {
        f"feature_{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    columns = {"label": label.cast("double"), **feature_columns}
    with cached(
        df.withColumns(columns).select(*columns, lit(weight).alias("weight"))
    ) as training:
        ranges = (
            training.agg(
                *(array(F.min(name), F.max(name)).alias(name) for name in columns)
            )
            .first()
            .asDict()
        )
        non_constant = [
            name
            for name, (low, high) in ranges.items()
            if low is not None and high - low > 1e-9
        ]
        selected_features = [name for name in non_constant if name in feature_columns]
        if "label" not in non_constant or not selected_features:
            return None
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_L2_PENALTY, tol=1e-3
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector(array(*selected_features)))
        )

    predictor = lit(round(model.intercept, 6))
    for name, coefficient in zip(selected_features, model.coefficients):
        low, high = map(lit, ranges[name])
        value = (
            feature_columns[name]
            if extrapolate
            else least(greatest(feature_columns[name], low), high)
        )
        predictor += value * round(float(coefficient), 6)
    return predictor
