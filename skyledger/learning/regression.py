"""Linear and logistic models over SQL feature expressions.

MLlib fits the weights. The fitted model is a plain column expression, so applying it stays in generated code.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr

log = logging.getLogger(__name__)

# A light ridge penalty keeps the fit solvable when features are constant, collinear or separate the classes.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of named SQL expressions. A feature that is null counts as zero."""

    features: Mapping[str, str]
    weights: Mapping[str, float]
    intercept: float
    logistic: bool

    def prediction(self) -> Column:
        """The estimate for a row; a probability if the model is logistic."""
        terms = [
            f"double('{weight!r}') * {_null_to_zero_sql(self.features[name])}"
            for name, weight in self.weights.items()
        ]
        score = expr(" + ".join([f"double('{self.intercept!r}')", *terms]))
        return 1 / (1 + exp(-score)) if self.logistic else score


def fit(
    rows: DataFrame, features: Mapping[str, str], label: str, logistic: bool = False
) -> LinearModel:
    """Fit the SQL expression ``label``: by least squares in one pass, or as a probability in a few.

    A label that never varies is predicted as that constant, and without rows as zero.
    """
    vector = array_to_vector(
        array(*[expr(_null_to_zero_sql(feature)) for feature in features.values()])
    )
    examples = rows.select(
        vector.alias("features"), expr(f"double({label}) AS label")
    ).persist()
    try:
        count, mean, varies = examples.selectExpr(
            "count(*)", "avg(label)", "min(label) < max(label)"
        ).first()
        if not varies:
            log.warning(
                "The label %s does not vary in its %d rows, so the model is a constant",
                label,
                count,
            )
            return LinearModel(features, {}, mean or 0.0, logistic=False)
        family = "binomial" if logistic else "gaussian"
        fitted = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3
        ).fit(examples)
    finally:
        examples.unpersist()
    weights = dict(zip(features, map(float, fitted.coefficients), strict=True))
    return LinearModel(features, weights, fitted.intercept, logistic)


def _null_to_zero_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"
