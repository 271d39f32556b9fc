"""Ridge regression on a few features, fitted in one aggregation and applied as an expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 penalty: shrinks weights towards zero about as strongly as 30 examples with residuals of 3.
_RIDGE_PENALTY = 270.0


def fit_residual_correction(
    training: DataFrame, features: Sequence[str], residual_col: str
) -> Column:
    """Fit a ridge regression of ``residual_col`` on ``features`` and return the prediction column.

    With little training data the correction stays near zero, preserving the baseline estimate.
    """
    products = [
        f"coalesce(sum({a} * {b}), 0)"
        for a in features
        for b in (*features, residual_col)
    ]
    moments = np.reshape(training.selectExpr(*products).first(), (len(features), -1))
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
    )
    return sum(
        F.col(name) * weight
        for name, weight in zip(features, weights.round(9).tolist())
    )
