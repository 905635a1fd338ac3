"""Ordinary least squares regression for a small number of features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.vectors import total

# Singular values of the feature covariance matrix below this fraction of the largest are treated as rounding noise.
COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, target: Column, features: Sequence[Column]
) -> Column:
    """Regress ``target`` on ``features`` with an intercept over all rows, and return the prediction expression.

    The fit uses means and covariances from a single aggregation. Fitted values remain exact for constant or collinear
    features, where iterative solvers only approximate them.
    """
    variables = [*features, target]
    means, covariances = df.agg(
        F.array(*map(F.avg, variables)),
        F.array(
            *(
                F.array(*(F.covar_pop(feature, other) for other in variables))
                for feature in features
            )
        ),
    ).first()
    if means[-1] is None:
        return F.lit(None).cast("double")
    cov_matrix = np.array(covariances)
    coefficients = np.linalg.lstsq(
        cov_matrix[:, :-1], cov_matrix[:, -1], rcond=COLLINEARITY_TOLERANCE
    )[0].tolist()
    return means[-1] + total(
        coef * (feature - mean)
        for coef, feature, mean in zip(coefficients, features, means)
    )
