"""Ridge regression from a Gram matrix computed in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_ridge(
    gram: np.ndarray,
    features: Sequence[str],
    prior: dict[str, float],
    alpha: float = 100.0,
) -> dict[str, float]:
    """Fit a linear model without intercept, regularised towards ``prior`` (0 for features it omits).

    ``gram`` is the Gram matrix of the features and the target, with the target last.
    Regularisation matters only when there are few rows, and gives a usable model when there are none.
    Weights are rounded so that they do not depend on the order in which partial sums are combined.
    """
    prior_weights = np.array([prior.get(name, 0.0) for name in features])
    penalized = gram[:-1, :-1] + alpha * np.eye(len(features))
    delta = np.linalg.lstsq(
        penalized, gram[:-1, -1] - gram[:-1, :-1] @ prior_weights, rcond=None
    )[0]
    return dict(zip(features, np.round(prior_weights + delta, 6).tolist(), strict=True))


def weighted_sum(weights: dict[str, float]) -> Column:
    return sum((F.col(name) * weight for name, weight in weights.items()), F.lit(0.0))
