"""Least-squares regression diagnostics, computed from the fit's sufficient statistics."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from fareline.models.kernels import NOISE_FLOOR
from fareline.models.moments import Moments

ESTIMATE_SCHEMA = "term string, coefficient double, std_error double, t_value double, variance_inflation double"


class Estimate(NamedTuple):
    """A coefficient estimate and its diagnostics.

    ``variance_inflation`` (VIF) is the factor by which collinearity with the other features
    increases the coefficient's variance. It is 1 for a feature uncorrelated with all the others.
    """

    term: str
    coefficient: float
    std_error: float | None = None
    t_value: float | None = None
    variance_inflation: float | None = None


def estimate_coefficients(
    moments: Moments, features: Mapping[str, str], target: str
) -> list[Estimate]:
    """Estimate the intercept and feature coefficients. ``features`` maps each term to its column.

    Diagnostics are omitted unless the design matrix has full rank and more rows than coefficients.
    """
    if not moments.n:
        return []
    columns = list(features.values())
    model = moments.fit(columns, target)
    terms = ["intercept", *features]
    weights = [model.intercept, *model.coefficients.values()]
    scatter = moments.scatter([*columns, target])
    inverse = _try_invert(scatter[:-1, :-1])
    residual_dof = moments.n - len(terms)
    if inverse is None or residual_dof < 1:
        return list(map(Estimate, terms, weights))

    residual_variance = (
        max(scatter[-1, -1] - scatter[-1, :-1] @ weights[1:], 0.0) / residual_dof
    )
    means = np.array([moments.mean(column) for column in columns])
    unscaled_variances = np.append(
        1 / moments.n + means @ inverse @ means, np.diag(inverse)
    )
    std_errors = np.sqrt(residual_variance * unscaled_variances).tolist()
    t_values = [weight / se if se else None for weight, se in zip(weights, std_errors)]
    vifs = (np.diag(inverse) * np.diag(scatter)[:-1]).tolist()
    return list(map(Estimate, terms, weights, std_errors, t_values, [None, *vifs]))


def _try_invert(scatter: np.ndarray) -> np.ndarray | None:
    """Invert the scatter matrix, or return None if any feature is constant or collinear."""
    if np.diag(scatter).min() <= 0:
        return None
    scale = np.sqrt(np.outer(np.diag(scatter), np.diag(scatter)))
    correlations = scatter / scale
    if np.linalg.eigvalsh(correlations).min() <= NOISE_FLOOR:
        return None
    return np.linalg.inv(correlations) / scale
