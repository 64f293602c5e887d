"""Least absolute deviations (LAD) regression, which is robust to outliers such as mistyped prices.

Newton's method minimises a smoothed absolute loss, with one pass over the data per iteration. Each
iteration also yields a feasible point of the dual linear program, giving a lower bound on the
error. The solver stops when the duality gap is within tolerance, not after a fixed iteration count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fareline.models import kernels
from fareline.models.linear import LinearModel
from fareline.models.moments import Moments, combine_vectors, compute_partial_vectors
from fareline.workspace import cached

# Relative tolerance: the fitted MAE is guaranteed to exceed the optimum by at most this fraction.
TOLERANCE = 8e-4

# The fit fails if it has not converged after this many passes over the data.
MAX_PASSES = 300

# Line search candidates evaluated in a single pass, as fractions of the Newton step.
STEP_LENGTHS = np.array([1.0, 0.5, 0.2, 0.05])

# Initial smoothing width of the loss, as a fraction of the target's standard deviation.
SMOOTHING = 0.0075


def fit_least_absolute(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> tuple[LinearModel, float | None]:
    """Fit a LAD model with an intercept and return it with its training MAE.

    Usually converges in a few passes. Raises after ``max_passes`` rather than returning an
    unconverged fit.
    """
    terms = (*features, target)
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in terms))
    with cached(numeric_df.mapInArrow(kernels.pack_rows, "matrix binary")) as packed_df:
        moments = _compute_moments(packed_df, terms)
        initial_model = moments.fit(features, target)
        if not moments.n:
            return initial_model, None
        means = np.array([moments.mean(name) for name in features])
        scales = np.array([moments.deviation(name) or 1.0 for name in features])
        standardiser = kernels.Standardiser(
            np.append(means, 0.0), np.append(scales, 1.0)
        )
        slopes = np.array(list(initial_model.coefficients.values()))
        weights = np.append(initial_model.intercept + slopes @ means, slopes * scales)
        target_std = moments.deviation(target) or 1.0
        problem = _Problem(packed_df, standardiser, moments.n)
        weights, mae = _optimize_weights(
            problem, weights, target_std, tolerance, max_passes
        )
    slopes = weights[1:] / scales
    intercept = float(weights[0] - slopes @ means)
    return LinearModel(intercept, dict(zip(features, slopes.tolist())), moments.n), mae


def _compute_moments(packed_df: DataFrame, terms: tuple[str, ...]) -> Moments:
    identity = kernels.Standardiser(np.zeros(len(terms)), np.ones(len(terms)))
    size = len(terms) + 1
    sums, _ = combine_vectors(
        compute_partial_vectors(packed_df, kernels.make_gram_kernel(identity)),
        size * size,
    )
    return Moments(terms, identity.origin, sums.reshape(size, size))


class _LossEvaluation(NamedTuple):
    """Mean smoothed and absolute loss at ``weights``, with the smoothed loss's derivatives."""

    weights: np.ndarray
    loss: float
    error: float
    descent: np.ndarray
    curvature: np.ndarray


class _Problem(NamedTuple):
    """Solver inputs: the packed rows, their standardiser and the row count."""

    packed: DataFrame
    standardiser: kernels.Standardiser
    n: int

    def try_step(
        self,
        start_weights: np.ndarray,
        step: np.ndarray,
        step_lengths: np.ndarray,
        smoothing: float,
    ) -> tuple[_LossEvaluation, float]:
        """Run a single-pass line search and return the best evaluation and the dual objective."""
        size = len(start_weights)
        kernel = kernels.make_smoothed_loss_kernel(
            self.standardiser, start_weights, step, step_lengths, smoothing
        )
        num_slots = len(step_lengths) * (2 + size + size**2) + 2
        totals, maxima = combine_vectors(
            compute_partial_vectors(self.packed, kernel), num_slots
        )
        trials = totals[:-2].reshape(len(step_lengths), -1) / self.n
        best_index = trials[:, 0].argmin()
        (loss, mae), neg_gradient, hessian = np.split(trials[best_index], [2, 2 + size])
        weights = start_weights + step_lengths[best_index] * step
        # Scale the dual point into the unit box to make it feasible.
        dual_objective = totals[-2] / self.n / max(maxima[-1], 1.0)
        return (
            _LossEvaluation(
                weights, loss, mae, neg_gradient, hessian.reshape(size, size)
            ),
            dual_objective,
        )


def _optimize_weights(
    problem: _Problem,
    weights: np.ndarray,
    target_std: float,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, float]:
    """Optimise the standardised feature weights until the duality gap is within tolerance."""
    zero_step = np.zeros(len(weights))
    step = zero_step
    step_lengths = np.ones(1)
    smoothing = SMOOTHING * target_std
    loss, lower_bound = np.inf, 0.0
    for _ in range(max_passes):
        trial, dual_objective = problem.try_step(weights, step, step_lengths, smoothing)
        if step is not zero_step:
            lower_bound = max(lower_bound, dual_objective)
        if trial.loss > loss * (1 + kernels.NOISE_FLOOR):
            step_lengths = STEP_LENGTHS * step_lengths[-1] / 2
            continue
        weights = trial.weights
        loss = trial.loss
        mae = trial.error
        if (
            mae <= lower_bound * (1 + tolerance)
            or mae <= kernels.NOISE_FLOOR * target_std
        ):
            return weights, float(mae)
        newton_step = np.linalg.lstsq(trial.curvature, trial.descent, rcond=1e-14)[0]
        if (
            step is not zero_step
            and newton_step @ trial.descent < tolerance * mae / 1000
        ):
            # The smoothed loss has converged, so the remaining duality gap is due to smoothing.
            step = zero_step
            step_lengths = np.ones(1)
            smoothing = min(smoothing, mae) / 4
            loss = np.inf
        else:
            step, step_lengths = newton_step, STEP_LENGTHS
    raise RuntimeError(
        f"the least absolute error was not reached in {max_passes} passes"
    )
