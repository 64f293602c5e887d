"""A linear-chain conditional random field with binary labels, vectorised over many sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fareline.llm.arrays import positions_in_sequence, remaining_lengths

# Clip the log-odds at each position so that products never underflow to zero.
_MAX_LOG_ODDS = 200.0


class Posterior(NamedTuple):
    """The marginal probability of label 1 per position, expected transition counts, and log Z."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> Posterior:
    """Run the forward-backward algorithm over concatenated, non-empty sequences.

    The score of a labelling is the sum of ``emissions`` at positions labelled 1, plus
    ``transitions[a, b]`` for each transition from label ``a`` to label ``b``.
    """
    positions = positions_in_sequence(bounds)
    remaining = remaining_lengths(bounds) - 1
    has_previous = positions > 0
    potentials = np.where(has_previous, np.exp(transitions)[:, :, None], 1.0)
    potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))

    forward = _prefix_products(potentials, positions)[0]
    backward = _prefix_products(
        potentials.transpose(1, 0, 2)[:, :, ::-1], remaining[::-1]
    ).sum(0)[:, ::-1]
    prev_forward = np.where(has_previous, np.roll(forward / forward.sum(0), 1, 1), 0.5)
    next_backward = np.where(remaining > 0, np.roll(backward, -1, 1), 1.0)

    forward_pairs = prev_forward[:, None] * potentials
    pair_marginals = forward_pairs * next_backward
    pair_marginals /= pair_marginals.sum((0, 1))
    return Posterior(
        pair_marginals[:, 1].sum(0),
        pair_marginals @ has_previous,
        np.log(forward_pairs.sum((0, 1))).sum(),
    )


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the prefix products of each sequence's 2 x 2 matrices, normalised to sum to 1.

    The stride doubles on each iteration, so a million positions take twenty iterations.
    """
    products = matrices / matrices.sum((0, 1))
    stride, pending = 1, np.flatnonzero(positions > 0)
    while len(pending):
        left = products.take(pending - stride, 2)
        right = products.take(pending, 2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, pending] = combined / combined.sum((0, 1))
        stride *= 2
        pending = pending[positions[pending] >= stride]
    return products


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    weight_penalty: float,
    transition_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximum likelihood with L2 regularisation."""
    non_initial = np.flatnonzero(positions_in_sequence(bounds) > 0)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])
    penalties = np.repeat([weight_penalty, transition_penalty], [features.shape[1], 4])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.clip(features @ params[:-4], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        posterior = forward_backward(emissions, params[-4:].reshape(2, 2), bounds)
        expected = np.concatenate(
            [posterior.marginals @ features, posterior.transitions.ravel()]
        )
        neg_log_likelihood = (
            posterior.log_partition
            - labels @ emissions
            - transition_counts @ params[-4:]
        )
        l2_gradient = penalties * params
        return (
            neg_log_likelihood + l2_gradient @ params / 2,
            expected - observed + l2_gradient,
        )

    fitted_params = _minimize_lbfgs(objective, np.zeros(len(observed)))
    return fitted_params[:-4], fitted_params[-4:].reshape(2, 2)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int = 100,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search.

    ``objective`` must return both the loss and its gradient.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        direction /= max(1.0, np.abs(direction).max())
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
