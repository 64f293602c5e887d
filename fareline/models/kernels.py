"""NumPy kernels that run on Arrow batches inside Spark tasks.

This module is pickled by value, so executors do not need the library installed. It must therefore
not import anything else from the library.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative threshold below which a variance or eigenvalue is treated as rounding error.
NOISE_FLOOR = 1e-11

# Relative ridge added to the diagonal to make the solution unique when terms are collinear.
RIDGE = 100 * NOISE_FLOOR

# A correlation matrix is safe to solve directly if its smallest eigenvalue exceeds this.
WELL_POSED_THRESHOLD = 1e-6

# Rows per chunk, chosen so that intermediate arrays fit in the CPU cache.
CHUNK_ROWS = 1024


class Solution(NamedTuple):
    """A batch of least-squares solutions, each with a flag for whether it is unique."""

    intercept: np.ndarray
    slopes: np.ndarray
    is_unique: np.ndarray


def unpack_symmetric(triangle: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    matrix = np.zeros((size, size))
    rows, columns = np.triu_indices(size)
    matrix[rows, columns] = matrix[columns, rows] = triangle
    return matrix


def pseudo_solve(
    matrices: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return minimum-norm solutions of unit-scale semidefinite systems, and a full-rank mask."""
    eigvals, eigvecs = np.linalg.eigh(matrices)
    nonzero = eigvals > NOISE_FLOOR
    weights = (
        np.einsum("...ji,...j->...i", eigvecs, rhs)
        * nonzero
        / np.where(nonzero, eigvals, 1.0)
    )
    return np.einsum("...ij,...j->...i", eigvecs, weights), nonzero.all(axis=-1)


def least_squares(grams: np.ndarray, penalty: float = 0.0) -> Solution:
    """Solve least squares for a stack of Gram matrices over the constant 1, features and target.

    Each matrix must include all rows covered by the previous one. ``penalty`` is a ridge penalty
    on the standardised slopes. Constant features get a slope of 0.
    """
    with np.errstate(all="ignore"):
        means = grams[:, 0, 1:] / np.maximum(grams[:, 0, :1], 1.0)
        centred = grams[:, 1:-1, 1:] - means[:, :-1, None] * grams[:, None, 0, 1:]
        sum_squares = np.einsum("nii->ni", centred[:, :, :-1])
        has_variance = sum_squares > NOISE_FLOOR * np.einsum("nii->ni", grams)[:, 1:-1]
        scale = np.where(has_variance, sum_squares**-0.5, 0.0)
        correlations = centred[:, :, :-1] * scale[:, :, None] * scale[:, None, :]
        correlations[~np.isfinite(correlations)] = 0.0
        np.einsum("nii->ni", correlations)[:] = 1.0 + penalty
        rhs = centred[:, :, -1] * scale
        # Adding rows never lowers the rank, so only the first and last matrices need checking.
        endpoints = correlations[[0, -1]]
        if (has_variance == has_variance[0]).all() and np.linalg.eigvalsh(
            endpoints
        ).min() > WELL_POSED_THRESHOLD:
            standardised = np.linalg.solve(correlations, rhs[..., None])[..., 0]
            full_rank = True
        else:
            standardised, full_rank = pseudo_solve(correlations, rhs)
        slopes = standardised * scale
        intercept = means[:, -1] - np.einsum("ni,ni->n", means[:, :-1], slopes)
    return Solution(intercept, slopes, full_rank & has_variance.all(axis=1))


def _to_numpy_arrays(columns: list) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch({"slot": indices, "value": values[indices]})


def make_prefix_fitter(
    order_col: str,
    terms: list,
    origin: np.ndarray,
    initial_gram: np.ndarray,
    predict_first: bool,
):
    """Return a function that fits an expanding-window regression at every row of an ordered block.

    It takes the block's rows and the upper triangle of the Gram matrix of all preceding blocks.
    With ``predict_first``, each row is predicted from earlier rows only, and the prediction is null
    unless that fit is unique.
    """

    def fit_block(block: pa.Table, prefix_sums: pa.Table) -> pa.Table:
        block = block.sort_by(order_col)
        gram = initial_gram
        if prefix_sums.num_rows:
            gram = gram + unpack_symmetric(
                prefix_sums.sort_by("slot")["total"].to_numpy(), len(initial_gram)
            )
        counts = int(gram[0, 0]) + np.arange(block.num_rows) + (not predict_first)
        values = (
            np.column_stack(_to_numpy_arrays([block[term] for term in terms])) - origin
        )
        samples = np.column_stack([np.ones(len(values)), values])
        predictions, null_masks = [], []
        for start in range(0, len(samples), CHUNK_ROWS):
            chunk = samples[start : start + CHUNK_ROWS]
            prefix_grams = np.concatenate(
                [gram[None], chunk[:, :, None] * chunk[:, None, :]]
            )
            np.cumsum(prefix_grams, axis=0, out=prefix_grams)
            gram = prefix_grams[-1]
            fit = least_squares(
                prefix_grams[:-1] if predict_first else prefix_grams[1:]
            )
            predictions.append(
                fit.intercept + np.einsum("ni,ni->n", fit.slopes, chunk[:, 1:-1])
            )
            null_masks.append(~fit.is_unique & predict_first)
        fitted = pa.array(
            np.concatenate(predictions) + origin[-1], mask=np.concatenate(null_masks)
        )
        return block.append_column("n_fitted", pa.array(counts)).append_column(
            "fitted", fitted
        )

    return fit_block


def pack_rows(batches):
    """Pack each batch of double columns into one binary row, so later passes skip conversion."""
    for batch in batches:
        yield pa.record_batch(
            {"matrix": [np.stack(_to_numpy_arrays(batch.columns)).tobytes()]}
        )


class Standardiser(NamedTuple):
    """Per-column parameters for standardising packed data as ``(x - origin) / scale``."""

    origin: np.ndarray
    scale: np.ndarray

    def unpack(self, batches):
        """Yield each matrix standardised, with one column per fare and a leading row of ones."""
        for batch in batches:
            for packed in batch["matrix"]:
                values = np.frombuffer(packed.as_buffer()).reshape(len(self.origin), -1)
                standardised = (values - self.origin[:, None]) / self.scale[:, None]
                yield np.vstack([np.ones(values.shape[1]), standardised])


def make_gram_kernel(standardiser: Standardiser):
    """Return a function that computes the Gram matrix of the constant 1 and the packed columns."""

    def compute_gram(batches):
        gram = np.zeros((len(standardiser.origin) + 1,) * 2)
        for matrix in standardiser.unpack(batches):
            gram += matrix @ matrix.T
        yield _to_sparse_batch(gram.ravel())

    return compute_gram


def make_smoothed_loss_kernel(
    standardiser: Standardiser,
    weights: np.ndarray,
    direction: np.ndarray,
    step_sizes: np.ndarray,
    smoothing: float,
):
    """Return a function that aggregates Newton step statistics over packed features and target.

    The loss is ``sqrt(residual ** 2 + smoothing ** 2)``. For each step size, the output holds that
    loss, the absolute loss, the negative gradient and the Hessian. The last two values are the
    objective and the infinity norm of the dual point given by the full step.
    """

    def compute_loss_and_derivatives(residual):
        loss = np.sqrt(residual * residual + smoothing * smoothing)
        return loss, residual / loss, smoothing * smoothing / (loss * loss * loss)

    def sum_losses(batches):
        n_weights = len(weights)
        totals = np.zeros((len(step_sizes), 2 + n_weights + n_weights * n_weights))
        dual_objective = dual_inf_norm = 0.0
        for matrix in standardiser.unpack(batches):
            design, target = matrix[:-1], matrix[-1]
            residual = target - weights @ design
            fitted_delta = direction @ design
            for total, step_size in zip(totals, step_sizes):
                trial_residual = residual - step_size * fitted_delta
                loss, derivative, curvature = compute_loss_and_derivatives(
                    trial_residual
                )
                total[:2] += loss.sum(), np.abs(trial_residual).sum()
                total[2 : 2 + n_weights] += design @ derivative
                total[2 + n_weights :] += ((design * curvature) @ design.T).ravel()
            _, derivative, curvature = compute_loss_and_derivatives(residual)
            dual = derivative - fitted_delta * curvature
            dual_objective += dual @ residual
            dual_inf_norm = max(dual_inf_norm, np.abs(dual).max(initial=0.0))
        yield _to_sparse_batch(np.append(totals, [dual_objective, dual_inf_norm]))

    return sum_losses


def make_block_solver(rhs_col: str, output_col: str):
    """Return a function that solves one block of sparse normal equations by conjugate gradients.

    It takes one row per ``term`` with the right-hand side in ``rhs_col``, and the block's matrix
    entries. A small ridge makes the solution unique when categories are collinear.
    """

    def solve_block(vector: pa.Table, entries: pa.Table) -> pa.Table:
        vector = vector.drop_columns("block").sort_by("term")
        terms, residual, values = _to_numpy_arrays(
            [vector["term"], vector[rhs_col], entries["total"]]
        )
        rows, columns = np.searchsorted(
            terms, _to_numpy_arrays([entries["term"], entries["other"]])
        )
        values = values * np.where(rows == columns, 1 + RIDGE, 1)
        diagonal = np.bincount(rows, values * (rows == columns), len(terms))
        preconditioner = (diagonal > NOISE_FLOOR) / np.maximum(diagonal, NOISE_FLOOR)
        solution = np.zeros(len(terms))
        direction = residual * preconditioner
        rho = initial_rho = residual @ direction
        while rho > NOISE_FLOOR**2 * initial_rho:
            matvec = np.bincount(rows, values * direction[columns], len(terms))
            alpha = rho / (direction @ matvec)
            solution = solution + alpha * direction
            residual = residual - alpha * matvec
            prev_rho, rho = rho, residual**2 @ preconditioner
            direction = residual * preconditioner + rho / prev_rho * direction
        return vector.append_column(output_col, pa.array(solution))

    return solve_block
