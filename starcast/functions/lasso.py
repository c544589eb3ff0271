"""Batched lasso solver for many small L1-regularized least-squares problems."""

import numpy as np

from starcast.errors import NotConvergedError

# A problem has converged once a sweep changes no coefficient by more than this.
TOLERANCE = 1e-6
MAX_SWEEPS = 100_000
# Problems whose signs have not converged after this many iterations fall back to coordinate descent.
MAX_ACTIVE_SET_ITERATIONS = 12


def soft_threshold(values: np.ndarray, thresholds: np.ndarray | float) -> np.ndarray:
    """Shrink values towards zero by ``thresholds``, without crossing zero."""
    return values - np.minimum(np.maximum(values, -thresholds), thresholds)


def solve_lasso(grams: np.ndarray, targets: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Return the ``x`` that minimises ``x @ gram @ x - 2 * target @ x + l1 * sum(abs(x))`` for each problem.

    This reduces to a linear system if there is no penalty or the signs of ``x`` are known. A few active-set
    iterations almost always find the signs, and the remaining problems fall back to coordinate descent.
    Coefficients eliminated by the penalty are exactly 0.

    Args:
        grams: A positive definite Gram matrix per problem.
        targets: A right-hand side vector per problem.
        l1: An L1 penalty per problem.
    """
    if not l1.any():
        return np.linalg.solve(grams, targets[..., None])[..., 0]

    # Skip dimensions with a zero target and no off-diagonal terms, which stay zero. In a sparse model, most qualify.
    dims = np.flatnonzero(targets.any(axis=0) | (grams.any(axis=0).sum(axis=0) > 1))
    solutions = np.zeros(targets.shape)
    grams = grams[:, dims[:, None], dims]
    targets = targets[:, dims]
    coefs, unconverged = _solve_active_set(grams, targets, l1 / 2)
    if len(unconverged):
        coefs[unconverged] = _solve_coordinate_descent(
            grams[unconverged], targets[unconverged], l1[unconverged] / 2
        )
    solutions[:, dims] = coefs
    return solutions


def _solve_active_set(
    grams: np.ndarray, targets: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve by block principal pivoting. Return the coefficients and the indices of unconverged problems.

    Each iteration deactivates all coefficients that crossed zero and activates those whose residual exceeds the
    threshold. If no sign changes, the solution is optimal (Kim and Park, "Fast Active-set-type Algorithms for
    L1-regularized Linear Regression"). The signs can also cycle without converging.
    """
    coefs = np.zeros(targets.shape)
    unconverged = np.arange(len(targets))
    thresholds = thresholds[:, None]
    signs = np.sign(soft_threshold(targets, thresholds))
    for _ in range(MAX_ACTIVE_SET_ITERATIONS):
        is_active = signs != 0
        system = np.where(
            is_active[:, :, None] & is_active[:, None], grams, np.eye(targets.shape[1])
        )
        candidate = np.linalg.solve(
            system, np.where(is_active, targets - thresholds * signs, 0)[..., None]
        )[..., 0]
        excess = soft_threshold(targets - np.matvec(grams, candidate), thresholds)
        new_signs = np.where(
            is_active, signs * (candidate * signs > 0), np.sign(excess)
        )
        coefs[unconverged], signs_changed = candidate, (new_signs != signs).any(axis=1)
        state = grams, targets, thresholds, new_signs, unconverged
        grams, targets, thresholds, signs, unconverged = (
            array[signs_changed] for array in state
        )
        if not len(unconverged):
            break
    return coefs, unconverged


def _solve_coordinate_descent(
    grams: np.ndarray, targets: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Run cyclic coordinate descent until all problems converge.

    See Friedman, Hastie and Tibshirani, "Regularization Paths for Generalized Linear Models via Coordinate Descent".
    """
    solutions = np.zeros(targets.shape)
    unconverged = np.arange(len(targets))
    # Put the batch axis last so that each coordinate is contiguous in memory across problems.
    grams = np.moveaxis(grams, 0, -1).copy()
    residuals = targets.T.copy()
    coefs = np.zeros(residuals.shape)
    for _ in range(MAX_SWEEPS):
        has_changed = (
            _sweep_coordinates(grams, residuals, thresholds, coefs) > TOLERANCE
        )
        if 2 * has_changed.sum() <= len(unconverged):
            solutions[unconverged] = coefs.T
            if not has_changed.any():
                return solutions
            state = grams, residuals, thresholds, coefs, unconverged
            grams, residuals, thresholds, coefs, unconverged = (
                np.compress(has_changed, array, -1) for array in state
            )
    raise NotConvergedError(
        f"{len(unconverged)} vectors still move after {MAX_SWEEPS} sweeps; raise the L2 penalty"
    )


def _sweep_coordinates(
    grams: np.ndarray, residuals: np.ndarray, thresholds: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Update each coordinate in place, keeping ``residuals = target - gram @ x``. Return each problem's max change."""
    max_delta = np.zeros(len(thresholds))
    for k, row in enumerate(grams):
        updated = soft_threshold(residuals[k] + row[k] * coefs[k], thresholds) / row[k]
        delta = updated - coefs[k]
        if delta.any():
            coefs[k] = updated
            residuals -= row * delta
            np.maximum(max_delta, np.abs(delta), out=max_delta)
    return max_delta
