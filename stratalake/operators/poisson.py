"""Additive (identity-link) Poisson regression with non-negative components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from stratalake.operators.statistics import sum_over_batches

MAX_PASSES = 500
MIN_GAIN_PER_EVENT = 1e-5
COORDINATE_SWEEPS = 200

# Minimum fraction of each share retained after a step, which keeps expected counts positive.
MIN_REMAINDER = 0.05


def fit_additive_rates(
    rows: DataFrame, exposure: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Fit the maximum-likelihood event rate per unit of each covariate using Newton's method.

    ``rows`` has an event count followed by one column per covariate. Rows with no events may be
    omitted: they only contribute through ``exposure``, each covariate's total over all rows.
    ``shares`` is the initial estimate of the number of events attributed to each covariate. Each
    iteration scans the data once. Raises ``ArithmeticError`` if the fit does not converge.
    """
    best_log_likelihood, candidate = -np.inf, shares
    for _ in range(MAX_PASSES):
        log_likelihood, gradient, neg_hessian = _log_likelihood(
            rows, exposure, candidate
        )
        if log_likelihood < best_log_likelihood:
            candidate = (candidate + shares) / 2
            continue
        best_log_likelihood = log_likelihood
        shares = candidate
        step = _bounded_step(gradient, neg_hessian, lowest=(MIN_REMAINDER - 1) * shares)
        candidate = shares + step
        if gradient @ step < MIN_GAIN_PER_EVENT * shares.sum():
            return candidate / exposure
    raise ArithmeticError(f"The rates did not converge in {MAX_PASSES} passes")


def _log_likelihood(
    rows: DataFrame, exposure: np.ndarray, shares: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood at ``shares``, its gradient and its negative Hessian."""
    n_params = len(shares)

    def compute_batch_terms(batch: np.ndarray) -> np.ndarray:
        counts = batch[:, 0]
        covariates = batch[:, 1:] / exposure
        expected = covariates @ shares
        scaled = covariates / expected[:, None]
        neg_hessian = scaled.T @ (counts[:, None] * scaled)
        return np.concatenate(
            [[counts @ np.log(expected)], counts @ scaled, neg_hessian.ravel()]
        )

    sums = sum_over_batches(
        rows, compute_batch_terms, (1 + n_params + n_params * n_params,)
    )
    (log_term,), log_term_gradient, neg_hessian = np.split(sums, [1, 1 + n_params])
    return (
        log_term - shares.sum(),
        log_term_gradient - 1,
        neg_hessian.reshape(n_params, n_params),
    )


def _bounded_step(
    gradient: np.ndarray, neg_hessian: np.ndarray, lowest: np.ndarray
) -> np.ndarray:
    """Compute the Newton step by coordinate ascent, with ``lowest`` as its lower bound."""
    step = lowest.copy()
    for _ in range(COORDINATE_SWEEPS):
        for i in np.flatnonzero(neg_hessian.diagonal()):
            delta = (gradient[i] - neg_hessian[i] @ step) / neg_hessian[i, i]
            step[i] = max(step[i] + delta, lowest[i])
    return step
