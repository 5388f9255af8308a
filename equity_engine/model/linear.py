"""Least absolute deviations (LAD) regression, fitted by iteratively reweighted least squares (IRLS).

Each pass returns one small Gram matrix per task. Plain IRLS converges slowly, so each pass also runs
a line search over longer steps in the same direction and continues from the best candidate.
"""

from functools import partial
from typing import NamedTuple

import numpy as np

from equity_engine.model.shards import Shard, Shards

_STEP_LENGTHS = np.array([1.0, 2.0, 4.0])

# When computing weights, absolute residuals are floored at this fraction of the mean absolute residual.
_RESIDUAL_FLOOR = 1e-3


class LinearFit(NamedTuple):
    """Fitted coefficients (the intercept, then one per feature), with the row count and mean absolute error."""

    coefficients: np.ndarray
    n_rows: int
    loss: float


def fit_lad_regression(
    shards: Shards, n_features: int, tolerance: float = 1e-5, max_passes: int = 200
) -> LinearFit | None:
    """Run IRLS until the relative loss change is within ``tolerance`` twice in a row. Return None for empty input."""
    n_params = n_features + 1
    candidates = np.zeros((1, n_params))
    floor = None
    best_fit = None
    stalled_passes = 0
    for _ in range(max_passes):
        totals = shards.total(
            partial(_compute_normal_equations, floor=floor), candidates
        )
        if totals is None:
            return None
        stats = totals.reshape(len(candidates), -1)
        best_index = stats[:, 1].argmin()
        fit = LinearFit(
            candidates[best_index],
            int(stats[best_index, 0]),
            float(stats[best_index, 1] / stats[best_index, 0]),
        )
        stalled_passes = (
            stalled_passes + 1
            if best_fit and abs(best_fit.loss - fit.loss) <= tolerance * fit.loss
            else 0
        )
        best_fit = fit if best_fit is None or fit.loss < best_fit.loss else best_fit
        if stalled_passes == 2 or best_fit.loss == 0:
            return best_fit
        equations = stats[best_index, 2:].reshape(n_params, n_params + 1)
        candidates = fit.coefficients + np.outer(
            _STEP_LENGTHS, _solve(equations[:, :-1], equations[:, -1])
        )
        floor = _RESIDUAL_FLOOR * best_fit.loss
    raise ArithmeticError(f"The linear fit has not converged in {max_passes} passes")


def _compute_normal_equations(
    candidates: np.ndarray, shard: Shard, floor: float | None
) -> np.ndarray:
    """Return each candidate's row count, total absolute error and normal equations for the next update."""
    design = np.column_stack([np.ones(len(shard.labels)), shard.features])
    stats = []
    for coefficients in candidates:
        residuals = shard.labels[:, 0] - design @ coefficients
        weighted = (
            design.T
            if floor is None
            else design.T / np.maximum(np.abs(residuals), floor)
        )
        equations = np.column_stack([weighted @ design, weighted @ residuals])
        stats += [[len(residuals), np.abs(residuals).sum()], equations.ravel()]
    return np.concatenate(stats)


def _solve(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution after column scaling. All-zero features get a coefficient of 0."""
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    return (
        scale
        * np.linalg.lstsq(gram * np.outer(scale, scale), rhs * scale, rcond=1e-12)[0]
    )
