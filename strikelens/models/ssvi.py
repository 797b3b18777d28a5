"""A volatility surface free of static arbitrage, and its calibration routines.

The surface is SSVI with power-law curvature (Gatheral and Jacquier, "Arbitrage-free SVI volatility
surfaces", 2014). At-the-money total variance accumulates a positive forward variance over each
tenor interval, so it increases with time. The optimizer works on unconstrained parameters that
always map to a surface with non-negative calendar and butterfly spread prices.
"""

import math
from itertools import pairwise
from types import ModuleType
from typing import NamedTuple

import numpy as np

# Intervals of time to expiry, in years, over which the forward variance is constant.
_TENOR_INTERVALS = list(pairwise([0, 4 / 365, 14 / 365, 45 / 365, 1 / 3, 1, math.inf]))
PARAMETER_COUNT = len(_TENOR_INTERVALS) + 3

# Weak regularization stabilizes sparsely quoted chains. It penalizes distance from the initial
# guess and differences between adjacent tenor intervals.
_DIFFERENCE_MATRIX = np.diff(np.eye(PARAMETER_COUNT)[: len(_TENOR_INTERVALS)], axis=0)
_PENALTY_MATRIX = (
    0.05 * np.eye(PARAMETER_COUNT) + 20 * _DIFFERENCE_MATRIX.T @ _DIFFERENCE_MATRIX
)
_FINITE_DIFF_OFFSETS = np.hstack(
    [np.zeros((PARAMETER_COUNT, 1)), 1e-6 * np.eye(PARAMETER_COUNT)]
)
# Convergence threshold on the next step's predicted improvement, relative to the loss.
_TOLERANCE = 1e-6


def total_variance(ops: ModuleType, years, parameters):
    """Compute at-the-money total variance; ``ops`` is NumPy for arrays or Spark's ``F`` for columns."""

    def years_after(start: float):
        return (
            0.0 if start == math.inf else (years - start + ops.abs(years - start)) / 2
        )

    return sum(
        variance * (years_after(start) - years_after(stop))
        for variance, (start, stop) in zip(
            parameters[:-3], _TENOR_INTERVALS, strict=True
        )
    )


def surface_volatility(ops: ModuleType, moneyness, years, theta, parameters):
    """Evaluate the surface at a log forward moneyness, where ``theta`` is the ``total_variance``."""
    rho, eta, gamma = parameters[-3:]
    scaled_moneyness = moneyness * eta / (theta**gamma * (1 + theta) ** (1 - gamma))
    smile = (
        1
        + rho * scaled_moneyness
        + ops.sqrt(scaled_moneyness * (scaled_moneyness + 2 * rho) + 1)
    )
    return ops.sqrt(0.5 * theta * smile / years)


def constrain_parameters(free: np.ndarray) -> tuple[np.ndarray, ...]:
    """Map unconstrained values to parameters that satisfy the no-arbitrage conditions."""
    free = np.clip(free, -12, 12)
    rho = 0.999 * np.tanh(free[-3])
    eta_fraction, gamma_fraction = 1 / (1 + np.exp(-free[-2:]))
    return (
        *np.exp(free[:-3]),
        rho,
        eta_fraction * 2 / np.sqrt(1 + np.abs(rho)),
        gamma_fraction / 2,
    )


def misfit(free: np.ndarray, quotes: np.ndarray) -> np.ndarray:
    """Return the Cauchy loss, gradient and approximate Hessian in one array, additive over quotes.

    ``quotes`` is a flat array of (moneyness, years, volatility, weight) records.
    """
    moneyness, years, vol, weight = quotes.reshape(-1, 4).T
    parameters = constrain_parameters(
        (free[:, None] + _FINITE_DIFF_OFFSETS)[:, :, None]
    )
    theta = total_variance(np, years, parameters)
    residuals = (
        surface_volatility(np, moneyness, years, theta, parameters) - vol
    ) * np.sqrt(weight)
    residual = residuals[0]
    jacobian = (residuals[1:] - residuals[0]) / 1e-6
    weighted_jacobian = jacobian / (1 + residual**2 / 4)
    loss = 4 * np.log1p(residual**2 / 4).sum()
    return np.concatenate(
        [[loss], weighted_jacobian @ residual, (weighted_jacobian @ jacobian.T).ravel()]
    )


class Search(NamedTuple):
    """Levenberg-Marquardt optimizer state. The next iteration needs the ``misfit`` at ``trial``."""

    start: np.ndarray
    best: np.ndarray
    best_misfit: np.ndarray
    trial: np.ndarray
    damping: float
    converged: bool

    @classmethod
    def around(cls, vol: float) -> "Search":
        """Initialize the search with a mild smile at the given volatility."""
        start = np.array(
            [*[2 * math.log(vol)] * len(_TENOR_INTERVALS), -0.3, -1.0, 1.0]
        )
        return cls(start, start, np.array([math.inf]), start, 0.05, False)

    def advanced(self, trial_misfit: np.ndarray) -> "Search":
        """Accept or reject the trial and propose the next. Rejections shrink the step towards zero."""
        offset = self.trial - self.start
        penalty_gradient = _PENALTY_MATRIX @ offset
        objective = trial_misfit + np.concatenate(
            [[offset @ penalty_gradient], penalty_gradient, _PENALTY_MATRIX.ravel()]
        )
        if objective[0] < self.best_misfit[0]:
            best = self.trial
            damping = max(self.damping / 5, 1e-9)
        else:
            best = self.best
            objective = self.best_misfit
            damping = self.damping * 10
        (loss,), gradient, hessian = np.split(objective, [1, 1 + PARAMETER_COUNT])
        hessian = hessian.reshape(PARAMETER_COUNT, PARAMETER_COUNT)
        step = np.linalg.solve(
            hessian + damping * np.diag(hessian.diagonal()), -gradient
        )
        converged = bool(-gradient @ step <= _TOLERANCE * (1 + loss))
        return Search(self.start, best, objective, best + step, damping, converged)
