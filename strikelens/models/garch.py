"""A GARCH(1,1) model per ticker, with the long-run variance fixed at the mean squared return."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, pandas_udf, size, sqrt

from strikelens.functions.numbers import annualized_volatility
from strikelens.operators.volatility import build_return_histories
from strikelens.workspace import repartition_across_cores

# Upper bound on alpha + beta, set just below 0.999 so rounding can't push the sum past that limit.
_MAX_PERSISTENCE = 0.999 - 1e-12
_GRID_STEP, _FINEST_STEP = 0.05, 1e-4
_FIT_COLUMNS = ("long_var", "alpha", "beta", "loglik", "next_var")


def _compute_variance_paths(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute the variance before each return and after the last, for each (alpha, beta) candidate.

    In units of the long-run variance this is ``1 + alpha * shock_sums``, where past shocks decay
    by beta. A prefix scan that doubles the lag on each pass avoids a loop over days.
    """
    betas, beta_indices = np.unique(candidates[:, 1], return_inverse=True)
    shock_sums = np.tile(np.concatenate([[0.0], squared_returns - 1]), (betas.size, 1))
    decay, lag = betas[:, None], 1
    while lag < shock_sums.shape[1]:
        shock_sums[:, lag:] += decay * shock_sums[:, :-lag]
        decay, lag = decay * decay, 2 * lag
    return 1 + candidates[:, :1] * shock_sums[beta_indices]


def _select_best_params(
    squared_returns: np.ndarray, candidates: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Clip ``candidates`` to bounds and return the best one's loss, parameters and next variance."""
    beta = np.clip(candidates[:, 1], 0, _MAX_PERSISTENCE)
    candidates = np.column_stack(
        [np.clip(candidates[:, 0], 0, _MAX_PERSISTENCE - beta), beta]
    )
    paths = _compute_variance_paths(squared_returns, candidates)
    losses = (np.log(paths[:, :-1]) + squared_returns / paths[:, :-1]).sum(axis=1)
    best_index = losses.argmin()
    return losses[best_index], candidates[best_index], paths[best_index, -1]


def _fit_series(returns: np.ndarray) -> tuple[float, ...]:
    """Fit by grid search, then local search, since the likelihood can have several local maxima."""
    long_var = np.mean(returns**2)
    squared_returns = returns**2 / long_var
    grid_size = round(1 / _GRID_STEP)
    grid = (
        np.array([(a, b) for a in range(grid_size) for b in range(grid_size + 1 - a)])
        * _GRID_STEP
    )
    neighbourhood = np.mgrid[-2:3, -2:3].reshape(2, -1).T

    loss, params, next_var = _select_best_params(squared_returns, grid)
    step = _GRID_STEP / 3
    while step > _FINEST_STEP:
        local_best = _select_best_params(squared_returns, params + step * neighbourhood)
        if local_best[0] < loss - 1e-6:
            loss, params, next_var = local_best
        else:
            step /= 3
    loglik = -0.5 * (loss + returns.size * math.log(2 * math.pi * long_var))
    return long_var, *params, loglik, next_var * long_var


def fit_garch(returns: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per ticker by maximum likelihood and forecast next-day volatility.

    Tickers with fewer than ``min_returns`` returns, or with only zero returns, are excluded.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_series(history) for history in histories], columns=_FIT_COLUMNS
        )

    has_nonzero_return = exists("rets", lambda ret: ret != 0)
    histories = build_return_histories(returns).where(
        (size("rets") >= min_returns) & has_nonzero_return
    )
    return (
        repartition_across_cores(histories)
        .withColumn("fit", fit("rets"))
        .select("ticker", size("rets").cast("long").alias("n"), "fit.*")
        .withColumn("next_vol", annualized_volatility(sqrt("next_var")))
        .drop("next_var")
    )
