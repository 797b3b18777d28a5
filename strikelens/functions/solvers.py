"""Iterative per-contract calculations, run as pandas UDFs with NumPy on Arrow batches."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, sqrt, struct

from strikelens.functions.normal import norm_cdf_array

# Search bounds for implied volatility.
LOWEST_VOL, HIGHEST_VOL = 0.01, 5.0
# Prices within this margin of the model price at either bound are too ill-conditioned to solve.
PRICE_MARGIN = 0.0001

_VOL_TOLERANCE = 1e-11
_MAX_NEWTON_ITERATIONS = 30
# Number of trees per backward induction batch, sized so that their nodes fit in the CPU cache.
_TREE_BATCH_SIZE = 512


def _bs_price_and_vega(
    contracts: np.ndarray, vol: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    sign, spot, discounted_strike, sqrt_years = contracts
    total_vol = vol * sqrt_years
    d1 = np.log(spot / discounted_strike) / total_vol + 0.5 * total_vol
    asset_leg = spot * norm_cdf_array(sign * d1)
    cash_leg = discounted_strike * norm_cdf_array(sign * (d1 - total_vol))
    density = np.exp(-0.5 * d1 * d1) / math.sqrt(2 * math.pi)
    return sign * (asset_leg - cash_leg), spot * sqrt_years * density


def _solve_implied_vol(contracts: np.ndarray, price: np.ndarray) -> np.ndarray:
    """Solve for implied volatility with a bracketed Newton's method, falling back to bisection."""
    solution = np.empty(price.size)
    pending = np.arange(price.size)
    low = np.full(price.size, LOWEST_VOL)
    high = np.full(price.size, HIGHEST_VOL)
    vol = np.full(price.size, 0.5)
    iteration = 0
    while pending.size:
        model_price, vega = _bs_price_and_vega(contracts[:, pending], vol)
        residual = model_price - price[pending]
        low = np.where(residual < 0, vol, low)
        high = np.where(residual < 0, high, vol)
        newton_vol = vol - residual / vega
        use_newton = (
            (low <= newton_vol)
            & (newton_vol <= high)
            & (iteration < _MAX_NEWTON_ITERATIONS)
        )
        next_vol = np.where(use_newton, newton_vol, 0.5 * (low + high))
        solution[pending] = next_vol
        unconverged = np.abs(next_vol - vol) > _VOL_TOLERANCE
        pending = pending[unconverged]
        vol = next_vol[unconverged]
        low = low[unconverged]
        high = high[unconverged]
        iteration += 1
    return solution


def implied_volatility(
    sign: Column, spot: Column, discounted_strike: Column, years: Column, price: Column
) -> Column:
    """Return a struct of ``status`` and ``solved_iv``, the volatility implied by ``price``.

    The status is ``invalid`` if an input is missing or not positive, ``too_low`` or ``too_high`` if
    no volatility within the search bounds matches the price, and otherwise ``solved``.
    """

    @pandas_udf("status string, solved_iv double")
    def solve(batch: pd.DataFrame) -> pd.DataFrame:
        columns = batch.to_numpy(dtype=float).T
        contracts, target = columns[:-1], columns[-1]
        valid = np.isfinite(columns).all(axis=0) & (columns[1:] > 0).all(axis=0)
        with np.errstate(all="ignore"):
            too_low = (
                target < _bs_price_and_vega(contracts, LOWEST_VOL)[0] + PRICE_MARGIN
            )
            too_high = (
                target > _bs_price_and_vega(contracts, HIGHEST_VOL)[0] - PRICE_MARGIN
            )
            solvable = valid & ~too_low & ~too_high
            solved_iv = np.full(target.size, np.nan)
            solved_iv[solvable] = _solve_implied_vol(
                contracts[:, solvable], target[solvable]
            )
        failure_masks = {"invalid": ~valid, "too_low": too_low, "too_high": too_high}
        status = np.select(list(failure_masks.values()), list(failure_masks), "solved")
        return pd.DataFrame({"status": status, "solved_iv": solved_iv})

    return solve(struct(sign, spot, discounted_strike, sqrt(years), price))


def _price_puts_binomial(puts: np.ndarray, steps: int) -> np.ndarray:
    """Return European and American put values for rows of (spot, strike, years, rate, vol)."""
    spot, strike, years, rate, vol = puts.T
    log_up = vol * np.sqrt(years / steps)
    up = np.exp(log_up)
    growth = np.exp(rate * years / steps)
    up_prob = (growth - 1 / up) / (up - 1 / up)
    up_prob = np.where((up_prob > 0) & (up_prob < 1), up_prob, np.nan)
    up_weight = up_prob / growth
    down_weight = (1 - up_prob) / growth

    # Row i holds the exercise payoff after (i - steps) net up moves.
    payoff = strike - spot * np.exp(np.arange(-steps, steps + 1)[:, None] * log_up)
    american = np.maximum(payoff[::2], 0.0)

    up_moves = np.arange(steps + 1)[:, None]
    log_path_counts = np.array(
        [[math.log(math.comb(steps, count))] for count in range(steps + 1)]
    )
    log_weights = (
        log_path_counts
        + up_moves * np.log(up_weight)
        + (steps - up_moves) * np.log(down_weight)
    )
    european = (np.exp(log_weights) * american).sum(axis=0)

    for level in range(steps - 1, -1, -1):
        continuation = american[1:] * up_weight
        continuation += american[:-1] * down_weight
        american = np.maximum(
            continuation,
            payoff[steps - level : steps + level + 1 : 2],
            out=continuation,
        )
    return np.column_stack([european, np.maximum(american[0], european)])


def binomial_put_values(
    spot: Column,
    strike: Column,
    years: Column,
    rate: Column,
    vol: Column,
    steps: int = 100,
) -> Column:
    """Return a struct of ``european`` and ``american`` put values from a Cox-Ross-Rubinstein tree.

    Both are null if volatility is so low that the up-move probability falls outside (0, 1).
    """

    @pandas_udf("european double, american double")
    def price_puts(batch: pd.DataFrame) -> pd.DataFrame:
        chunks = np.array_split(
            batch.to_numpy(dtype=float), len(batch) // _TREE_BATCH_SIZE + 1
        )
        with np.errstate(all="ignore"):
            values = np.concatenate(
                [_price_puts_binomial(chunk, steps) for chunk in chunks]
            )
        return pd.DataFrame(values, columns=["european", "american"])

    return price_puts(struct(spot, strike, years, rate, vol))
