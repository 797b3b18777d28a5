"""Tests for the numerical solvers against slow, simple reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from strikelens.operators.diagnostics import compute_early_exercise_premiums
from strikelens.operators.robust_regression import fit_huber_regression
from strikelens.operators.valuation import with_model_value
from strikelens.plans import chain
from strikelens.plans.inputs import MarketData
from tests import textbook


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def solve_by_bisection(quote) -> tuple[str, float | None]:
    if (
        quote.type not in ("call", "put")
        or min(quote[name] or 0 for name in ("s", "k", "t", "mid")) <= 0
    ):
        return "invalid", None

    def price_at(vol: float) -> float:
        return textbook.black_price(
            quote.type, quote.s, quote.k, quote.t, quote.rf, vol
        )

    low, high = 0.01, 5.0
    if quote.mid < price_at(low) + 0.0001:
        return "too_low", None
    if quote.mid > price_at(high) - 0.0001:
        return "too_high", None
    for _ in range(50):
        midpoint = (low + high) / 2
        low, high = (
            (midpoint, high) if price_at(midpoint) < quote.mid else (low, midpoint)
        )
    return "solved", low


def test_implied_volatility(spark, data_dir):
    quotes = MarketData(spark, data_dir).attached_quotes().collect()
    solutions = {
        row[0]: row[1:]
        for row in chain.implied_volatility_solve(spark, data_dir).collect()
    }
    assert len(solutions) == len(quotes)
    for quote in quotes:
        assert solutions[quote.quote_id] == pytest.approx(
            solve_by_bisection(quote), abs=1e-9
        )
    assert {"solved", "invalid", "too_low"} <= {
        status for status, _ in solutions.values()
    }


def test_early_exercise(spark, data_dir):
    valued_df = with_model_value(MarketData(spark, data_dir).attached_contracts())
    puts = valued_df.where("type = 'put' AND bs IS NOT NULL").collect()
    actual = {
        row[:2]: row for row in chain.early_exercise_premium(spark, data_dir).collect()
    }
    assert len(actual) == len(puts) > 0
    for put in puts:
        inputs, row = (put.s, put.k, put.t, put.rf, put.hist_vol), actual[
            put.ticker, put.name
        ]
        expected = [
            textbook.binomial_put_price(*inputs, american=is_american)
            for is_american in (False, True)
        ]
        assert [row.european, row.american] == pytest.approx(expected, abs=1e-9)
        assert row.premium == row.american - row.european >= 0


def test_binomial_tree_returns_null_when_volatility_is_too_low(spark):
    put = dict(
        ticker="T",
        name="N",
        type="put",
        s=10.0,
        k=10.0,
        t=1.0,
        rf=0.045,
        hist_vol=0.004,
    )
    assert compute_early_exercise_premiums(spark.createDataFrame([put])).first()[
        2:
    ] == (None, None, None)


def huber_cost(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.02, abs_residuals**2 / 2, 0.02 * (abs_residuals - 0.01)
    ).sum()


def golden_section_minimum(objective, low: float, high: float) -> float:
    """Return the minimum value of a univariate convex function using golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best_point = low + inv_phi * (high - low)
    min_value = objective(best_point)
    for _ in range(62):
        probe = high - inv_phi * (high - low)
        if (value := objective(probe)) < min_value:
            high = best_point
            best_point = probe
            min_value = value
        else:
            low, high = high, probe
    return min_value


def reference_min_loss(x: np.ndarray, y: np.ndarray) -> float:
    x, slope_bound = (x - x.mean()) / np.ptp(x), 50 * (np.ptp(y) + 1)

    def minimize_over_intercept(slope: float) -> float:
        residuals = y - slope * x
        return golden_section_minimum(
            lambda intercept: huber_cost(residuals - intercept),
            residuals.min(),
            residuals.max(),
        )

    return golden_section_minimum(minimize_over_intercept, -slope_bound, slope_bound)


def assert_optimal(fit, x: np.ndarray, y: np.ndarray) -> None:
    assert fit.n == x.size
    assert fit.loss == pytest.approx(
        huber_cost(y - fit.intercept - fit.slope * x), rel=1e-9, abs=1e-12
    )
    assert fit.loss <= reference_min_loss(x, y) * (1 + 1e-9) + 1e-12


def test_huber_regression_minimizes_loss(spark, data_dir):
    groups = {}
    for quote in (
        MarketData(spark, data_dir).quotes().dropna(subset=["k", "iv"]).collect()
    ):
        groups.setdefault((quote.ticker, quote.type, quote.exp), []).append(
            (quote.k, quote.iv)
        )
    fits = {row[:3]: row for row in chain.robust_skew_fit(spark, data_dir).collect()}
    assert set(fits) == {
        key for key, points in groups.items() if len({k for k, _ in points}) > 1
    }
    for key, fit in fits.items():
        assert_optimal(fit, *np.array(groups[key]).T)


def test_huber_regression_minimizes_loss_for_groups_exceeding_task_limit(spark):
    rng = np.random.default_rng(5)
    points = pd.DataFrame(
        {"group": [None] * 900 + ["large"] * 400 + ["small"] * 30 + ["upright"] * 200}
    )
    points["x"] = np.where(
        points.group == "upright", 7.0, rng.uniform(50, 150, len(points))
    )
    points["y"] = 0.6 - 0.002 * points.x + 0.01 * rng.standard_cauchy(len(points))
    points_df = spark.createDataFrame(points)
    fits = fit_huber_regression(
        points_df, "x", "y", ["group"], points_per_task=100
    ).collect()
    assert {fit.group for fit in fits} == {None, "large", "small"}
    for fit in fits:
        group_points = points[[group == fit.group for group in points.group]]
        assert_optimal(fit, group_points.x.to_numpy(), group_points.y.to_numpy())
        assert fit.slope == pytest.approx(-0.002, abs=3e-4)
