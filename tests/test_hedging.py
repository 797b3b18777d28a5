"""Test the hedging backtest against a daily cash-account reference, using synthetic prices."""

import math
import random
from datetime import date, timedelta

import pytest

from strikelens.operators.hedging import compute_hedge_errors, summarize_hedge_errors
from strikelens.plans.inputs import MarketData
from tests import textbook
from tests.comparing import to_sorted_tuples

ROLLING_VOL_SCHEMA = "ticker string, dt date, close double, vol60 double"


def random_walk(
    ticker: str, days: int, true_vol: float, assumed_vol: float
) -> list[tuple]:
    rng = random.Random(ticker)
    day = date(2024, 1, 1)
    close = 100.0
    rows = []
    for _ in range(days):
        gap = rng.choice([1, 1, 1, 1, 3])
        day += timedelta(gap)
        close *= math.exp(rng.gauss(0, true_vol * math.sqrt(gap / 365)))
        rows.append((ticker, day, close, assumed_vol))
    return rows


def reference_hedging_error(path: list[tuple], rate: float) -> float:
    (_, sale_date, strike, vol), (_, expiry, last_close, _) = path[0], path[-1]
    cash = textbook.black_price(
        "call", strike, strike, (expiry - sale_date).days / 365, rate, vol
    )
    shares = 0.0
    for (_, day, close, _), (_, next_day, _, _) in zip(path, path[1:]):
        years = (expiry - day).days / 365
        d1 = (math.log(close / strike) + (rate + vol**2 / 2) * years) / (
            vol * math.sqrt(years)
        )
        cash -= (textbook.normal_cdf(d1) - shares) * close
        shares = textbook.normal_cdf(d1)
        cash *= math.exp(rate * (next_day - day).days / 365)
    return (cash + shares * last_close - max(last_close - strike, 0)) / strike


@pytest.mark.parametrize(("horizon", "rate"), [(20, 0.045), (1, -0.01)])
def test_hedge_errors_match_reference(spark, horizon, rate):
    rows = random_walk("A", 40, 0.5, 0.3)
    expected = [
        reference_hedging_error(rows[i : i + horizon + 1], rate)
        for i in range(40 - horizon)
    ]
    actual = to_sorted_tuples(
        compute_hedge_errors(
            spark.createDataFrame(rows[::-1], ROLLING_VOL_SCHEMA), horizon, rate
        )
    )
    assert [error for *_, error in actual] == pytest.approx(expected, abs=1e-12)


def test_path_requires_all_closes_but_only_initial_volatility(spark):
    closes = [10.0, 11.0, -1.0, 12.0, 11.0, 12.0, 13.0, 12.0]
    vols = [0.2, 0.2, 0.2, None, 0.0, 0.2, None, 0.2]
    rows = [
        ("A", date(2024, 1, 1 + n), *pair) for n, pair in enumerate(zip(closes, vols))
    ]
    errors = compute_hedge_errors(
        spark.createDataFrame(rows, ROLLING_VOL_SCHEMA), horizon=2
    )
    assert to_sorted_tuples(errors, "dt") == [(date(2024, 1, 6),)]
    assert to_sorted_tuples(summarize_hedge_errors(errors), "n", "sd_error") == [
        (1, None)
    ]


def test_hedges_break_even_only_at_true_volatility(spark):
    assumed_vols = {"low": 0.2, "right": 0.4, "high": 0.6}
    rows = [
        row
        for name, vol in assumed_vols.items()
        for row in random_walk(name, 1500, 0.4, vol)
    ]
    summary = summarize_hedge_errors(
        compute_hedge_errors(spark.createDataFrame(rows, ROLLING_VOL_SCHEMA))
    )
    avg_error = dict(to_sorted_tuples(summary, "ticker", "avg_error"))
    assert (
        avg_error["low"] < -0.015
        and abs(avg_error["right"]) < 0.004
        and avg_error["high"] > 0.015
    )


def test_backtest_adds_no_shuffle(spark, small_dir, capsys):
    rolling = MarketData(spark, small_dir).rolling()
    shuffle_counts = []
    for df in (rolling, summarize_hedge_errors(compute_hedge_errors(rolling))):
        df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
    assert shuffle_counts[0] == shuffle_counts[1]
