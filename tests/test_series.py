"""Tests for returns, volatility and volume spikes on series small enough to verify by hand."""

import math
from datetime import timedelta

import numpy as np
import pytest

from strikelens.operators import prices, quotes, scoring, volatility, volume
from tests import made_up
from tests.comparing import to_sorted_tuples


def returns_of(spark, closes):
    return prices.compute_log_returns(
        prices.deduplicate_bars(
            made_up.table(spark, "price_bars", made_up.bars("T", closes))
        )
    )


def compute_volume_series(spark, daily_totals):
    rows = [
        made_up.make_volume_line("T", made_up.TODAY + timedelta(i), n)
        for i, n in enumerate(daily_totals)
    ]
    return volume.volume_series(
        volume.project_volume(made_up.table(spark, "exchange_volume", rows))
    )


def test_returns_start_at_second_bar(spark):
    actual = [
        ret
        for _, ret in to_sorted_tuples(
            returns_of(spark, [100.0, 110.0, 99.0]), "dt", "ret"
        )
    ]
    assert actual == pytest.approx([0.0953101798, -0.1053605157])


def test_invalid_close_drops_both_adjacent_returns(spark):
    closes = [1.0, 2.0, None, 3.0, 4.0, 0.0, 5.0, math.nan, 6.0, -7.0, 8.0, 9.0]
    assert to_sorted_tuples(returns_of(spark, closes), "prev", "close") == [
        (1, 2),
        (3, 4),
        (8, 9),
    ]


def test_volatility_is_exactly_zero_for_constant_price_window(spark):
    rolling_df = prices.compute_rolling_volatility(
        returns_of(spark, [1.0, 900.0, *[7.0] * 21])
    )
    (_, first_vol20, _), *_, (_, vol20, vol60) = to_sorted_tuples(
        rolling_df, "dt", "vol20", "vol60"
    )
    assert (first_vol20, vol20) == (None, 0.0)
    assert vol60 > 0


def test_custom_window_sizes_use_plain_window_frames(spark, capsys):
    log_returns = np.random.default_rng(0).normal(0, 0.02, 100)
    returns_df = returns_of(spark, np.exp(log_returns.cumsum()).tolist())
    rolling_df = prices.compute_rolling_volatility(returns_df, (20, 63))
    expected = [log_returns[-size:].std(ddof=1) * math.sqrt(252) for size in (20, 63)]
    assert to_sorted_tuples(rolling_df, "dt", "vol20", "vol63")[-1][
        1:
    ] == pytest.approx(expected)
    rolling_df.explain()
    assert capsys.readouterr().out.count("lag(") == 1


def test_risk_free_rate_is_set_only_by_scoring(spark):
    bars_df = prices.deduplicate_bars(
        made_up.table(spark, "price_bars", made_up.bars("T", [1.0, 2.0]))
    )
    with pytest.raises(TypeError):
        prices.market_state(bars_df, rate=0.01)
    market_df = prices.market_state(bars_df)
    chain_df = made_up.table(
        spark, "option_quotes", [dict(ticker="T"), dict(ticker="UNPRICED")]
    )
    scored_df = scoring.score_chain(quotes.clean_quotes(chain_df), market_df, rate=0.01)
    assert (
        "rf" not in market_df.columns
        and to_sorted_tuples(scored_df, "rf") == [(0.01,)] * 2
    )


def test_distinguishes_splits_and_dividends_from_rounding(spark):
    closes = [100.0, 50.0, None, 49.0, 49.0, 49.0]
    adjusted_closes = [49.0, 49.0, 49.0, 49.0, 49.01, 48.0]
    rows = [
        bar | dict(adj=adj)
        for bar, adj in zip(made_up.bars("T", closes), adjusted_closes)
    ]
    actions_df = prices.detect_corporate_actions(
        prices.deduplicate_bars(made_up.table(spark, "price_bars", rows))
    )
    assert to_sorted_tuples(
        actions_df, "dt", "prev_dt", "kind", "factor", "dividend"
    ) == [
        (rows[1]["dt"], rows[0]["dt"], "split", 2.0, None),
        (rows[3]["dt"], rows[1]["dt"], "dividend", 50 / 49, pytest.approx(1.0)),
        (rows[5]["dt"], rows[4]["dt"], "unexplained", pytest.approx(48 / 49.01), None),
    ]


def test_constant_returns_fall_in_middle_bin(spark):
    bins = to_sorted_tuples(
        prices.compute_return_histogram(returns_of(spark, [4.0] * 6)),
        "bin",
        "lo",
        "hi",
        "n",
    )
    assert (bins[0][1], bins[-1][2]) == pytest.approx((-0.5, 0.5))
    assert [(bin_index, n) for bin_index, _, _, n in bins if n] == [(18, 5)]


@pytest.mark.parametrize("decay", [0.94, 0.05])
def test_ewma_volatility_matches_recurrence_on_long_history(spark, decay):
    log_returns = np.random.default_rng(1).normal(0, 0.02, 16_000)
    log_returns[7_400:7_560] = 0
    returns_df = returns_of(spark, np.exp(np.cumsum(log_returns)).tolist())
    expected, variance = [], None
    for _, ret in to_sorted_tuples(returns_df, "dt", "ret"):
        variance = (
            ret**2 if variance is None else decay * variance + (1 - decay) * ret**2
        )
        expected.append(math.sqrt(252 * variance))
    actual = [
        vol
        for _, vol in to_sorted_tuples(
            volatility.compute_ewma_volatility(returns_df, decay), "dt", "ewma_vol"
        )
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_clipping_iterates_until_no_outliers_remain(spark):
    log_returns = [0.0, *[0.01, -0.01] * 20, 0.1, 2.0]
    closes = np.exp(np.cumsum(log_returns)).tolist()
    row = volatility.compute_clipped_volatility(returns_of(spark, closes)).first()
    assert (row.n, row.n_kept, row.rounds) == (42, 40, 2)
    assert row.clipped_vol == pytest.approx(
        np.std(log_returns[1:41], ddof=1) * math.sqrt(252)
    )


def test_spike_requires_volume_strictly_above_twice_moving_average(spark):
    spike_flags = to_sorted_tuples(
        compute_volume_series(spark, [10, 10, 100]), "ma20", "weird_vol"
    )
    assert spike_flags == [(10, 0), (10, 0), (40, 1)]
    assert volume.filter_spike_days(
        compute_volume_series(spark, [10, 10, 40])
    ).isEmpty()
