"""Tests for the physical plan properties that the screen's cluster performance depends on."""

import re
from unittest.mock import patch

import pytest

from strikelens.operators import joins
from strikelens.operators.valuation import with_scenarios
from strikelens.plans import chain, ingest, prices, screen, volume
from strikelens.plans.inputs import MarketData

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explained(configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_scoring_runs_in_jvm_without_shuffling_quotes(spark, small_dir, explained):
    plan = explained(with_scenarios(MarketData(spark, small_dir).scored_quotes()))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Window", plan)


def test_scored_chain_filters_are_pushed_down_without_recomputing_valuation(
    spark, small_dir, explained
):
    scored_df = screen.score_chain(spark, small_dir)
    plan = explained(scored_df.filter("ticker = 'ABC' AND risk = 'avoid'"), "formatted")
    assert "EqualTo(ticker,ABC)" in plan
    assert "last_px" not in plan
    assert plan.count("SIGNUM") == explained(scored_df, "formatted").count("SIGNUM") > 0


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (prices.market_state, 2),
        (prices.rolling_volatility, 2),
        (prices.return_histogram, 2),
        (prices.ewma_volatility, 2),
        (volume.spike_episodes, 2),
        (screen.risk_counts, 1),
        (screen.rule_set_comparison, 1),
        (screen.replicate_scored_chain, 0),
        (chain.stress_grid_exposure, 1),
        (chain.historical_value_at_risk, 2),
    ],
)
def test_shuffle_count(spark, small_dir, explained, plan, expected):
    assert count_shuffles(explained(plan(spark, small_dir))) == expected


def test_value_at_risk_shuffles_positions_once_when_joining_large_history(
    spark, small_dir, as_if_large, explained
):
    # One shuffle each for positions, daily returns, losses by day and losses by ticker.
    assert (
        count_shuffles(explained(chain.historical_value_at_risk(spark, small_dir))) == 4
    )


def test_value_at_risk_materializes_positions_without_contract_names(
    spark, small_dir, as_if_large
):
    with patch.object(joins, "materialize", wraps=joins.materialize) as materialize_spy:
        chain.historical_value_at_risk(spark, small_dir)
    (positions_df,) = (
        call.args[0]
        for call in materialize_spy.call_args_list
        if "oi" in call.args[0].columns
    )
    assert "name" not in positions_df.columns


def test_value_at_risk_detects_hot_keys_without_extra_shuffles(
    spark, small_dir, as_if_large, explained
):
    with patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
        chain.historical_value_at_risk(spark, small_dir)
    assert [
        count_shuffles(explained(call.args[0])) for call in hot_keys_spy.call_args_list
    ] == [0, 0]


@pytest.mark.parametrize(
    "plan", [prices.log_returns, screen.top_risk_contracts, chain.expiry_exposure]
)
def test_window_group_limit_is_applied_before_first_shuffle(
    spark, small_dir, explained, plan
):
    pre_shuffle_plan = re.split(r"\bExchange ", explained(plan(spark, small_dir)))[-1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "plan",
    [
        ingest.chain_sheet_audit,
        ingest.read_price_workbooks,
        screen.option_report,
        screen.volatility_window_labels,
        chain.stress_grid_exposure,
        lambda spark, data_dir: with_scenarios(
            MarketData(spark, data_dir).scored_quotes()
        ),
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, small_dir, explained, plan):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)", explained(plan(spark, small_dir), "codegen")
    )
    assert method_sizes and all(
        0 < int(size) < JIT_LIMIT_BYTES for size in method_sizes
    )
