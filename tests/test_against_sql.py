"""Tests that each query returns the same rows as its reference SQL statement in DuckDB."""

import pytest

from strikelens.plans import (
    chain,
    chain_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    prices,
    prices_sql,
    runs,
    runs_sql,
    screen,
    screen_sql,
    streams,
    streams_sql,
    volume,
    volume_sql,
)
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    ingest.parse_chain_sections: ingest_sql.PARSED_CONTRACTS,
    ingest.clean_chain_numbers: ingest_sql.CONTRACT_NUMBERS,
    ingest.parse_chain_dates: ingest_sql.CONTRACT_DATES,
    ingest.chain_sheet_audit: ingest_sql.SHEET_AUDIT,
    prices.previous_close: prices_sql.PREVIOUS_CLOSE,
    prices.log_returns: prices_sql.LOG_RETURNS,
    prices.market_state: prices_sql.MARKET_STATE,
    prices.rolling_volatility: prices_sql.ROLLING_VOLATILITY,
    prices.return_histogram: prices_sql.RETURN_HISTOGRAM,
    prices.sql_price_summary: prices_sql.PRICE_SUMMARY,
    prices.price_bar_validation: prices_sql.BAR_FAULT_COUNTS,
    prices.price_history_gaps: prices_sql.HISTORY_GAPS,
    prices.market_beta_fit: prices_sql.MARKET_BETA,
    prices.itm_probability_backtest: prices_sql.ITM_BACKTEST,
    prices.delta_hedge_backtest: prices_sql.HEDGE_ERRORS,
    prices.clipped_volatility: prices_sql.CLIPPED_VOLATILITY,
    prices.ewma_volatility: prices_sql.EWMA_VOLATILITY,
    prices.corporate_action_history: prices_sql.CORPORATE_ACTIONS,
    screen.attach_market_state: screen_sql.QUOTE_MARKET_STATE,
    screen.black_scholes_value: screen_sql.MODEL_VALUES,
    screen.scenario_prices: screen_sql.SCENARIO_PRICES,
    screen.risk_measures: screen_sql.RISK_MEASURES,
    screen.score_chain: screen_sql.RISK_SCORES,
    screen.distinct_types: screen_sql.DISTINCT_TYPES,
    screen.count_by_type: screen_sql.COUNT_BY_TYPE,
    screen.chain_summary: screen_sql.CHAIN_SUMMARY,
    screen.risk_counts: screen_sql.RISK_COUNTS,
    screen.risk_averages: screen_sql.RISK_AVERAGES,
    screen.sql_risk_summary: screen_sql.RISK_SUMMARY,
    screen.top_risk_contracts: screen_sql.TOP_RISK_BY_TICKER,
    screen.sql_top_risk: screen_sql.TOP_RISK,
    screen.option_report: screen_sql.OPTION_REPORT,
    screen.market_vs_model: screen_sql.MARKET_VS_MODEL,
    screen.iv_by_strike: screen_sql.IV_BY_STRIKE,
    screen.break_even_vs_itm: screen_sql.BREAK_EVEN_VS_ITM,
    screen.replicate_scored_chain: screen_sql.REPLICATED_SCORES,
    screen.flag_combinations: screen_sql.FLAG_COMBINATIONS,
    screen.rule_set_comparison: screen_sql.RULE_SET_COMPARISON,
    screen.volatility_window_labels: screen_sql.VOLATILITY_WINDOW_LABELS,
    screen.quote_validation: screen_sql.QUOTE_VALIDATION_ERRORS,
    volume.project_volume: volume_sql.VOLUME_LINES,
    volume.daily_volume: volume_sql.DAILY_VOLUME,
    volume.volume_series: volume_sql.VOLUME_SERIES,
    volume.volume_spike_days: volume_sql.SPIKE_DAYS,
    volume.top_volume_days: volume_sql.TOP_VOLUME_DAYS,
    volume.latest_volume: volume_sql.LATEST_VOLUME,
    volume.attach_latest_volume: volume_sql.SCORES_WITH_VOLUME,
    volume.exchange_volume_share: volume_sql.EXCHANGE_SHARES,
    volume.spike_episodes: volume_sql.SPIKE_EPISODES,
    volume.spike_day_returns: volume_sql.SPIKE_DAY_RETURNS,
    volume.market_daily_overview: volume_sql.DAILY_OVERVIEW,
    volume.ticker_risk_overview: volume_sql.TICKER_OVERVIEW,
    volume.row_counts: volume_sql.ROW_COUNTS,
    chain.stress_grid_exposure: chain_sql.STRESS_GRID,
    chain.historical_value_at_risk: chain_sql.VALUE_AT_RISK,
    chain.expiry_exposure: chain_sql.EXPIRY_EXPOSURE,
    chain.put_call_parity_gaps: chain_sql.PARITY_GAPS,
    chain.strike_price_violations: chain_sql.STRIKE_VIOLATIONS,
    chain.atm_term_structure: chain_sql.ATM_TERM_STRUCTURE,
    chain.iv_skew_fit: chain_sql.SKEW_LINES,
    chain.iv_skew_residuals: chain_sql.SKEW_RESIDUALS,
    chain.last_trade_valuation: chain_sql.LAST_TRADE_VALUES,
    runs.chain_scoring_job: runs_sql.SCORED_SHEETS,
    runs.extra_columns_export_job: runs_sql.SHEETS_WITH_EXTRAS,
    runs.risk_report_job: runs_sql.CHART_MANIFEST,
    runs.scored_chain_export: runs_sql.SCORED_EXPORT,
    runs.safer_alternatives_job: runs_sql.SAFER_ALTERNATIVES,
    runs.chain_partitioned_write: runs_sql.PARTITION_SUMMARY,
    loads.price_bars_merge: loads_sql.STORED_BARS,
    loads.current_chain_upsert: loads_sql.STORED_CONTRACTS,
    loads.volume_series_refresh: loads_sql.STORED_VOLUME_SERIES,
    loads.incremental_rescore: loads_sql.SCORE_MOVES,
    streams.stream_volume_dedup: streams_sql.DISTINCT_VOLUME_TOTALS,
    streams.stream_volume_spikes: streams_sql.SPIKE_ALERTS,
    streams.stream_market_state: streams_sql.LIVE_MARKET_STATE,
    streams.stream_quote_scoring: streams_sql.STREAMED_SCORES,
    streams.stream_quote_windows: streams_sql.QUOTE_WINDOWS,
    streams.stream_risk_changes: streams_sql.RISK_CHANGES,
    streams.stream_price_volume_join: streams_sql.OPTION_TO_STOCK_VOLUME,
}
# Queries that switch join or partitioning strategy when their input tables are large.
SIZE_DEPENDENT = [
    ingest.parse_chain_sections,
    prices.price_history_gaps,
    prices.market_beta_fit,
    screen.score_chain,
    screen.risk_counts,
    screen.market_vs_model,
    volume.attach_latest_volume,
    volume.market_daily_overview,
    chain.historical_value_at_risk,
    chain.strike_price_violations,
    chain.iv_skew_residuals,
    chain.last_trade_valuation,
    loads.volume_series_refresh,
    loads.incremental_rescore,
    streams.stream_risk_changes,
]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("plan", STATEMENTS)
def test_matches_sql(spark, request, plan, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, data_dir), run_sql(STATEMENTS[plan], data_dir))


@pytest.mark.parametrize("plan", SIZE_DEPENDENT)
def test_matches_sql_on_large_table_code_paths(spark, as_if_large, awkward_dir, plan):
    assert_same_rows(plan(spark, awkward_dir), run_sql(STATEMENTS[plan], awkward_dir))


@pytest.mark.parametrize(
    "plan", [loads.incremental_rescore, streams.stream_quote_windows]
)
def test_results_are_independent_of_session_time_zone(
    spark, configure, awkward_dir, plan
):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    assert_same_rows(plan(spark, awkward_dir), run_sql(STATEMENTS[plan], awkward_dir))
