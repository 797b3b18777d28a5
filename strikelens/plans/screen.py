"""Queries that value and score option quotes and build reports on the scored chain."""

from pyspark.sql import DataFrame, SparkSession

from strikelens.functions.flags import FLAG_NAMES
from strikelens.operators import (
    reports,
    scoring,
    statistics,
    validation,
    valuation,
    views,
)
from strikelens.operators.joins import replicate_rows
from strikelens.operators.prices import market_state
from strikelens.plans.inputs import MarketData
from strikelens.settings import VOLATILITY_WINDOWS
from strikelens.sources.sinks import write_table
from strikelens.workspace import new_scratch_path


def attach_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's valuation date, spot, rate, volatility, time to expiry and mid price."""
    enriched_df = MarketData(spark, data_dir).attached_quotes()
    return enriched_df.select(
        "quote_id", "ticker", "val_dt", "s", "rf", "hist_vol", "t", "mid"
    )


def black_scholes_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's Black-Scholes value, delta and in-the-money probability."""
    valued_df = valuation.with_model_value(
        MarketData(spark, data_dir).attached_quotes()
    )
    return valued_df.select("quote_id", "d1", "d2", "bs", "delta", "itm_prob")


def scenario_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each quote with spot up 10%, spot down 10% and volatility up 25%."""
    stressed_df = valuation.with_scenarios(
        MarketData(spark, data_dir).attached_quotes()
    )
    return stressed_df.select("quote_id", *valuation.SCENARIO_COLUMNS)


def risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's break-even, spread, premium over model value and volatility gap."""
    scored_df = MarketData(spark, data_dir).scored_quotes()
    return scored_df.select("quote_id", "be", "be_dist", "spr", "prem", "iv_gap")


def score_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's seven risk flags, risk score and risk label."""
    scored_df = MarketData(spark, data_dir).scored_quotes()
    return scored_df.select("quote_id", "ticker", "name", *FLAG_NAMES, "score", "risk")


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct option type values for each ticker."""
    return reports.get_distinct_types(MarketData(spark, data_dir).quotes())


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per ticker and option type."""
    return reports.count_by_type(MarketData(spark, data_dir).quotes())


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average strike, bid, ask, implied volatility and open interest per ticker and type."""
    return reports.chain_summary(MarketData(spark, data_dir).quotes())


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per ticker, type and risk label, and add bar chart labels."""
    return reports.count_by_risk_label(MarketData(spark, data_dir).scored_quotes())


def risk_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average score and risk measures per ticker and type."""
    return reports.risk_averages(MarketData(spark, data_dir).scored_quotes())


def sql_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded averages per ticker, type and label. The ``opts`` view stays registered."""
    views.register_chain_view(MarketData(spark, data_dir).scored_quotes())
    return views.risk_summary(spark)


def top_risk_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-risk quotes per ticker, with their risk measures."""
    return reports.get_top_risk_contracts(MarketData(spark, data_dir).scored_quotes())


def sql_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk quotes across all tickers. The ``opts`` view stays registered."""
    views.register_chain_view(MarketData(spark, data_dir).scored_quotes())
    return views.query_market_top_risk(spark)


def option_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-quote dataset for the option charts."""
    scored_df = MarketData(spark, data_dir).scored_quotes()
    return reports.build_option_report(valuation.with_scenarios(scored_df))


def market_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mid price with model value for each ticker's calls, ranked by strike."""
    enriched_df = MarketData(spark, data_dir).attached_quotes()
    return reports.build_market_vs_model_report(valuation.with_model_value(enriched_df))


def iv_by_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quoted implied volatility by type and strike, with historical volatility."""
    return reports.build_iv_by_strike_report(
        MarketData(spark, data_dir).attached_quotes()
    )


def break_even_vs_itm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's break-even distance and in-the-money probability."""
    return reports.build_break_even_vs_itm_report(
        MarketData(spark, data_dir).scored_quotes()
    )


def scatter_sample(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Sample ``break_even_vs_itm`` deterministically for plotting, stratified by type and label."""
    enriched_df = MarketData(spark, data_dir).attached_quotes()
    plottable_df = valuation.filter_priceable(enriched_df).dropna(subset=["mid"])
    points_df = reports.build_break_even_vs_itm_report(
        scoring.score_attached(plottable_df)
    )
    return statistics.stratified_sample(points_df, ["type", "risk"], "quote_id", size)


def replicate_scored_chain(
    spark: SparkSession, data_dir: str, copies: int = 10
) -> DataFrame:
    """Replicate the scored chain into numbered copies for load testing."""
    replicated_df = replicate_rows(MarketData(spark, data_dir).scored_quotes(), copies)
    return replicated_df.select("quote_id", "dup", "ticker", "name", "score", "risk")


def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each observed combination of the seven risk flags across all tickers."""
    return reports.count_flag_combinations(MarketData(spark, data_dir).scored_quotes())


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each ticker's risk labels change under each stored rule set."""
    data = MarketData(spark, data_dir)
    return scoring.compare_rule_sets(data.scored_quotes(), data.table("rule_sets"))


def volatility_window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and label each quote using 20- and 60-day volatility, alongside its baseline label."""
    data = MarketData(spark, data_dir)
    market_df = market_state(data.bars(), recent_windows=VOLATILITY_WINDOWS)
    scored_df = scoring.score_by_volatility_window(data.quotes(), market_df)
    return scored_df.select("quote_id", "risk", "bs20", "risk20", "bs60", "risk60")


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the risk measures across all tickers."""
    return statistics.compute_risk_measure_quantiles(
        MarketData(spark, data_dir).scored_quotes()
    )


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of contracts and tickers, per expiry and overall."""
    return statistics.estimate_coverage(
        MarketData(spark, data_dir).table("option_quotes")
    )


def quote_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write quotes whose inputs suppress risk flags to ``quote_quarantine`` and return them."""
    output = output or new_scratch_path(spark, "quote-validation")
    errors_df = validation.find_quote_faults(
        MarketData(spark, data_dir).attached_quotes()
    )
    return write_table(errors_df, output, "quote_quarantine").select(
        "quote_id", "reason", "ticker"
    )
