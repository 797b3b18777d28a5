"""Queries on the price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strikelens.operators import (
    diagnostics,
    hedging,
    prices,
    regression,
    statistics,
    validation,
    views,
    volatility,
)
from strikelens.plans.inputs import MarketData
from strikelens.settings import RISK_FREE_RATE
from strikelens.sources.sinks import write_table
from strikelens.workspace import new_scratch_path


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with the previous close, even where the log return is undefined."""
    bars = MarketData(spark, data_dir).bars()
    return prices.with_previous_close(bars).select("ticker", "dt", "close", "prev")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily log returns from unadjusted closes."""
    return (
        MarketData(spark, data_dir)
        .returns()
        .select("ticker", "dt", "close", "prev", "ret")
    )


def market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's valuation date, spot, return statistics and historical volatility."""
    market = MarketData(spark, data_dir).market()
    leading_columns = ("ticker", "val_dt", "s")
    rate = lit(RISK_FREE_RATE).alias("rf")
    return market.select(*leading_columns, rate, *market.drop(*leading_columns).columns)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices with rolling volatility over the last 20 and 60 returns."""
    return MarketData(spark, data_dir).rolling()


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each ticker's returns with 35 equal-width bins."""
    return prices.compute_return_histogram(MarketData(spark, data_dir).returns())


def sql_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's dates and closes. Registers the ``prices`` and ``rets`` views."""
    views.register_price_views(MarketData(spark, data_dir).bars())
    return views.price_summary(spark)


def price_bar_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write bars that fail validation to ``bar_quarantine`` and return counts per ticker."""
    output = output or new_scratch_path(spark, "bar-validation")
    raw_bars = MarketData(spark, data_dir).table("price_bars")
    quarantined_bars = write_table(
        validation.find_bar_faults(raw_bars), output, "bar_quarantine"
    )
    return validation.count_bar_faults(raw_bars, quarantined_bars)


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing trading days within each ticker's history."""
    return validation.find_history_gaps(MarketData(spark, data_dir).table("price_bars"))


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's beta by regressing its daily returns on the market return."""
    return regression.compute_market_beta(MarketData(spark, data_dir).returns())


def itm_probability_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model's in-the-money probability against the observed frequency."""
    return diagnostics.backtest_itm_probability(MarketData(spark, data_dir).rolling())


def delta_hedge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's P&L from selling calls at model value and delta hedging daily."""
    return hedging.summarize_hedge_errors(
        hedging.compute_hedge_errors(MarketData(spark, data_dir).rolling())
    )


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility after removing outlier returns by sigma clipping."""
    return volatility.compute_clipped_volatility(MarketData(spark, data_dir).returns())


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility per ticker and date."""
    return volatility.compute_ewma_volatility(MarketData(spark, data_dir).returns())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per month, across all tickers."""
    return statistics.compute_monthly_return_quantiles(
        MarketData(spark, data_dir).returns()
    )


def corporate_action_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each ticker's splits and dividends from its bars and write ``corporate_actions``."""
    actions = prices.detect_corporate_actions(MarketData(spark, data_dir).bars())
    return write_table(
        actions, output or new_scratch_path(spark, "actions"), "corporate_actions"
    )
