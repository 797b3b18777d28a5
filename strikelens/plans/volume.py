"""Option volume queries, including joins with prices and risk scores."""

from pyspark.sql import DataFrame, SparkSession

from strikelens.operators import overviews, validation, volume
from strikelens.operators.scoring import score_chain
from strikelens.plans.inputs import MarketData
from strikelens.workspace import materialize


def project_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume report rows with standardised column names and types."""
    return MarketData(spark, data_dir).volume_lines()


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report row count and total option volume per ticker and day."""
    return volume.aggregate_daily_volume(MarketData(spark, data_dir).volume_lines())


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily option volume with its 20-day moving average and spike flag."""
    return MarketData(spark, data_dir).volume_series()


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's volume exceeded twice its 20-day moving average."""
    return volume.filter_spike_days(MarketData(spark, data_dir).volume_series())


def top_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by option volume for each ticker."""
    return volume.get_top_volume_days(MarketData(spark, data_dir).volume_series())


def latest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest volume, moving average and spike flag for each ticker."""
    return volume.latest_volume(MarketData(spark, data_dir).volume_series())


def attach_latest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scored quote to the latest option volume of its underlying."""
    data = MarketData(spark, data_dir)
    scored_df = data.scored_quotes().select(
        "quote_id", "ticker", "name", "type", "k", "mid", "score", "risk"
    )
    return volume.attach_latest_volume(scored_df, data.volume_series())


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's share of volume per month and product type."""
    return volume.compute_exchange_shares(MarketData(spark, data_dir).volume_lines())


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive spike days into episodes with their length, total and peak volume."""
    return volume.find_spike_episodes(MarketData(spark, data_dir).volume_series())


def spike_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock's return on each spike day and over the next five trading days."""
    data = MarketData(spark, data_dir)
    return overviews.compute_spike_day_returns(data.volume_series(), data.rolling())


def market_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume, spike count, mean return and median volatility across all tickers."""
    data = MarketData(spark, data_dir)
    return overviews.build_market_daily_overview(data.volume_series(), data.rolling())


def ticker_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine price, contract risk and option volume metrics into one row per underlying."""
    data = MarketData(spark, data_dir)
    market_df = materialize(data.market())
    scored_df = score_chain(data.contracts(), market_df)
    return overviews.build_ticker_risk_overview(
        market_df, scored_df, data.volume_series()
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in a run's main tables to check that no step dropped or duplicated rows."""
    data = MarketData(spark, data_dir)
    return validation.row_counts(
        {
            "prices": data.bars(),
            "rets": data.returns(),
            "chain": data.quotes(),
            "daily": data.volume_series(),
            "opts": data.scored_quotes(),
        }
    )
