"""Intermediate DataFrames shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from strikelens.operators import prices, volume
from strikelens.operators.quotes import clean_quotes, get_latest_quotes
from strikelens.operators.scoring import score_attached
from strikelens.operators.valuation import attach_market_state
from strikelens.sources.tables import read_table


class MarketData:
    """Accessors for the input tables in ``data_dir`` and their standard transformations."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def bars(self) -> DataFrame:
        """Return price bars deduplicated by ticker and date."""
        return prices.deduplicate_bars(self.table("price_bars"))

    def returns(self) -> DataFrame:
        """Return bars with their log return, dropping those where it is undefined."""
        return prices.compute_log_returns(self.bars())

    def rolling(self) -> DataFrame:
        """Return log returns with their rolling volatility."""
        return prices.compute_rolling_volatility(self.returns())

    def market(self) -> DataFrame:
        """Return each ticker's market state."""
        return prices.market_state(self.bars())

    def quotes(self) -> DataFrame:
        """Return all cleaned quotes; a contract may have several."""
        return clean_quotes(self.table("option_quotes"))

    def contracts(self) -> DataFrame:
        """Return the latest quote for each contract."""
        return get_latest_quotes(self.quotes())

    def attached_quotes(self) -> DataFrame:
        """Return all quotes joined with their ticker's market state."""
        return attach_market_state(self.quotes(), self.market())

    def attached_contracts(self) -> DataFrame:
        """Return the latest quote for each contract, joined with its ticker's market state."""
        return attach_market_state(self.contracts(), self.market())

    def scored_quotes(self) -> DataFrame:
        """Return all quotes with model values, risk metrics and risk labels."""
        return score_attached(self.attached_quotes())

    def volume_lines(self) -> DataFrame:
        """Return the typed rows of the volume report."""
        return volume.project_volume(self.table("exchange_volume"))

    def volume_series(self) -> DataFrame:
        """Return daily option volume with spike flags."""
        return volume.volume_series(self.volume_lines())
