"""Backfills for the streaming jobs, run by replaying the input tables as streams.

Rerunning a backfill with the same ``output`` resumes from its checkpoint and fails if the input
has changed. For live streams, use the classes in ``streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from strikelens.plans.inputs import MarketData
from strikelens.sources.replay import pin_backfill_input, replay_as_stream
from strikelens.streaming.job import StreamingJob
from strikelens.streaming.prices import LiveMarketState, OptionToStockVolume
from strikelens.streaming.quotes import QuoteScoring, QuoteWindows, RiskChangeAlerts
from strikelens.streaming.volume import DistinctVolumeTotals, VolumeSpikeAlerts
from strikelens.workspace import new_scratch_path


def _backfill(job: StreamingJob, data: MarketData, *table_names: str) -> DataFrame:
    streams = [
        replay_as_stream(data.table(name), f"{job.store}/inbox/{name}")
        for name in table_names
    ]
    return job.catch_up(*streams)


def stream_volume_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running daily volume totals, deduplicating redelivered records."""
    job = DistinctVolumeTotals(
        spark, output or new_scratch_path(spark, "volume-totals")
    )
    return _backfill(job, MarketData(spark, data_dir), "exchange_volume")


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the volume spike alerts that remain active after all records are processed."""
    job = VolumeSpikeAlerts(spark, output or new_scratch_path(spark, "spike-alerts"))
    return _backfill(job, MarketData(spark, data_dir), "exchange_volume")


def stream_market_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each ticker's spot and historical volatility from the price bar stream."""
    job = LiveMarketState(spark, output or new_scratch_path(spark, "live-market"))
    return _backfill(job, MarketData(spark, data_dir), "price_bars")


def stream_quote_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Value streaming quotes and assign risk labels."""
    data = MarketData(spark, data_dir)
    job = QuoteScoring(
        spark, output or new_scratch_path(spark, "quote-scoring"), data.market()
    )
    pin_backfill_input(data.table("price_bars"), f"{job.store}/price_bars-input")
    return _backfill(job, data, "option_quotes")


def stream_quote_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate spreads and late-quote counts per ticker in 15-minute tumbling windows."""
    job = QuoteWindows(spark, output or new_scratch_path(spark, "quote-windows"))
    return _backfill(job, MarketData(spark, data_dir), "option_quotes")


def stream_risk_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return quotes whose risk label differs from the previous quote for the same contract."""
    data = MarketData(spark, data_dir)
    job = RiskChangeAlerts(
        spark, output or new_scratch_path(spark, "risk-changes"), data.market()
    )
    pin_backfill_input(data.table("price_bars"), f"{job.store}/price_bars-input")
    return _backfill(job, data, "option_quotes")


def stream_price_volume_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the price and volume streams to compute the option-to-stock volume ratio."""
    job = OptionToStockVolume(
        spark, output or new_scratch_path(spark, "option-to-stock")
    )
    return _backfill(job, MarketData(spark, data_dir), "price_bars", "exchange_volume")
