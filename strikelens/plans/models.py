"""Model training and inference on the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strikelens.models import (
    anomalies,
    arbitrage_free,
    forecasts,
    iv_surface,
    peer_groups,
)
from strikelens.models.correlated_pairs import find_correlated_pairs
from strikelens.models.evaluation import EvaluationResult
from strikelens.models.factors import compute_return_factors
from strikelens.models.garch import fit_garch
from strikelens.operators.chain_shape import colocate_by_download
from strikelens.operators.scoring import score_chain
from strikelens.plans.inputs import MarketData
from strikelens.sources.sinks import write_table
from strikelens.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def _report_metrics(result: EvaluationResult, output: str | None) -> DataFrame:
    """Log the model's test metrics, write them to ``metrics`` and return its predictions."""
    spark = result.predictions.sparkSession
    logger.info("Test metrics: %s", result.metrics)
    metric_columns = (
        lit(value).cast("double").alias(name) for name, value in result.metrics.items()
    )
    output = output or new_scratch_path(spark, "model")
    write_table(
        spark.range(1, numPartitions=1).select(*metric_columns), output, "metrics"
    )
    return result.predictions


def iv_surface_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing implied volatility with a model trained on ticker, strike and expiry."""
    contracts = MarketData(spark, data_dir).attached_contracts()
    return _report_metrics(iv_surface.fill_implied_volatility(contracts), output)


def volatility_forecast_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each ticker's volatility over the next 20 trading days."""
    return _report_metrics(
        forecasts.forecast_volatility(MarketData(spark, data_dir).rolling()), output
    )


def spike_forecast_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of a volume spike on each ticker's next trading day."""
    return _report_metrics(
        forecasts.forecast_spikes(MarketData(spark, data_dir).volume_series()), output
    )


def garch_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return fit_garch(MarketData(spark, data_dir).returns())


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the three common factors of daily returns."""
    return compute_return_factors(MarketData(spark, data_dir).returns())


def approx_correlated_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs, whose options carry effectively the same risk."""
    return find_correlated_pairs(MarketData(spark, data_dir).returns())


def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five peer groups by volatility, spreads and contract risk."""
    profiles = peer_groups.build_risk_profiles(
        MarketData(spark, data_dir).scored_quotes()
    )
    return peer_groups.cluster_tickers(profiles)


def quote_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anomalous quotes missed by the seven screening rules, most anomalous first."""
    data = MarketData(spark, data_dir)
    quotes = colocate_by_download(data.quotes().select(*anomalies.QUOTE_COLUMNS))
    return anomalies.rank_suspicious_quotes(score_chain(quotes, data.market()))


def arbitrage_free_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each contract on its ticker's calibrated, arbitrage-free volatility surface."""
    return arbitrage_free.revalue_on_surface(
        MarketData(spark, data_dir).attached_contracts()
    )
