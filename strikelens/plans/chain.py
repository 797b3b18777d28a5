"""Option chain queries: exposure, consistency checks, skew and model diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from strikelens.operators import chain_shape, diagnostics, exposure
from strikelens.operators.prices import compute_log_returns, market_state
from strikelens.operators.regression import (
    SKEW_GROUP_KEY,
    with_fitted_values,
    fit_linear_regression,
)
from strikelens.operators.robust_regression import fit_huber_regression
from strikelens.operators.scoring import score_attached
from strikelens.operators.valuation import attach_market_state
from strikelens.plans.inputs import MarketData
from strikelens.workspace import materialize


def stress_grid_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each ticker's open interest under every stored stress scenario."""
    data = MarketData(spark, data_dir)
    return exposure.compute_stress_grid(
        data.attached_contracts(), data.table("stress_scenarios")
    )


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% value at risk and expected shortfall of each ticker's open interest."""
    data = MarketData(spark, data_dir)
    closes = materialize(data.bars().select("ticker", "dt", "close"))
    enriched_contracts = attach_market_state(
        data.contracts(), market_state(closes), skewed_like=data.quotes()
    )
    return exposure.compute_historical_var(
        enriched_contracts, compute_log_returns(closes)
    )


def expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open interest, put-call ratio and net delta per ticker and expiry."""
    enriched_contracts = MarketData(spark, data_dir).attached_contracts()
    return exposure.compute_expiry_exposure(score_attached(enriched_contracts))


def put_call_parity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation from put-call parity for each matching call and put."""
    return chain_shape.compute_parity_gaps(
        MarketData(spark, data_dir).attached_contracts()
    )


def strike_price_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose bid exceeds the ask of a contract with a more favourable strike."""
    return chain_shape.find_strike_violations(MarketData(spark, data_dir).contracts())


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare at-the-money implied volatility with historical volatility per ticker and expiry."""
    return chain_shape.compute_atm_term_structure(
        MarketData(spark, data_dir).attached_contracts()
    )


def iv_skew_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of implied volatility on strike per ticker, type and expiry."""
    return fit_linear_regression(
        MarketData(spark, data_dir).quotes(), "k", "iv", SKEW_GROUP_KEY
    )


def iv_skew_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's fitted value and residual from its group's skew regression."""
    fitted = with_fitted_values(
        MarketData(spark, data_dir).quotes(), "k", "iv", SKEW_GROUP_KEY
    )
    return fitted.select("quote_id", "pred", "resid")


def robust_skew_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ``iv_skew_fit`` regressions with Huber loss to limit the influence of outliers."""
    return fit_huber_regression(
        MarketData(spark, data_dir).quotes(), "k", "iv", SKEW_GROUP_KEY
    )


def last_trade_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each last traded price with the model value as of the trade date."""
    data = MarketData(spark, data_dir)
    return diagnostics.value_last_trades(data.quotes(), data.rolling())


def implied_volatility_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for implied volatility from each quote's mid price to cross-check the quoted value."""
    enriched_quotes = MarketData(spark, data_dir).attached_quotes()
    return diagnostics.with_solved_volatility(enriched_quotes).select(
        "quote_id", "status", "solved_iv"
    )


def early_exercise_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed put's early exercise premium over its European model value."""
    return diagnostics.compute_early_exercise_premiums(
        MarketData(spark, data_dir).attached_contracts()
    )
