"""Open interest exposure, stress tests and value at risk per underlying.

Inputs must have one quote per contract. Amounts are per share: no contract multiplier is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    posexplode,
    row_number,
    when,
)

from strikelens.functions.numbers import finite_or_null, safe_divide
from strikelens.operators.joins import can_broadcast, lookup_join, cross_join_settings
from strikelens.operators.quotes import filter_calls_and_puts
from strikelens.operators.valuation import (
    filter_priceable,
    with_model_value,
    with_valuations,
)
from strikelens.workspace import materialize, repartition_across_cores

_MODEL_INPUTS = ("type", "k", "t", "s", "rf", "hist_vol")


def filter_open_positions(enriched_quotes: DataFrame) -> DataFrame:
    """Return priceable contracts with positive open interest."""
    return (
        filter_priceable(enriched_quotes)
        .filter(col("oi") > 0)
        .select("ticker", "name", "oi", *_MODEL_INPUTS)
    )


def compute_expiry_exposure(scored: DataFrame) -> DataFrame:
    """Aggregate call, put and ``avoid``-rated open interest and net delta per ticker and expiry."""
    oi = col("oi")

    def sum_oi_where(column: str, value: str) -> Column:
        return F.sum(when(col(column) == value, oi).otherwise(0.0))

    call_oi = sum_oi_where("type", "call")
    put_oi = sum_oi_where("type", "put")
    return (
        filter_calls_and_puts(scored)
        .filter(isnotnull("exp") & (oi > 0))
        .groupBy("ticker", "exp")
        .agg(
            call_oi.alias("call_oi"),
            put_oi.alias("put_oi"),
            safe_divide(put_oi, call_oi).alias("put_call_ratio"),
            F.sum(oi * col("delta")).alias("net_delta"),
            sum_oi_where("risk", "avoid").alias("avoid_oi"),
        )
    )


def compute_stress_grid(enriched_quotes: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Revalue each ticker's open interest under every joint shock of spot and volatility.

    Scenarios whose ``spot_factor`` or ``vol_factor`` isn't a positive number produce nulls.
    """
    positions = repartition_across_cores(
        filter_open_positions(enriched_quotes), "ticker", "name"
    )
    position_scenarios = cross_join_settings(with_model_value(positions), scenarios)
    stressed_spot = col("s") * finite_or_null(col("spot_factor"))
    stressed_vol = col("hist_vol") * finite_or_null(col("vol_factor"))
    return (
        with_valuations(
            position_scenarios, {"_stressed": (stressed_spot, stressed_vol)}
        )
        .groupBy("ticker", "scenario")
        .agg(
            count("*").alias("n"),
            F.sum(col("oi") * col("bs")).alias("base_value"),
            F.sum(col("oi") * col("bs_stressed")).alias("stressed_value"),
        )
        .withColumn("pnl", col("stressed_value") - col("base_value"))
    )


def compute_historical_var(
    enriched_quotes: DataFrame, returns: DataFrame, confidence_pct: int = 95
) -> DataFrame:
    """Compute value at risk, expected shortfall and worst loss by historical simulation of spot.

    Every contract is fully repriced for each day within its partition, so only per-ticker daily sums
    are shuffled. The tail is the worst ``100 - confidence_pct`` percent of days, and at least one.
    """
    factors = collect_list(exp("ret")).alias("factors")
    spot_shocks = materialize(returns.groupBy("ticker").agg(factors))
    positions = filter_open_positions(enriched_quotes)
    if not can_broadcast(spot_shocks, enriched_quotes.sparkSession):
        # Names are expensive to shuffle, and the remaining columns suffice to salt a skewed ticker.
        positions = positions.drop("name")
    positions_with_shocks = lookup_join(
        positions, spot_shocks, ["ticker"], "inner", spread_out=True
    )
    position_scenarios = with_model_value(positions_with_shocks).select(
        "ticker",
        "oi",
        "bs",
        *_MODEL_INPUTS,
        posexplode("factors").alias("day", "factor"),
    )
    losses = (
        with_valuations(
            position_scenarios, {"_moved": (col("s") * col("factor"), col("hist_vol"))}
        )
        .groupBy("ticker", "day")
        .agg(
            count("*").alias("n_contracts"),
            F.sum(col("oi") * (col("bs") - col("bs_moved"))).alias("loss"),
        )
    )
    ticker_window = Window.partitionBy("ticker")
    loss = col("loss")
    # Clamp the mean, since rounding could push it outside [min, max] when all losses are equal.
    shortfall = least(greatest(avg(loss), F.min(loss)), F.max(loss))
    return (
        losses.withColumn("n_days", count("*").over(ticker_window))
        .withColumn("place", row_number().over(ticker_window.orderBy(loss.desc())))
        .filter(col("place") <= ceil(col("n_days") * (100 - confidence_pct) / 100))
        .groupBy("ticker", "n_contracts", "n_days")
        .agg(
            F.min(loss).alias(f"var{confidence_pct}"),
            shortfall.alias(f"es{confidence_pct}"),
            F.max(loss).alias("worst_loss"),
        )
    )
