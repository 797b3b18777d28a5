"""Reports that combine prices, option volume and contract risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, max_by, struct, when

from strikelens.operators.prices import ticker_date_window, asof_join
from strikelens.operators.statistics import exact_median
from strikelens.operators.volume import drop_null_keys, filter_spike_days
from strikelens.workspace import materialize


def compute_spike_day_returns(
    volume_df: DataFrame, vol_df: DataFrame, horizon: int = 5
) -> DataFrame:
    """Compute stock returns around each volume spike, using the rolling volatility series ``vol_df``.

    ``ret`` is the return on the spike day, ``vol20_before`` is the latest volatility before it, and
    ``ret_next5`` is the sum of the next ``horizon`` returns, or null if fewer are available.
    """
    forward_window = ticker_date_window().rowsBetween(0, horizon - 1)
    returns_df = vol_df.select(
        "ticker",
        "dt",
        "ret",
        "vol20",
        lag("vol20").over(ticker_date_window()).alias("previous_vol20"),
        when(
            count("*").over(forward_window) == horizon,
            F.sum("ret").over(forward_window),
        ).alias("ret_ahead"),
    )
    is_same_day = col("latest.dt") == col("dt")
    prior_vol = when(is_same_day, col("latest.previous_vol20")).otherwise(
        col("latest.vol20")
    )
    return asof_join(drop_null_keys(filter_spike_days(volume_df)), returns_df).select(
        "ticker",
        "dt",
        "tot_vol",
        when(is_same_day, col("latest.ret")).alias("ret"),
        prior_vol.alias("vol20_before"),
        col("following.ret_ahead").alias(f"ret_next{horizon}"),
    )


def build_market_daily_overview(volume_df: DataFrame, vol_df: DataFrame) -> DataFrame:
    """Aggregate all tickers by day, to distinguish market-wide spikes from single-stock ones."""
    volume_stats_df = (
        drop_null_keys(volume_df)
        .groupBy("dt")
        .agg(
            count("*").alias("n_traded"),
            F.sum("weird_vol").alias("n_spikes"),
            F.sum("tot_vol").alias("tot_vol"),
        )
    )
    vol_df = materialize(vol_df.select("ticker", "dt", "ret", "vol20"))
    return_stats_df = vol_df.groupBy("dt").agg(
        count("*").alias("n_returns"), avg("ret").alias("avg_ret")
    )
    median_vol_df = exact_median(vol_df, ["dt"], "vol20", tie_breaker="ticker")
    return (
        volume_stats_df.join(return_stats_df, "dt", "full")
        .join(median_vol_df, "dt", "left")
        .fillna(0, ["n_traded", "n_spikes", "n_returns"])
    )


def build_ticker_risk_overview(
    market_df: DataFrame, scored_df: DataFrame, volume_df: DataFrame
) -> DataFrame:
    """Return one row per ticker in any input; an input that lacks it yields nulls and zero counts."""
    contract_stats_df = scored_df.groupBy("ticker").agg(
        count("*").alias("n_contracts"),
        count_if(col("risk") == "caution").alias("n_caution"),
        count_if(col("risk") == "avoid").alias("n_avoid"),
        avg("score").alias("avg_score"),
    )
    # Wrap the date in a struct so that max_by sorts a null date lowest instead of skipping it.
    volume_stats_df = (
        volume_df.dropna(subset=["ticker"])
        .groupBy("ticker")
        .agg(
            F.max("dt").alias("vol_dt"),
            max_by("weird_vol", struct("dt")).alias("weird_vol"),
            F.sum("weird_vol").alias("n_spike_days"),
        )
    )
    return (
        market_df.select("ticker", "val_dt", "s", "hist_vol")
        .join(contract_stats_df, "ticker", "full")
        .join(volume_stats_df, "ticker", "full")
        .fillna(0, ["n_contracts", "n_caution", "n_avoid", "n_spike_days"])
    )
