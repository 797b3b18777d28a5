"""Backtest the model's price and delta by delta-hedging short calls on historical prices.

Calls are sold at model value. With an exact model and continuous trading, every hedge would end
with zero P&L.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    stddev_samp,
    struct,
    when,
)

from strikelens.functions.measures import time_to_expiry
from strikelens.operators.prices import ticker_date_window
from strikelens.operators.valuation import with_valuations
from strikelens.settings import RISK_FREE_RATE


def compute_hedge_errors(
    vol_df: DataFrame, horizon: int = 20, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute the delta-hedging ``error`` of a call sold on each ``dt``, per ticker.

    The call is struck at the close, expires ``horizon`` rows later, and is valued throughout with
    the first day's ``vol60``. The seller holds delta shares from each close to the next, and borrows
    or lends at ``rate``. The error is the cash balance after the payoff, as a fraction of the strike.
    Days without a volatility or a complete path of positive closes are dropped. Splits, dividends
    and fees are ignored.

    Cash is linear in the daily gains, so each gain is compounded to expiry independently and no loop
    is needed. Price paths are partitioned by ticker, so this adds no shuffle beyond that of ``vol_df``.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    valid_bar = when(col("close") > 0, struct("dt", "close"))
    forward_bars = collect_list(valid_bar).over(
        ticker_date_window().rowsBetween(0, horizon)
    )
    path, day = col("path"), col("day")
    current_bar, next_bar, expiry_bar = (
        get(path, index) for index in (day, day + 1, horizon)
    )

    def compound_close_to_expiry(bar: Column) -> Column:
        return bar["close"] * exp(rate * time_to_expiry(expiry_bar["dt"], bar["dt"]))

    hedge_steps_df = (
        vol_df.select(
            "ticker", "dt", "vol60", col("close").alias("k"), forward_bars.alias("path")
        )
        .filter((size(path) > horizon) & (col("vol60") > 0))
        .withColumn("day", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            *"ticker dt vol60 k day".split(),
            current_bar["close"].alias("s"),
            time_to_expiry(expiry_bar["dt"], current_bar["dt"]).alias("t"),
            (
                compound_close_to_expiry(next_bar)
                - compound_close_to_expiry(current_bar)
            ).alias("gain"),
            greatest(expiry_bar["close"] - col("k"), lit(0.0)).alias("payoff"),
            lit("call").alias("type"),
            lit(float(rate)).alias("rf"),
        )
    )
    option_pnl = col("bs") * exp(rate * col("t")) - col("payoff")
    step_pnl = col("delta") * col("gain") + when(day == 0, option_pnl).otherwise(0.0)
    return (
        with_valuations(hedge_steps_df, {"": (col("s"), col("vol60"))})
        .groupBy("ticker", "dt")
        .agg(F.sum(step_pnl / col("k")).alias("error"))
    )


def summarize_hedge_errors(errors_df: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation and minimum (worst loss) of hedge errors per ticker."""
    return errors_df.groupBy("ticker").agg(
        count("*").alias("n"),
        avg("error").alias("avg_error"),
        stddev_samp("error").alias("sd_error"),
        F.min("error").alias("worst_error"),
    )
