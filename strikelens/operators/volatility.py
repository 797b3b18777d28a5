"""Other estimates of volatility than the plain standard deviation of returns."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    pandas_udf,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
)

from strikelens.functions.numbers import annualized_volatility
from strikelens.operators.prices import ticker_date_window

# Within a block of the weighted average, weights grow by at most this factor.
_MAX_WEIGHT_RATIO = 1e200


def build_return_histories(returns: DataFrame) -> DataFrame:
    """One row per ticker, with the arrays ``days`` (since 1970) and ``rets`` in date order.

    A ticker has one return per day, so the calendar bounds the arrays, whatever the table's size.
    """
    entry = struct(unix_date("dt").alias("day"), "ret")
    histories = returns.groupBy("ticker").agg(
        sort_array(collect_list(entry)).alias("history")
    )
    return histories.select(
        "ticker", col("history.day").alias("days"), col("history.ret").alias("rets")
    )


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility: ``variance = decay * previous + (1 - decay) * ret**2``.

    The recursion is a running sum of squared returns weighted by rising powers of ``1 / decay``.
    Those would overflow on a long history, so they start again in every block of returns, and a
    block takes over the discounted totals of the two before it. Older ones weigh less than the
    smallest double.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_size = math.ceil(math.log(_MAX_WEIGHT_RATIO) / -math.log(decay))
    index = row_number().over(ticker_date_window()) - 1
    indexed = returns.select(
        "ticker",
        "dt",
        floor(index / block_size).alias("block"),
        F.pow(decay, index % block_size).alias("fade"),
        (when(index == 0, 1.0).otherwise(1 - decay) * col("ret") * col("ret")).alias(
            "shock"
        ),
    )
    total = F.sum(col("shock") / col("fade"))

    def earlier_block(distance: int) -> Column:
        frame = (
            Window.partitionBy("ticker")
            .orderBy("block")
            .rangeBetween(-distance, -distance)
        )
        return coalesce(total.over(frame), lit(0.0))

    block_fade = decay**block_size
    carried = (earlier_block(2) * block_fade + earlier_block(1)) * block_fade
    running = total.over(Window.partitionBy("ticker", "block").orderBy("dt"))
    variance = col("fade") * (carried + running)
    return indexed.select(
        "ticker", "dt", annualized_volatility(sqrt(variance)).alias("ewma_vol")
    )


def _sigma_clip(returns: np.ndarray, deviations: float) -> tuple[int, int, float]:
    """The returns left after clipping, the passes that removed any, and their deviation."""
    passes = 0
    while returns.min() < returns.max():
        deviation = returns.std(ddof=1)
        outlying = np.abs(returns - returns.mean()) > deviations * deviation
        if not outlying.any():
            return returns.size, passes, deviation
        returns, passes = returns[~outlying], passes + 1
    return returns.size, passes, 0.0 if returns.size > 1 else math.nan


def compute_clipped_volatility(
    returns: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """Volatility without splits and bad prints.

    Returns further than ``deviations`` standard deviations from the mean are removed, again and
    again until there are none. Tickers need different numbers of passes, so each is finished in
    the task that holds its history, instead of running one job per pass over all of them.
    """
    if deviations < 1:
        raise ValueError(
            f"fewer than one deviation could remove all returns: {deviations}"
        )

    @pandas_udf("n_kept bigint, rounds int, day_vol double")
    def clip(histories: pd.Series) -> pd.DataFrame:
        results = [_sigma_clip(history, deviations) for history in histories]
        return pd.DataFrame(results, columns=["n_kept", "rounds", "day_vol"])

    clipped = build_return_histories(returns).withColumn("kept", clip("rets"))
    return clipped.select(
        "ticker",
        size("rets").cast("long").alias("n"),
        "kept.n_kept",
        "kept.rounds",
        annualized_volatility(col("kept.day_vol")).alias("clipped_vol"),
    )
