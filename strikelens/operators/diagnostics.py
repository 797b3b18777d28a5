"""Valuation model diagnostics against trades, quotes, price history and early exercise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
)

from strikelens.functions import solvers
from strikelens.functions.black_scholes import present_value, payoff_sign
from strikelens.functions.measures import time_to_expiry
from strikelens.operators.joins import lookup_join
from strikelens.operators.prices import ticker_date_window, asof_join
from strikelens.operators.projection import with_struct_fields
from strikelens.operators.quotes import CONTRACT_KEY
from strikelens.operators.valuation import filter_priceable, with_valuations
from strikelens.settings import RISK_FREE_RATE
from strikelens.workspace import repartition_across_cores


def value_last_trades(
    quotes: DataFrame, rolling: DataFrame, rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compare each last traded price with the model value on the trade date.

    Spot and 60-day volatility come from an as-of join on ``rolling``, which avoids look-ahead bias.
    They are looked up once per ticker and date, regardless of how many contracts traded.
    """
    traded = quotes.dropna(subset=["last_trade"])
    trade_dates = traded.select("ticker", col("last_trade").alias("dt")).distinct()
    history = rolling.select("ticker", "dt", "close", "vol60")
    asof_market_state = asof_join(trade_dates, history).select(
        "ticker",
        col("dt").alias("last_trade"),
        col("latest.dt").alias("asof_dt"),
        col("latest.close").alias("asof_close"),
        col("latest.vol60").alias("asof_vol"),
    )
    enriched_quotes = lookup_join(
        traded, asof_market_state, ["ticker", "last_trade"]
    ).withColumns(
        {"t": time_to_expiry(col("exp"), col("last_trade")), "rf": lit(float(rate))}
    )
    return with_valuations(
        enriched_quotes, {"": (col("asof_close"), col("asof_vol"))}
    ).select(
        "quote_id",
        "asof_dt",
        "asof_close",
        "asof_vol",
        col("bs").alias("asof_bs"),
        (col("last_px") - col("bs")).alias("overpaid"),
    )


def backtest_itm_probability(
    rolling: DataFrame,
    horizon: int = 20,
    strike_percents: Sequence[int] = (90, 95, 100, 105, 110),
    rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Compare the model's probability of expiring in the money with the observed frequency.

    For every historical day, simulates a call struck at each percentage of the close and expiring
    ``horizon`` returns later. Trials are aggregated by strike and 10% probability bucket.
    """
    periods = rolling.select(
        "close",
        "vol60",
        lead("close", horizon).over(ticker_date_window()).alias("end_close"),
        time_to_expiry(lead("dt", horizon).over(ticker_date_window()), col("dt")).alias(
            "t"
        ),
    ).filter("close > 0 AND vol60 > 0 AND t > 0")
    trials = periods.withColumn(
        "strike_pct", explode(lit(list(strike_percents)))
    ).withColumns(
        {
            "k": col("close") * (col("strike_pct") / 100),
            "type": lit("call"),
            "rf": lit(float(rate)),
        }
    )
    prob_bucket = least(floor(10 * col("itm_prob")), lit(9)).cast("int")
    return (
        with_valuations(trials, {"": (col("close"), col("vol60"))})
        .groupBy("strike_pct", prob_bucket.alias("bucket"))
        .agg(
            count("*").alias("n"),
            count_if(col("end_close") > col("k")).alias("n_hits"),
            avg("itm_prob").alias("avg_prob"),
        )
    )


def with_solved_volatility(enriched_quotes: DataFrame) -> DataFrame:
    """Add ``solved_iv``, the volatility implied by the mid price, and the solver ``status``."""
    solution = solvers.implied_volatility(
        payoff_sign(col("type")),
        col("s"),
        present_value(col("k"), col("t"), col("rf")),
        col("t"),
        col("mid"),
    )
    return with_struct_fields(enriched_quotes, solution)


def compute_early_exercise_premiums(
    enriched_quotes: DataFrame, steps: int = 100
) -> DataFrame:
    """Compute each put's early exercise premium using a binomial tree."""
    input_columns = ("s", "k", "t", "rf", "hist_vol")
    puts = (
        filter_priceable(enriched_quotes)
        .filter(col("type") == "put")
        .select(*CONTRACT_KEY, *input_columns)
    )
    put_values = solvers.binomial_put_values(*map(col, input_columns), steps=steps)
    priced_puts = with_struct_fields(
        repartition_across_cores(puts, *CONTRACT_KEY), put_values
    ).drop(*input_columns)
    return priced_puts.withColumn("premium", col("american") - col("european"))
