"""Option chain summaries and datasets for the option charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
)

from strikelens.functions.flags import FLAG_NAMES
from strikelens.operators.ordering import with_row_numbers, top_n_per_group

# Output columns for the list of riskiest contracts and for the option charts.
RISK_LIST_COLUMNS = tuple(
    "name type k mid bs iv spr oi opt_vol be_dist itm_prob score risk".split()
)
CHART_COLUMNS = tuple(
    "type k mid bs iv risk spr score be_dist itm_prob up10_ret dn10_ret".split()
)
# Unique row key of an option chain, unless it was loaded from sheets.
QUOTE_KEY = ("quote_id",)


def _average_by_type(df: DataFrame, **source_columns: str) -> DataFrame:
    averages = (avg(column).alias(alias) for alias, column in source_columns.items())
    return df.groupBy("ticker", "type").agg(count("*").alias("n"), *averages)


def get_distinct_types(contracts_df: DataFrame) -> DataFrame:
    """Return the distinct option type values for each ticker."""
    return contracts_df.select("ticker", "type").distinct()


def count_by_type(contracts_df: DataFrame) -> DataFrame:
    """Count contracts per ticker and option type."""
    return _average_by_type(contracts_df)


def chain_summary(contracts_df: DataFrame) -> DataFrame:
    """Count contracts and average their quotes, per ticker and option type."""
    return _average_by_type(
        contracts_df,
        avg_strike="k",
        avg_bid="bid",
        avg_ask="ask",
        avg_iv="iv",
        avg_oi="oi",
    )


def summarize_partitions(contracts_df: DataFrame) -> DataFrame:
    """Count contracts and distinct tickers and sum open interest, per type and expiry."""
    return contracts_df.groupBy("type", "exp").agg(
        count("*").alias("n"),
        count_distinct("ticker").alias("n_tickers"),
        F.sum("oi").alias("tot_oi"),
    )


def risk_averages(scored_df: DataFrame) -> DataFrame:
    """Average the risk score and its main metrics, per ticker and option type."""
    return _average_by_type(
        scored_df,
        avg_score="score",
        avg_spread="spr",
        avg_iv="iv",
        avg_be_dist="be_dist",
        avg_itm_prob="itm_prob",
    )


def count_by_risk_label(scored_df: DataFrame) -> DataFrame:
    """Count contracts per ticker, type and risk label, with a display label such as ``call - avoid``."""
    display_label = concat("type", lit(" - "), "risk")
    return scored_df.groupBy("ticker", "type", "risk").agg(
        display_label.alias("label"), count("*").alias("n")
    )


def get_top_risk_contracts(
    scored_df: DataFrame, n: int = 30, row_key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Return each ticker's ``n`` riskiest contracts, ranked by score, spread, name and ``row_key``."""
    order = [desc("score"), desc("spr"), "name", *row_key]
    top_risk_df = top_n_per_group(scored_df, ["ticker"], order, n)
    return top_risk_df.select("ticker", "pos", *row_key, *RISK_LIST_COLUMNS)


def count_flag_combinations(scored_df: DataFrame) -> DataFrame:
    """Count each combination of the seven flags, such as ``0110000``, per option type."""
    counts_df = scored_df.groupBy("type", *FLAG_NAMES, "score").agg(
        count("*").alias("n"), count_distinct("ticker").alias("n_tickers")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("type"))
    flag_pattern = concat_ws("", *FLAG_NAMES)
    return counts_df.select(
        "type",
        flag_pattern.alias("flags"),
        "score",
        "n",
        "n_tickers",
        share.alias("share"),
    )


def build_option_report(
    stressed_df: DataFrame, row_key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Select the chart columns for each quote from a scored chain with scenario returns."""
    return stressed_df.select(*row_key, "ticker", *CHART_COLUMNS)


def build_market_vs_model_report(
    valued_df: DataFrame, option_type: str = "call", row_key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Return mid price and model value, with ``pos`` ranking each ticker's contracts by strike."""
    filtered_df = valued_df.filter(col("type") == option_type)
    prices_df = filtered_df.select(*row_key, "ticker", "k", "mid", "bs")
    ranked_df = with_row_numbers(prices_df, ["ticker"], [asc_nulls_last("k"), *row_key])
    return ranked_df.select(*row_key, "ticker", "pos", "k", "mid", "bs")


def build_iv_by_strike_report(
    enriched_df: DataFrame, row_key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Return quoted implied volatility by type and strike, with the ticker's historical volatility."""
    return enriched_df.select(*row_key, "ticker", "type", "k", "iv", "hist_vol")


def build_break_even_vs_itm_report(scored_df: DataFrame) -> DataFrame:
    """Return the break-even distance and in-the-money probability of each quote."""
    return scored_df.select("quote_id", "ticker", "type", "risk", "be_dist", "itm_prob")
