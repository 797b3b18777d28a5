"""Option chain structure: put-call parity, price monotonicity by strike, and term structure.

Inputs must have one quote per contract.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from strikelens.functions.black_scholes import present_value, payoff_sign
from strikelens.functions.measures import iv_gap, time_to_expiry
from strikelens.functions.numbers import indicator, safe_divide
from strikelens.operators.joins import (
    colocate,
    can_broadcast,
    lookup_join,
    get_colocation_columns,
)
from strikelens.operators.ordering import with_running_extreme
from strikelens.operators.quotes import filter_calls_and_puts
from strikelens.workspace import materialize


def _filter_live_contracts(enriched_quotes: DataFrame) -> DataFrame:
    return filter_calls_and_puts(enriched_quotes).filter("k > 0 AND s > 0 AND t > 0")


def compute_parity_gaps(enriched_quotes: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the deviation of mid prices from put-call parity for each strike and expiry.

    Uses the last loaded two-sided, uncrossed quote for each leg. ``beyond_spread`` marks gaps that
    would remain after crossing both spreads. Both legs must also match on ``extra_keys``.
    """

    def latest_quote(option_type: str) -> Column:
        quote = struct("name", "mid", (col("ask") - col("bid")).alias("width"))
        return max_by(quote, when(col("type") == option_type, col("quote_id")))

    pairs = (
        _filter_live_contracts(enriched_quotes)
        .filter("0 < bid AND bid <= ask")
        .groupBy("ticker", *extra_keys, "exp", "k", "s", "t", "rf")
        .agg(latest_quote("call").alias("call"), latest_quote("put").alias("put"))
        .dropna(subset=["call", "put"])
    )
    forward_value = col("s") - present_value(col("k"), col("t"), col("rf"))
    gap = col("call.mid") - col("put.mid") - forward_value
    half_spreads = (col("call.width") + col("put.width")) / 2
    return pairs.select(
        "ticker",
        *extra_keys,
        col("call.name").alias("call_name"),
        col("put.name").alias("put_name"),
        "exp",
        "k",
        col("call.mid").alias("call_mid"),
        col("put.mid").alias("put_mid"),
        gap.alias("gap"),
        indicator(F.abs(gap) > half_spreads).alias("beyond_spread"),
    )


def colocate_by_download(quotes: DataFrame) -> DataFrame:
    """Colocate quotes by download, keeping call/put pairs together. No-op if already colocated."""
    if get_colocation_columns(quotes):
        return quotes
    return colocate(quotes, ["ticker", "quoted_at"], ["exp", "k"])


def align_to_download_time(enriched_quotes: DataFrame) -> DataFrame:
    """Recompute ``t`` from the quote date and adjust ``s`` to each download's parity-implied spot.

    The last close is hours or days stale, and the stock moves between downloads of the same chain.
    Downloads with too few call/put pairs use the ticker's median adjustment. ``enriched_quotes`` is
    read multiple times. If the adjustments are too large to broadcast, the quotes are shuffled once
    with ``colocate_by_download``.
    """
    quote_date_utc = date_from_unix_date(
        floor(unix_seconds("quoted_at") / 86_400).cast("int")
    )
    quotes = enriched_quotes.withColumn(
        "t", coalesce(time_to_expiry(col("exp"), quote_date_utc), "t")
    )
    pairs = compute_parity_gaps(quotes, "quoted_at", *get_colocation_columns(quotes))
    gaps = materialize(pairs.select("ticker", "quoted_at", "gap"))
    # Require at least three pairs so that a single bad quote can't determine the spot.
    median_gap = when(count("*") >= 3, percentile_approx("gap", 0.5))
    for name, keys in (
        ("_own_gap", ["ticker", "quoted_at"]),
        ("_usual_gap", ["ticker"]),
    ):
        adjustments = materialize(gaps.groupBy(*keys).agg(median_gap.alias(name)))
        if not can_broadcast(adjustments, quotes.sparkSession):
            quotes = colocate_by_download(quotes)
        quotes = lookup_join(quotes, adjustments, keys)
    spot = col("s") + coalesce("_own_gap", "_usual_gap", lit(0.0))
    return quotes.withColumn("s", spot).drop("_own_gap", "_usual_gap")


def find_strike_violations(contracts: DataFrame) -> DataFrame:
    """Find vertical spread arbitrage: contracts bid above the ask at a strictly better strike.

    To avoid a self-join, bids and asks are sorted from best to worst strike and each bid is compared
    with the running minimum ask. Bids sort first at equal strikes, which excludes those asks.
    """
    partition_keys = ["ticker", "type", "exp"]
    sort_keys = ["worseness", "is_ask", "name"]
    is_ask, price = col("is_ask"), col("price")
    orders = (
        filter_calls_and_puts(contracts)
        .filter(isnotnull("exp") & (col("k") > 0))
        .select(
            *partition_keys,
            "name",
            "k",
            (payoff_sign(col("type")) * col("k")).alias("worseness"),
            posexplode(array("bid", "ask")).alias("is_ask", "price"),
        )
        .filter(price > 0)
    )
    offer = when(is_ask == 1, struct("price", "name"))
    return (
        with_running_extreme(
            orders, partition_keys, sort_keys, {"best": offer}, greatest=False
        )
        .filter((is_ask == 0) & (price > col("best.price")))
        .select(
            "ticker",
            "name",
            "type",
            "exp",
            "k",
            price.alias("bid"),
            col("best.price").alias("best_ask"),
            col("best.name").alias("best_name"),
        )
    )


def compute_atm_term_structure(enriched_quotes: DataFrame) -> DataFrame:
    """Interpolate at-the-money implied volatility per expiry from the two strikes around spot.

    Expiries whose strikes all lie on one side of spot are excluded.
    """
    expiry_keys = ["ticker", "exp", "t", "s", "hist_vol"]
    strike, spot = col("k"), col("s")
    strike_below = when(strike <= spot, strike)
    strike_above = when(strike >= spot, strike)
    brackets = (
        _filter_live_contracts(enriched_quotes)
        .filter(col("iv") > 0)
        .groupBy(*expiry_keys, "k")
        .agg(avg("iv").alias("iv"))
        .groupBy(*expiry_keys)
        .agg(
            F.max(strike_below).alias("k_lo"),
            F.min(strike_above).alias("k_hi"),
            max_by("iv", strike_below).alias("iv_lo"),
            min_by("iv", strike_above).alias("iv_hi"),
        )
        .dropna(subset=["k_lo", "k_hi"])
    )
    weight = coalesce(
        safe_divide(spot - col("k_lo"), col("k_hi") - col("k_lo")), lit(0.0)
    )
    atm_iv = col("iv_lo") + weight * (col("iv_hi") - col("iv_lo"))
    return brackets.select(
        "ticker",
        "exp",
        "t",
        "k_lo",
        "k_hi",
        atm_iv.alias("atm_iv"),
        iv_gap(atm_iv, col("hist_vol")).alias("iv_gap"),
    )
