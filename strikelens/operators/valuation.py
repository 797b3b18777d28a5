"""Black-Scholes valuation of contracts, in the base case and under shock scenarios.

The model uses historical volatility, never the quoted ``iv``, because the screen measures how far
market prices deviate from the values implied by the underlying's price history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from strikelens.functions import black_scholes as model
from strikelens.functions.measures import mid_price, scenario_return, time_to_expiry
from strikelens.operators.joins import lookup_join
from strikelens.operators.projection import with_isolated_expressions
from strikelens.settings import OPTION_TYPES, RISK_FREE_RATE, STANDARD_SHOCKS, Shocks

SCENARIO_COLUMNS = tuple(
    "s_up10 s_dn10 vol_up25 bs_up10 bs_dn10 bs_vol_up up10_ret dn10_ret".split()
)


def attach_market_state(
    contracts: DataFrame,
    market: DataFrame,
    rate: float = RISK_FREE_RATE,
    also: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the ticker's ``val_dt``, ``s`` and ``hist_vol``, the rate ``rf``, ``t`` and ``mid``.

    Contracts whose ticker has no prices are kept, with nulls. ``also`` lists additional ``market``
    columns to include. ``rate`` is the only source of the interest rate. ``skewed_like`` is passed
    to ``lookup_join``.
    """
    market_state = market.select("ticker", "val_dt", "s", "hist_vol", *also)
    return lookup_join(
        contracts, market_state, ["ticker"], skewed_like=skewed_like
    ).withColumns(
        {
            "rf": lit(float(rate)),
            "t": time_to_expiry(col("exp"), col("val_dt")),
            "mid": mid_price(col("bid"), col("ask")),
        }
    )


def is_priceable() -> Column:
    """Return whether a contract with market state attached can be priced, without pricing it."""
    inputs = map(col, ("s", "k", "t", "hist_vol"))
    return col("type").isin(*OPTION_TYPES) & model.in_model_domain(*inputs)


def filter_priceable(attached: DataFrame) -> DataFrame:
    """Keep the contracts that the model can price."""
    return attached.filter(is_priceable())


def with_valuations(
    attached: DataFrame, scenarios: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Value the contracts under ``scenarios``, which maps a column suffix to (spot, volatility).

    Each scenario adds ``d1``, ``d2``, ``delta``, ``itm_prob`` and ``bs`` with its suffix.
    """
    strike = col("k")
    years = col("t")
    rate = col("rf")
    sign = col("_side")
    discounted_strike = col("_discounted_strike")
    base_exprs = {
        "_side": model.payoff_sign(col("type")),
        "_discounted_strike": model.present_value(strike, years, rate),
    }
    cdf_exprs, price_exprs = {}, {}
    for suffix, (spot, vol) in scenarios.items():
        d1, d2, delta, itm_prob = (
            name + suffix for name in ("d1", "d2", "delta", "itm_prob")
        )
        base_exprs[d1], base_exprs[d2] = model.d1_d2(spot, strike, years, rate, vol)
        cdf_exprs[delta] = model.bs_delta(sign, d1)
        cdf_exprs[itm_prob] = model.itm_probability(sign, d2)
        price_exprs[f"bs{suffix}"] = model.bs_price(
            sign, spot, discounted_strike, col(delta), col(itm_prob)
        )
    valued_df = with_isolated_expressions(
        attached.withColumns(base_exprs), cdf_exprs
    ).withColumns(price_exprs)
    return valued_df.drop("_side", "_discounted_strike")


def with_model_value(attached: DataFrame) -> DataFrame:
    """Add the model value ``bs``, with ``d1``, ``d2``, ``delta`` and ``itm_prob``.

    These are null for expired contracts and wherever spot, strike or volatility is not positive.
    """
    return with_valuations(attached, {"": (col("s"), col("hist_vol"))})


def with_scenarios(attached: DataFrame, shocks: Shocks = STANDARD_SHOCKS) -> DataFrame:
    """Reprice with spot up, spot down and volatility up; add the buyer's return per spot shock."""
    spot = col("s")
    vol = col("hist_vol")
    mid = col("mid")
    shocked_df = attached.withColumns(
        {
            "s_up10": spot * shocks.spot_up,
            "s_dn10": spot * shocks.spot_down,
            "vol_up25": vol * shocks.vol_up,
        }
    )
    scenarios = {
        "_up10": (col("s_up10"), vol),
        "_dn10": (col("s_dn10"), vol),
        "_vol_up": (spot, col("vol_up25")),
    }
    return with_valuations(shocked_df, scenarios).select(
        *shocked_df.columns,
        *(f"bs{suffix}" for suffix in scenarios),
        scenario_return(col("bs_up10"), mid).alias("up10_ret"),
        scenario_return(col("bs_dn10"), mid).alias("dn10_ret"),
    )
