"""Black-Scholes model for European options on non-dividend-paying stocks."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, sqrt, try_divide, when

from strikelens.functions.normal import norm_cdf


def payoff_sign(option_type: Column) -> Column:
    """Return 1 for a ``call``, -1 for a ``put`` and null for any other type."""
    return when(option_type == "call", 1.0).when(option_type == "put", -1.0)


def in_model_domain(spot: Column, strike: Column, years: Column, vol: Column) -> Column:
    """Check that all four inputs are positive, as the model requires."""
    return (spot > 0) & (strike > 0) & (years > 0) & (vol > 0)


def present_value(amount: Column, years: Column, rate: Column) -> Column:
    """Discount ``amount`` over ``years`` at the continuously compounded ``rate``."""
    return amount * exp(-rate * years)


def d1_d2(
    spot: Column, strike: Column, years: Column, rate: Column, vol: Column
) -> tuple[Column, Column]:
    """Return the Black-Scholes ``d1`` and ``d2`` terms, both null outside the model's domain."""
    total_vol = vol * sqrt(years)
    numerator = log(spot / strike) + (rate + vol * vol * 0.5) * years
    d1 = when(
        in_model_domain(spot, strike, years, vol), try_divide(numerator, total_vol)
    )
    return d1, d1 - total_vol


def bs_delta(sign: Column, d1_col: str) -> Column:
    """Return the option's delta, given the name of the ``d1`` column."""
    # Adding zero normalizes a worthless put's -0.0 to 0.0.
    return sign * norm_cdf(d1_col, sign) + 0.0


def itm_probability(sign: Column, d2_col: str) -> Column:
    """Return the risk-neutral probability of expiring in the money, given the ``d2`` column."""
    return norm_cdf(d2_col, sign)


def bs_price(
    sign: Column,
    spot: Column,
    discounted_strike: Column,
    delta: Column,
    itm_prob: Column,
) -> Column:
    """Return the Black-Scholes price from the precomputed delta and in-the-money probability."""
    return spot * delta - sign * discounted_strike * itm_prob
