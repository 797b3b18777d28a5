"""Cost, liquidity and break-even measures for option quotes. All expressions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, try_divide

from strikelens.functions.numbers import safe_divide
from strikelens.settings import CALENDAR_DAYS_PER_YEAR


def time_to_expiry(expiry: Column, valuation_date: Column) -> Column:
    """Return the time to expiry in calendar years: zero on the expiry date, negative after it."""
    return datediff(expiry, valuation_date) / float(CALENDAR_DAYS_PER_YEAR)


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the bid-ask midpoint, even for zero and crossed quotes."""
    return (bid + ask) * 0.5


def break_even(sign: Column, strike: Column, mid: Column) -> Column:
    """Return the spot price at expiry at which a buyer recovers the premium paid."""
    return strike + sign * mid


def break_even_distance(sign: Column, break_even_spot: Column, spot: Column) -> Column:
    """Return the relative spot move in the buyer's favor required to break even."""
    return try_divide(sign * break_even_spot - sign * spot, spot)


def relative_spread(bid: Column, ask: Column, mid: Column) -> Column:
    """Return the bid-ask spread divided by mid: negative if crossed, null if mid <= 0."""
    return safe_divide(ask - bid, mid)


def model_premium(mid: Column, model_value: Column) -> Column:
    """Return the relative premium of mid over the model value, or null if that value is <= 0."""
    return safe_divide(mid - model_value, model_value)


def scenario_return(scenario_value: Column, mid: Column) -> Column:
    """Compute the return on an option bought at mid and worth ``scenario_value``.

    The result is null unless mid is positive.
    """
    return safe_divide(scenario_value - mid, mid)


def iv_gap(implied_vol: Column, historical_vol: Column) -> Column:
    """Return implied volatility minus historical volatility."""
    return implied_vol - historical_vol
