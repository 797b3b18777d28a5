"""Numeric helpers that represent all missing or undefined values as null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

from strikelens.settings import TRADING_DAYS_PER_YEAR


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN, so nanvl catches it too; finite values are unchanged.
    return nanvl(value + value * 0.0, lit(None).cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return numerator / when(denominator > 0, denominator)


def indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def annualized_volatility(daily_stddev: Column) -> Column:
    """Annualize the standard deviation of daily returns over a trading year."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
