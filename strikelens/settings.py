"""Market conventions and risk screening thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column

# Volatility is annualised over trading days, while time to expiry is measured in calendar days.
TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365
RISK_FREE_RATE = 0.045

# Rolling window sizes in daily returns: one trading month and one trading quarter.
VOLATILITY_WINDOWS = (20, 60)

OPTION_TYPES = ("call", "put")


@dataclass(frozen=True)
class RiskRules:
    """Thresholds for the seven risk flags, and minimum scores for ``caution`` and ``avoid``.

    A threshold can be a Column, so that different rules can apply to rows of the same table.
    """

    max_spr: float | Column = 0.30
    min_oi: float | Column = 25.0
    min_opt_vol: float | Column = 10.0
    max_be_dist: float | Column = 0.15
    min_itm_prob: float | Column = 0.25
    max_prem: float | Column = 0.50
    max_iv_ratio: float | Column = 1.30
    caution_from: int | Column = 3
    avoid_from: int | Column = 5


@dataclass(frozen=True)
class Shocks:
    """Spot and volatility multipliers for the three standard stress scenarios."""

    spot_up: float = 1.10
    spot_down: float = 0.90
    vol_up: float = 1.25


STANDARD_RULES = RiskRules()
STANDARD_SHOCKS = Shocks()
