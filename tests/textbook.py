"""Unoptimized scalar reference implementations of the pricing formulas, used as test oracles."""

import math


def normal_cdf(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def black_price(
    option_type: str, spot: float, strike: float, years: float, rate: float, vol: float
) -> float:
    """Price a European option using Black's formula on the forward price."""
    forward = spot * math.exp(rate * years)
    std_dev = vol * math.sqrt(years)
    sign = {"call": 1, "put": -1}[option_type]
    moneyness = math.log(forward / strike) / std_dev
    forward_term = forward * normal_cdf(sign * (moneyness + std_dev / 2))
    strike_term = strike * normal_cdf(sign * (moneyness - std_dev / 2))
    return sign * (forward_term - strike_term) * math.exp(-rate * years)


def binomial_put_price(
    spot, strike, years, rate, vol, *, american: bool, steps: int = 100
) -> float | None:
    dt = years / steps
    up = math.exp(vol * math.sqrt(dt))
    prob_up = (math.exp(rate * dt) - 1 / up) / (up - 1 / up)
    if not 0 < prob_up < 1:
        return None
    values = [
        max(strike - spot * up ** (2 * up_moves - steps), 0)
        for up_moves in range(steps + 1)
    ]
    for level in reversed(range(steps)):
        for up_moves in range(level + 1):
            continuation = math.exp(-rate * dt) * (
                prob_up * values[up_moves + 1] + (1 - prob_up) * values[up_moves]
            )
            values[up_moves] = (
                max(continuation, strike - spot * up ** (2 * up_moves - level))
                if american
                else continuation
            )
    return values[0]
