"""Standard normal CDF, which neither Spark nor NumPy provides.

The two-tailed probability at ``z`` is approximated by ``exp(-z*z/2) * P(z) / Q(z)``. One branchless
formula covers the whole range, which keeps Spark's generated code short. The result agrees with
``0.5 * (1 + erf(x / sqrt(2)))`` to 2.3e-16 and, like it, is exactly 0 for ``x <= -8.375``. The
screen relies on that: a contract so far out of the money is worth 0 and has no premium to flag.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Coefficients of P and Q, highest degree first: a minimax fit on [0, 8.5], relative error < 1e-17.
_NUMERATOR_COEFFS = (
    7.875635079111951e-06,
    0.00020537243621009409,
    0.0025534714754138765,
    0.01960416031914575,
    0.10130178197137893,
    0.36105241610310407,
    0.8719051740971281,
    1.3220891980188294,
    1.0,
)
_DENOMINATOR_COEFFS = (
    9.8706445899273e-06,
    0.00025739619420218104,
    0.0032101718779505963,
    0.024827584630611837,
    0.13014319836582672,
    0.4765719700472684,
    1.213381665221675,
    2.063399505568127,
    2.119973758821696,
    1.0,
)
# Beyond this z-score, 1 minus the tail probability rounds to 1 in double precision.
_MAX_Z_SCORE = 8.5


def _polynomial_sql(coefficients: Sequence[float], variable: str) -> str:
    sql = f"{coefficients[0]!r}D"
    for coefficient in coefficients[1:]:
        sql = f"({sql} * {variable} + {coefficient!r}D)"
    return sql


def norm_cdf(col_name: str, sign: Column | float = 1.0) -> Column:
    """Return ``N(sign * x)``, where ``x`` is the column ``col_name`` and ``sign`` is 1 or -1.

    The formula references ``x`` twenty times, so it takes a precomputed column, not an expression.
    """
    z = f"least(abs(`{col_name}`), {_MAX_Z_SCORE}D)"
    quotient = f"{_polynomial_sql(_NUMERATOR_COEFFS, z)} / {_polynomial_sql(_DENOMINATOR_COEFFS, z)}"
    erf_term = expr(
        f"signum(`{col_name}`) * (1D - exp(-0.5D * {z} * {z}) * {quotient})"
    )
    return (erf_term * sign + 1.0) * 0.5


def norm_cdf_array(x: np.ndarray) -> np.ndarray:
    """Return ``N(x)`` using the same approximation in NumPy, for the vectorized solvers."""
    z = np.minimum(np.abs(x), _MAX_Z_SCORE)
    tail_prob = (
        np.exp(-0.5 * z * z)
        * np.polyval(_NUMERATOR_COEFFS, z)
        / np.polyval(_DENOMINATOR_COEFFS, z)
    )
    return (np.sign(x) * (1.0 - tail_prob) + 1.0) * 0.5
