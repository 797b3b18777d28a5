"""Per-group least-squares linear regression, applied to volatility skew and market beta."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
)

from strikelens.operators.joins import lookup_join
from strikelens.workspace import materialize

SKEW_GROUP_KEY = ("ticker", "type", "exp")


def fit_linear_regression(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` per group, on the ``n`` rows where both are present.

    The fit uses co-moments that are partially aggregated in each task, so it scales to any group
    size. The coefficients are null if ``x`` is constant, and ``r2`` is null if either is constant.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = when(y_varies, covar_pop(x, y)).otherwise(0.0)
    slope = when(x_varies, try_divide(covariance, var_pop(x)))
    return (
        df.dropna(subset=[x, y])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            when(y_varies, try_divide(slope * covariance, var_pop(y))).alias("r2"),
        )
    )


def with_fitted_values(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's fitted value ``pred`` and residual ``resid`` from its group's regression."""
    # A constant join key lets an ungrouped fit be joined the same way as a grouped one.
    keyed_df = df.withColumn("_table", lit(0))
    keys = list(keys) or ["_table"]
    coefficients_df = fit_linear_regression(keyed_df, x, y, keys).select(
        *keys, "slope", "intercept"
    )
    prediction = col("intercept") + col("slope") * col(x)
    return lookup_join(keyed_df, coefficients_df, keys).select(
        *df.columns, prediction.alias("pred"), (col(y) - prediction).alias("resid")
    )


def compute_market_beta(returns_df: DataFrame) -> DataFrame:
    """Regress each ticker's daily returns on the equal-weighted market return."""
    returns_df = materialize(returns_df.select("ticker", "dt", "ret"))
    market_df = returns_df.groupBy("dt").agg(avg("ret").alias("market_ret"))
    fits_df = fit_linear_regression(
        lookup_join(returns_df, market_df, ["dt"]), "market_ret", "ret", ["ticker"]
    )
    return fits_df.withColumnsRenamed({"slope": "beta", "intercept": "alpha"})
