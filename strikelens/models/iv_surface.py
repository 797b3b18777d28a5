"""Ridge regression of quoted implied volatility on ticker, strike and expiry.

Log volatility is a per-ticker level plus basis functions of moneyness and time. Each ticker's
coefficients are shrunk towards the market-wide fit, which stabilizes sparsely quoted chains. The
normal equations are built by partial aggregation, so the fit scales to chains of any size.
"""

import operator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    pandas_udf,
    sqrt,
    tanh,
    when,
)

from strikelens.models.evaluation import EvaluationResult, compute_mae_metrics
from strikelens.operators.joins import lookup_join
from strikelens.operators.statistics import exact_median
from strikelens.operators.valuation import filter_priceable
from strikelens.workspace import materialize

# Basis functions. `_moneyness` is log moneyness; `_wing` is a time-scaled version that saturates.
_BASIS_EXPRESSIONS = (
    "1D",
    "_moneyness",
    "_moneyness * _moneyness",
    "_wing",
    "_wing * _wing",
    "sqrt(_years)",
    "ln(_years) / 4",
    "_moneyness * sqrt(_years)",
)
_TERM_COLUMNS = [f"_term{index}" for index in range(len(_BASIS_EXPRESSIONS))]
# Upper triangle of the Gram matrix, with the target appended as an extra term.
_TERM_PAIR_INDICES = np.triu_indices(len(_TERM_COLUMNS) + 1)
_RIDGE_PENALTY = 1e-3
_LOWEST_IV, _HIGHEST_IV = 0.001, 50.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _with_basis_terms(contracts: DataFrame) -> DataFrame:
    moneyness = _clamp(log(col("k") / col("s")), -1.5, 1.5)
    years = least("t", lit(5.0))
    wing = tanh(moneyness / sqrt(years) / 2)
    basis_inputs = contracts.withColumns(
        {"_moneyness": moneyness, "_years": years, "_wing": wing}
    )
    return basis_inputs.withColumns(
        dict(zip(_TERM_COLUMNS, map(expr, _BASIS_EXPRESSIONS), strict=True))
    )


def _solve_ridge(moments: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Solve for the coefficients of each row of ``moments``, shrinking them towards ``prior``."""
    num_terms = len(_TERM_COLUMNS)
    gram = np.zeros((len(moments), num_terms + 1, num_terms + 1))
    gram[:, _TERM_PAIR_INDICES[0], _TERM_PAIR_INDICES[1]] = gram[
        :, _TERM_PAIR_INDICES[1], _TERM_PAIR_INDICES[0]
    ] = moments
    # Increase the penalty slightly with the total weight so it is never lost to rounding.
    penalty = _RIDGE_PENALTY + 1e-10 * gram[:, :1, :1]
    lhs = gram[:, :num_terms, :num_terms] + penalty * np.eye(num_terms)
    return np.linalg.solve(
        lhs, gram[:, :num_terms, num_terms:] + penalty * prior[:, None]
    )[:, :, 0]


def with_predicted_iv(contracts: DataFrame, is_training: Column) -> DataFrame:
    """Add ``pred_iv`` to priceable contracts, fitted on the ``iv`` of the training rows.

    Tickers without training rows use the market-wide coefficients, with their own historical
    volatility as the level. ``contracts`` is read three times, so materialize it if it is expensive.
    """
    train = contracts.where(is_training & (col("iv") > 0))
    levels = train.groupBy("ticker").agg(avg(log("iv")).alias("_level"))
    # Down-weight outliers: a quote at several times its ticker's level is a data entry error.
    weighted = (
        _with_basis_terms(lookup_join(train, levels, ["ticker"]))
        .withColumn("_target", log("iv") - col("_level"))
        .withColumn("_weight", 1 / (1 + F.pow(2 * col("_target"), 4)))
    )
    gram_columns = [*_TERM_COLUMNS, "_target"]
    sum_exprs = [
        f"sum(_weight * {gram_columns[i]} * {gram_columns[j]})"
        for i, j in zip(*_TERM_PAIR_INDICES, strict=True)
    ]
    moments = materialize(
        weighted.groupBy("ticker", "_level").agg(
            array(*map(expr, sum_exprs)).alias("moments")
        )
    )
    market_moments = moments.selectExpr(
        *(f"coalesce(sum(moments[{i}]), 0)" for i in range(len(sum_exprs)))
    )
    market_coefs = _solve_ridge(
        np.array([market_moments.first()]), np.zeros(len(_TERM_COLUMNS))
    )[0]

    @pandas_udf("array<double>")
    def solve(batch: pd.Series) -> pd.Series:
        return pd.Series(list(_solve_ridge(np.stack(batch.to_numpy()), market_coefs)))

    surfaces = moments.select("ticker", "_level", solve("moments").alias("_shape"))
    coefs = coalesce("_shape", lit(market_coefs.tolist()))
    level = coalesce("_level", log("hist_vol"))
    log_iv = reduce(
        operator.add,
        (coefs[i] * col(term) for i, term in enumerate(_TERM_COLUMNS)),
        level,
    )
    return _with_basis_terms(lookup_join(contracts, surfaces, ["ticker"])).select(
        *contracts.columns,
        _clamp(exp(log_iv), _LOWEST_IV, _HIGHEST_IV).alias("pred_iv"),
    )


def fill_implied_volatility(enriched_quotes: DataFrame) -> EvaluationResult:
    """Predict implied volatility for every priceable contract, including those with none quoted.

    ``role`` is ``missing`` where none is quoted. Of the other contracts, 20% are held out as ``test``
    and the rest are ``train``. The baseline is the ticker's median, falling back to the market's.
    """
    split_role = when(col("quote_id") % 5 == 0, "test").otherwise("train")
    role = when(col("iv") > 0, split_role).otherwise("missing")
    input_columns = ("ticker", "name", "quote_id", "k", "t", "s", "hist_vol", "iv")
    contracts = materialize(
        filter_priceable(enriched_quotes).select(*input_columns, role.alias("role"))
    )
    is_training = col("role") == "train"
    predictions = with_predicted_iv(contracts, is_training)

    train = contracts.where(is_training)
    ticker_medians, market_median = (
        exact_median(train, keys, "iv", "quote_id") for keys in (["ticker"], [])
    )
    test = lookup_join(
        predictions.where(col("role") == "test"), ticker_medians, ["ticker"]
    ).withColumn("median_iv", coalesce("median_iv", market_median.scalar()))
    return EvaluationResult(
        predictions.select("ticker", "name", "role", "pred_iv"),
        compute_mae_metrics(test, "iv", "pred_iv", "median_iv"),
    )
