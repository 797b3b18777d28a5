"""Unsupervised anomaly detection for option quotes.

The seven flags assess whether a contract is a poor buy; this module assesses whether its quote is
plausible. Continuous features measure how consistent a quote's fields are with each other and with
its ticker's chain, and fault indicators mark invalid or missing fields. Normal quotes are modelled
by the frequency of each fault and by a multivariate Gaussian over the continuous features, which
is refitted without outliers until it converges.
"""

import math
import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    hypot,
    lit,
    log,
    sqrt,
    struct,
)

from strikelens.functions.numbers import finite_or_null
from strikelens.models.iv_surface import with_predicted_iv
from strikelens.operators.chain_shape import (
    align_to_download_time,
    colocate_by_download,
)
from strikelens.operators.joins import get_colocation_columns
from strikelens.operators.ordering import with_row_numbers
from strikelens.operators.valuation import is_priceable, with_valuations
from strikelens.workspace import materialize_parquet

# Quote columns required for scoring and feature extraction.
QUOTE_COLUMNS = tuple(
    "quote_id ticker name type exp k quoted_at iv bid ask last_px opt_vol oi".split()
)
ANOMALY_FEATURES = (
    "iv_off_surface",
    "price_off_surface",
    "odd_spread",
    "far_from_last_trade",
    "odd_turnover",
)
# Conditions that always make a quote invalid, regardless of how often they occur.
INVALID_QUOTE_CHECKS = {
    "crossed_quote": "bid > ask",
    "negative_price": "least(bid, ask, last_px) < 0",
    "negative_size": "least(opt_vol, oi) < 0",
    "impossible_strike": "k <= 0",
}
# Conditions that leave features null. They are treated as anomalous only when rare.
MISSING_VALUE_CHECKS = {
    "no_price": "NOT coalesce(bid IS NOT NULL AND ask <> 0, false)",
    "no_iv": "NOT coalesce(iv > 0, false)",
    "no_terms": "k IS NULL OR exp IS NULL OR NOT coalesce(type IN ('call', 'put'), false)",
    "expired": "t < 0",
    "no_market_data": "NOT coalesce(s > 0 AND hist_vol > 0, false)",
}

# Prices are scaled by at least a few ticks, so a one-cent difference in a cheap option stays small.
_PRICE_FLOOR = 0.1
# Added to every feature's variance, so a near-constant feature can't amplify tiny differences.
_MIN_VARIANCE = 1e-4
# Quotes within this Mahalanobis distance are inliers, and only inliers are used for refitting.
MAX_INLIER_DISTANCE = 8.0
# A missing value is not treated as anomalous if it affects at least this fraction of quotes.
_RARE_FAULT_RATE = 0.02


def _extract_anomaly_features(scored: DataFrame) -> DataFrame:
    """Compute the ``ANOMALY_FEATURES`` and fault indicators for every quote.

    ``asinh`` serves as a log transform that is defined at 0.
    """
    faults = {
        name: F.expr(rule).eqNullSafe(True)
        for name, rule in (INVALID_QUOTE_CHECKS | MISSING_VALUE_CHECKS).items()
    }
    inputs = scored.withColumns(faults).select(
        *QUOTE_COLUMNS,
        *"risk t s rf hist_vol mid".split(),
        *faults,
        *get_colocation_columns(scored),
    )
    quotes = align_to_download_time(colocate_by_download(inputs))
    fitted = with_predicted_iv(quotes.filter(is_priceable()), lit(True)).unionByName(
        quotes.filter(~is_priceable().eqNullSafe(True)), allowMissingColumns=True
    )
    valued = with_valuations(fitted, {"_surface": (col("s"), col("pred_iv"))})
    valued = valued.withColumn("price", coalesce("mid", "bid", "ask"))

    def log_price(name: str) -> Column:
        return asinh(col(name) / (_PRICE_FLOOR + 0.005 * greatest("s", lit(0.0))))

    feature_exprs = (
        log(col("iv") / col("pred_iv")),
        log_price("price") - log_price("bs_surface"),
        log_price("ask") - log_price("bid"),
        log_price("price") - log_price("last_px"),
        asinh("opt_vol") - asinh("oi"),
    )
    feature_cols = (
        finite_or_null(expr).alias(name)
        for name, expr in zip(ANOMALY_FEATURES, feature_exprs, strict=True)
    )
    return materialize_parquet(
        valued.select("quote_id", "ticker", "name", "risk", *feature_cols, *faults)
    )


class _Gaussian(NamedTuple):
    """A multivariate Gaussian over the anomaly features.

    Null features are imputed with the mean here and scored separately as faults.
    """

    mean: np.ndarray
    covariance: np.ndarray

    def offsets(self) -> list[Column]:
        feature_means = zip(ANOMALY_FEATURES, self.mean.tolist(), strict=True)
        return [coalesce(col(name) - mean, lit(0.0)) for name, mean in feature_means]

    def distance(self) -> Column:
        """Return the Mahalanobis distance, as the norm of the whitened offsets from the mean."""
        offsets = self.offsets()
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = (
            reduce(operator.add, map(operator.mul, offsets, weights[: row + 1]))
            for row, weights in enumerate(whitening)
        )
        return sqrt(reduce(operator.add, (value * value for value in whitened)))

    def strengths(self) -> dict[str, Column]:
        """Return the absolute z-score of each feature."""
        stddevs = np.sqrt(self.covariance.diagonal()).tolist()
        return {
            name: F.abs(offset) / stddev
            for name, offset, stddev in zip(
                ANOMALY_FEATURES, self.offsets(), stddevs, strict=True
            )
        }

    def refitted(self, features_df: DataFrame) -> "_Gaussian":
        """Fit a new Gaussian to ``features_df`` in one pass, using offsets from the current mean."""
        num_features = len(ANOMALY_FEATURES)
        offsets = self.offsets()
        products = (left * right for left in offsets for right in offsets)
        averages = features_df.agg(*map(avg, (*offsets, *products))).first()
        mean_shift, moments = np.split(
            np.array([average or 0.0 for average in averages]), [num_features]
        )
        covariance = moments.reshape(num_features, num_features) - np.outer(
            mean_shift, mean_shift
        )
        return _Gaussian(
            self.mean + mean_shift, covariance + _MIN_VARIANCE * np.eye(num_features)
        )


def _fit_robust_gaussian(features_df: DataFrame) -> _Gaussian:
    """Refit on quotes within ``MAX_INLIER_DISTANCE`` until the scale shrinks by less than 5%."""
    gaussian = _Gaussian(
        np.zeros(len(ANOMALY_FEATURES)), np.eye(len(ANOMALY_FEATURES))
    ).refitted(features_df)
    while True:
        previous = gaussian
        gaussian = previous.refitted(
            features_df.filter(previous.distance() <= MAX_INLIER_DISTANCE)
        )
        det_ratio = np.linalg.det(gaussian.covariance) / np.linalg.det(
            previous.covariance
        )
        if det_ratio ** (0.5 / len(ANOMALY_FEATURES)) > 0.95:
            return gaussian


def _compute_fault_weights(features_df: DataFrame) -> dict[str, Column]:
    """Return a score column for each invalid-quote check and each rare missing-value check.

    Any one of these faults is enough to make a quote suspicious, and rarer faults weigh more.
    """
    rates = features_df.agg(
        *(
            avg(col(name).cast("int")).alias(name)
            for name in INVALID_QUOTE_CHECKS | MISSING_VALUE_CHECKS
        )
    ).first()
    fault_scores = {}
    for name, rate in rates.asDict().items():
        if rate and (name in INVALID_QUOTE_CHECKS or rate < _RARE_FAULT_RATE):
            weight = MAX_INLIER_DISTANCE + math.sqrt(1 - 2 * math.log(rate))
            fault_scores[name] = (
                col(name).cast("int")
                * weight
                * (2 if name in INVALID_QUOTE_CHECKS else 1)
            )
    return fault_scores


def compute_anomaly_scores(scored: DataFrame) -> DataFrame:
    """Compute each quote's ``anomaly_score``, in standard deviations.

    ``main_sign`` names the feature or fault with the highest individual score.
    """
    features_df = _extract_anomaly_features(scored)
    gaussian = _fit_robust_gaussian(
        features_df.filter(~greatest(*INVALID_QUOTE_CHECKS, "no_price"))
    )
    fault_scores = _compute_fault_weights(features_df)
    top_contributor = greatest(
        *(
            struct(contribution.alias("strength"), lit(name).alias("sign"))
            for name, contribution in (gaussian.strengths() | fault_scores).items()
        )
    )
    score = reduce(hypot, fault_scores.values(), gaussian.distance())
    output_cols = {"anomaly_score": score, "main_sign": top_contributor["sign"]}
    return features_df.withColumns(output_cols).drop(
        *ANOMALY_FEATURES, *INVALID_QUOTE_CHECKS, *MISSING_VALUE_CHECKS
    )


def rank_suspicious_quotes(
    scored: DataFrame, min_score: float = MAX_INLIER_DISTANCE
) -> DataFrame:
    """Rank the quotes that score above ``min_score`` and are not already labelled ``avoid``.

    ``pos`` is the rank by descending score. The default threshold is the model's outlier cutoff.
    """
    is_unflagged_anomaly = (col("anomaly_score") > min_score) & (col("risk") != "avoid")
    anomalies = compute_anomaly_scores(scored).filter(is_unflagged_anomaly)
    ranked = with_row_numbers(anomalies, [], [desc("anomaly_score"), "quote_id"])
    return ranked.select("pos", *anomalies.columns)
