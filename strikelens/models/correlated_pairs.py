"""Find tickers with highly correlated returns using locality-sensitive hashing (LSH).

To avoid comparing all pairs, random hyperplanes (Charikar, 2002) hash each return vector to one
bucket per band, plus a short sketch of additional bits. Vectors at a small angle collide in at
least one band with high probability. Candidate pairs are filtered by the Hamming distance between
their sketches, and only the remaining pairs are joined to their full vectors.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from strikelens.models.return_vectors import (
    iter_dense_matrices,
    get_distinct_days,
    build_unit_return_vectors,
)
from strikelens.operators.joins import lookup_join
from strikelens.workspace import materialize

# Typical correlation between two unrelated stocks, due to their shared market exposure.
_BASELINE_CORRELATION = 0.4
_MIN_BITS_PER_BAND = 8
_SKETCH_WORDS = 8
_BUCKET_KEY = ("band", "bucket")


def _collision_probability(correlation: float) -> float:
    """Return the probability that two vectors with this correlation agree on a hyperplane bit."""
    return 1 - math.acos(correlation) / math.pi


def _build_lsh_signature(
    ticker_count: int, threshold: float, miss_rate: float, seed: int
) -> Column:
    """Build a struct column with each vector's LSH ``buckets`` and ``sketch``.

    Bits per band scale with the ticker count, so each ticker collides with about one unrelated
    ticker per band. The number of bands is chosen to meet the target recall.
    """
    bits_per_band = max(
        _MIN_BITS_PER_BAND,
        math.ceil(
            -math.log(ticker_count + 1, _collision_probability(_BASELINE_CORRELATION))
        ),
    )
    num_bands = math.ceil(
        math.log(miss_rate)
        / math.log1p(-(_collision_probability(threshold) ** bits_per_band))
    )

    @pandas_udf("buckets array<bigint>, sketch array<bigint>")
    def hash_vectors(batch: pd.DataFrame) -> pd.DataFrame:
        calendar = get_distinct_days(batch)
        num_planes = num_bands * bits_per_band + 64 * _SKETCH_WORDS
        # Seed by day so every task generates the same hyperplanes without a shared calendar.
        generators = (
            np.random.default_rng([seed, day]) for day in calendar.astype(np.uint32)
        )
        planes = np.array(
            [generator.standard_normal(num_planes) for generator in generators]
        )
        sign_bits = np.concatenate(
            [
                matrix @ planes > 0
                for matrix in iter_dense_matrices(batch, calendar, num_planes)
            ]
        )
        band_bits, sketch_bits = np.hsplit(sign_bits, [num_bands * bits_per_band])
        buckets = [
            row.reshape(num_bands, bits_per_band) @ (1 << np.arange(bits_per_band))
            for row in band_bits
        ]
        sketches = np.packbits(sketch_bits, axis=1).view(np.int64)
        return pd.DataFrame({"buckets": buckets, "sketch": list(sketches)})

    return hash_vectors(struct("days", "rets"))


def find_candidate_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float,
    tile_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return one ``ticker_a``, ``ticker_b`` row per pair and shared LSH bucket.

    ``differing`` is the Hamming distance between their sketches. The self-join is salted to handle
    skew: one side of a large bucket is split into tiles, and the other is replicated to each tile.
    """
    signature = _build_lsh_signature(vectors.count(), threshold, miss_rate, seed).alias(
        "signature"
    )
    members = materialize(vectors.select("ticker", signature)).select(
        "ticker",
        "signature.sketch",
        posexplode("signature.buckets").alias(*_BUCKET_KEY),
    )
    shared_buckets = (
        members.groupBy(*_BUCKET_KEY)
        .count()
        .where(col("count") > 1)
        .select(*_BUCKET_KEY, ceil(col("count") / tile_size).alias("tiles"))
    )
    colliding_members = materialize(
        lookup_join(members, shared_buckets, _BUCKET_KEY, "inner")
    )

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = (
            col(name).alias(f"{name}_{suffix}") for name in ("ticker", "sketch")
        )
        return colliding_members.select(
            *_BUCKET_KEY, tile.alias("tile"), *suffixed_cols
        )

    hamming_distance = sum(
        bit_count(col("sketch_a")[word].bitwiseXOR(col("sketch_b")[word]))
        for word in range(_SKETCH_WORDS)
    )
    return (
        build_join_side("a", pmod(xxhash64("ticker"), col("tiles")))
        .join(
            build_join_side("b", explode(sequence(lit(0), col("tiles") - 1))),
            [*_BUCKET_KEY, "tile"],
        )
        .where(col("ticker_a") < col("ticker_b"))
        .select("ticker_a", "ticker_b", hamming_distance.alias("differing"))
    )


def screened(candidates: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Return the distinct candidate pairs whose sketch distance is consistent with ``threshold``."""
    num_bits = 64 * _SKETCH_WORDS
    mismatch_prob = 1 - _collision_probability(threshold)
    hamming_distribution = NormalDist(
        num_bits * mismatch_prob,
        math.sqrt(num_bits * mismatch_prob * (1 - mismatch_prob)),
    )
    close_pairs = candidates.where(
        col("differing") <= hamming_distribution.inv_cdf(1 - miss_rate) + 1
    )
    return close_pairs.drop("differing").distinct()


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 60,
    miss_rate: float = 0.002,
    tile_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the distinct ticker pairs whose correlation ``corr`` is at least ``threshold``.

    ``corr`` is exact. ``miss_rate`` is the false negative rate for a pair right at the threshold,
    split evenly between LSH bucketing and sketch filtering. More strongly correlated pairs are
    missed far less often.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")

    @pandas_udf("double")
    def cosine_similarity(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        calendar = np.union1d(get_distinct_days(left), get_distinct_days(right))
        matrix_pairs = zip(
            iter_dense_matrices(left, calendar),
            iter_dense_matrices(right, calendar),
            strict=True,
        )
        return pd.Series(
            np.concatenate([np.vecdot(a, b) for a, b in matrix_pairs])
        ).clip(upper=1.0)

    vectors = materialize(build_unit_return_vectors(returns, min_returns))
    candidates = find_candidate_pairs(
        vectors, threshold, miss_rate / 2, tile_size, seed
    )
    pairs = screened(candidates, threshold, miss_rate / 2)
    for side in "ab":
        vector_cols = col("ticker").alias(f"ticker_{side}"), struct(
            "days", "rets"
        ).alias(side)
        pairs = pairs.join(vectors.select(*vector_cols), f"ticker_{side}")
    correlations = pairs.select(
        "ticker_a", "ticker_b", cosine_similarity("a", "b").alias("corr")
    )
    return materialize(correlations).where(col("corr") >= threshold)
