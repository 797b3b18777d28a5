"""Market-wide distributions: exact medians, mergeable sketches and deterministic samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import with_row_numbers, top_n_per_group
from strikelens.operators.quotes import CONTRACT_KEY, filter_calls_and_puts

RISK_MEASURES = ("oi", "opt_vol", "spr", "be_dist", "iv_gap", "itm_prob")

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Compute the exact median of non-null ``value_col`` per group, as ``median_<value_col>``.

    Spark's built-in ``median`` holds all of a group's values in one task's memory; this uses a
    distributed sort and selects the middle rows. ``tie_breaker`` must be unique within a group.
    """
    non_null_df = df.select(*keys, value_col, tie_breaker).dropna(subset=[value_col])
    is_middle = F.abs(2 * col("pos") - col("group_n") - 1) <= 1
    middle_df = with_row_numbers(non_null_df, keys, [value_col, tie_breaker]).filter(
        is_middle
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias(f"median_{value_col}"))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in a single pass, returning one row per group, ``measure`` and ``pct``.

    ``estimate`` is one of the ``n`` non-null values, within ``rank_error * n`` ranks of the true
    quantile.
    """

    def summarize(measure: str) -> Column:
        probabilities = [percentile / 100 for percentile in percentiles]
        estimates = percentile_approx(measure, probabilities, round(1 / rank_error))
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("n"),
            lit(list(percentiles)).alias("pct"),
            estimates.alias("estimate"),
        )

    return (
        df.groupBy(*keys)
        .agg(array(*map(summarize, measures)).alias("summaries"))
        .select(*keys, inline("summaries"))
        .select(*keys, "measure", "n", inline(arrays_zip("pct", "estimate")))
        .select(*keys, "measure", "pct", "n", "estimate")
    )


def compute_monthly_return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate market-wide quantiles of daily returns per month, for calibrating spot shocks."""
    returns_with_month = returns.withColumn("month_start", trunc("dt", "month"))
    return approx_quantiles(
        returns_with_month, ["month_start"], ["ret"], percentiles, 0.0005
    ).drop("measure")


def compute_risk_measure_quantiles(
    measures_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the risk measures per option type, for calibrating flag thresholds."""
    return approx_quantiles(
        filter_calls_and_puts(measures_df), ["type"], RISK_MEASURES, percentiles, 0.001
    )


def estimate_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct contract and ticker counts per expiry, plus a grand total row.

    The total merges the per-expiry HyperLogLog sketches, so the quotes are scanned only once.
    """
    sketches = quotes.groupBy("exp").agg(
        count("*").alias("n_quotes"),
        hll_sketch_agg(xxhash64(*CONTRACT_KEY), _SKETCH_BITS).alias("contracts"),
        hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
    )
    total_df = sketches.agg(
        lit("all").alias("scope"),
        coalesce(F.sum("n_quotes"), lit(0)).alias("n_quotes"),
        hll_union_agg("contracts").alias("contracts"),
        hll_union_agg("tickers").alias("tickers"),
    )
    return (
        sketches.withColumn("scope", lit("expiry"))
        .unionByName(total_df, allowMissingColumns=True)
        .select(
            "scope",
            "exp",
            "n_quotes",
            hll_sketch_estimate("contracts").alias("est_contracts"),
            hll_sketch_estimate("tickers").alias("est_tickers"),
        )
    )


def stratified_sample(
    df: DataFrame, keys: Sequence[str], row_key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows per group (all, if fewer), and add the group size ``group_n``.

    Rows with the lowest hashes of the unique ``row_key`` are selected, so the sample doesn't depend
    on row order. Only rows below a hash cutoff are sorted. The cutoff is expected to keep
    ``2 * size + 200`` rows, and keeps fewer than ``size`` with probability below 1e-80.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_n"))
    row_hash = xxhash64(row_key, lit(seed))
    is_below_cutoff = (row_hash / 2.0**64 + 0.5) * col("group_n") <= 2 * size + 200
    candidates = lookup_join(df, group_sizes, keys, "inner").filter(is_below_cutoff)
    return top_n_per_group(candidates, keys, [row_hash, row_key], size).drop("pos")
