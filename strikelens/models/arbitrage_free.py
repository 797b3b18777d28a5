"""Calibrate a smooth, arbitrage-free volatility surface for each ticker from all of its quotes.

Quotes are packed into blocks of bounded size. A chain that fits in one block is optimized within a
single task. Larger chains follow the same optimizer steps, with the per-block loss summed across
the cluster. In both cases the optimizer runs until convergence.
"""

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    exp,
    flatten,
    greatest,
    isnotnull,
    lit,
    log,
    pandas_udf,
    pmod,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from strikelens.functions.numbers import indicator
from strikelens.models import ssvi
from strikelens.models.ssvi import Search, constrain_parameters, misfit
from strikelens.operators.chain_shape import align_to_download_time
from strikelens.operators.diagnostics import with_solved_volatility
from strikelens.operators.joins import lookup_join
from strikelens.operators.projection import with_isolated_expressions
from strikelens.operators.valuation import with_valuations
from strikelens.workspace import (
    materialize,
    repartition_across_cores,
    materialize_parquet,
)

QUOTES_PER_BLOCK = 100_000

# Lower bound on a quote's implied volatility uncertainty, however tight its spread is.
_MIN_UNCERTAINTY = 0.003
_SEARCH_STATE_SCHEMA = """start array<double>, best array<double>, best_misfit array<double>,
    trial array<double>, damping double, converged boolean"""


def _with_moneyness(contracts: DataFrame) -> DataFrame:
    is_valid = (col("k") > 0) & (col("s") > 0) & (col("t") > 0)
    moneyness = log(col("k") / col("s")) - col("rf") * col("t")
    return contracts.withColumn("moneyness", when(is_valid, moneyness))


def _build_quote_blocks(contracts: DataFrame, block_size: int) -> DataFrame:
    """Pack two-sided ``quotes`` into blocks by ticker.

    Each row also has the ticker's number of ``blocks`` and geometric mean ``vol``. A quote's implied
    volatility is solved from its mid price, and its weight is derived from its bid-ask spread.
    """
    vol = col("solved_iv")
    years = col("t")
    moneyness = col("moneyness")
    d1 = 0.5 * vol * sqrt(years) - moneyness / (vol * sqrt(years))
    vega = col("s") * sqrt(years / (2 * np.pi)) * exp(-0.5 * d1 * d1)
    uncertainty = 0.5 * (col("ask") - col("bid")) / greatest(vega, lit(1e-9))
    weight = 1 / (uncertainty * uncertainty + _MIN_UNCERTAINTY**2)
    quotes = materialize(
        with_solved_volatility(
            _with_moneyness(contracts).where("0 < bid AND bid <= ask")
        )
        .dropna(subset=["solved_iv"])
        .select(
            "ticker", "name", vol, array(moneyness, years, vol, weight).alias("quote")
        )
    )
    chain_stats = quotes.groupBy("ticker").agg(
        ceil(count("*") / block_size).alias("blocks"), exp(avg(log(vol))).alias("vol")
    )
    bucketed_quotes = lookup_join(quotes, chain_stats, ["ticker"]).withColumn(
        "block", pmod(xxhash64("name"), col("blocks"))
    )
    return (
        repartition_across_cores(
            bucketed_quotes.drop("name", "solved_iv"), "ticker", "block"
        )
        .groupBy("ticker", "block", "blocks", "vol")
        .agg(flatten(sort_array(collect_list("quote"))).alias("quotes"))
    )


def _calibrate_in_task(blocks: DataFrame) -> DataFrame:
    def fit_chain(vol: float, quotes: np.ndarray) -> np.ndarray:
        search = Search.around(vol)
        while not search.converged:
            search = search.advanced(misfit(search.trial, quotes))
        return search.best

    @pandas_udf("array<double>")
    def fit_chains(vols: pd.Series, chains: pd.Series) -> pd.Series:
        return pd.Series(map(fit_chain, vols, chains))

    return blocks.select("ticker", fit_chains("vol", "quotes").alias("best"))


def _calibrate_distributed(blocks: DataFrame) -> DataFrame:
    @pandas_udf(_SEARCH_STATE_SCHEMA)
    def init_search(vols: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(Search.around, vols))

    @pandas_udf("array<double>")
    def compute_loss(trials: pd.Series, quotes: pd.Series) -> pd.Series:
        return pd.Series(map(misfit, trials, quotes))

    @pandas_udf(_SEARCH_STATE_SCHEMA)
    def step_search(searches: pd.DataFrame, losses: pd.Series) -> pd.DataFrame:
        states = map(Search._make, searches.itertuples(index=False))
        return pd.DataFrame(map(Search.advanced, states, losses))

    chains = blocks.select("ticker", "vol").distinct()
    searches = materialize_parquet(
        chains.select("ticker", init_search("vol").alias("search"))
    )
    while not (pending := searches.where("NOT search.converged")).isEmpty():
        block_loss = array_to_vector(compute_loss("trial", "quotes"))
        losses = (
            lookup_join(
                blocks, pending.select("ticker", "search.trial"), ["ticker"], "inner"
            )
            .groupBy("ticker")
            .agg(vector_to_array(Summarizer.sum(block_loss)).alias("misfit"))
        )
        updated = pending.join(losses, "ticker").select(
            "ticker", step_search("search", "misfit")
        )
        searches = materialize_parquet(
            searches.where("search.converged").union(updated)
        )
    return searches.select("ticker", "search.best")


def calibrate_surfaces(
    contracts: DataFrame, block_size: int = QUOTES_PER_BLOCK
) -> DataFrame:
    """Fit the SSVI surface ``parameters`` for each ticker that has two-sided quotes."""

    @pandas_udf("array<double>")
    def to_surface_parameters(unconstrained: pd.Series) -> pd.Series:
        return unconstrained.map(lambda params: np.array(constrain_parameters(params)))

    blocks = materialize(_build_quote_blocks(contracts, block_size))
    fitted = _calibrate_in_task(blocks.where("blocks = 1"))
    if not (large_chains := blocks.where("blocks > 1")).isEmpty():
        fitted = fitted.union(
            _calibrate_distributed(repartition_across_cores(large_chains))
        )
    return fitted.select("ticker", to_surface_parameters("best").alias("parameters"))


def revalue_on_surface(
    enriched_quotes: DataFrame, block_size: int = QUOTES_PER_BLOCK
) -> DataFrame:
    """Compute each contract's ``surface_iv``, ``surface_value`` and ``within_quote`` indicator.

    All three are null for expired contracts and for tickers with no spot price or no usable quotes.
    The surface is parameterized by moneyness, so each contract is valued at the spot price of its
    own download.
    """
    output_cols = ("ticker", "name", "type", "exp", "k", "bid", "ask")
    inputs = enriched_quotes.select(
        *output_cols, "quote_id", "quoted_at", "mid", "s", "t", "rf"
    )
    contracts = align_to_download_time(materialize(inputs))
    surfaces = calibrate_surfaces(contracts, block_size)
    joined = lookup_join(_with_moneyness(contracts), surfaces, ["ticker"])
    parameters = [col("parameters")[index] for index in range(ssvi.PARAMETER_COUNT)]
    theta = when(isnotnull("moneyness"), ssvi.total_variance(F, col("t"), parameters))
    vol = ssvi.surface_volatility(
        F, col("moneyness"), col("t"), col("theta"), parameters
    )
    surface_iv_df = with_isolated_expressions(joined, {"theta": theta}).withColumn(
        "surface_iv", vol
    )
    value = col("bs_surface")
    is_within_spread = value.between(col("bid"), col("ask"))
    return with_valuations(
        surface_iv_df, {"_surface": (col("s"), col("surface_iv"))}
    ).select(
        *output_cols,
        col("s").alias("implied_spot"),
        "surface_iv",
        # Rounding error can make the value of a far out-of-the-money option slightly negative.
        when(value < 0, 0.0).otherwise(value).alias("surface_value"),
        when(value.isNotNull() & isnotnull("mid"), indicator(is_within_spread)).alias(
            "within_quote"
        ),
    )
