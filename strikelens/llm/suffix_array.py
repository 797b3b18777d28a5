"""Distributed suffix array and longest common prefix (LCP) construction by prefix doubling.

After pass k, suffixes are ranked by their first 2^k symbols (Manber and Myers, 1993). Each suffix
stores its ``ranks`` from every pass that covered more of its symbols. These arrays sort in the same
order as the suffixes, and the number of ranks that two suffixes share bounds their LCP to within a
factor of two.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from strikelens.llm.staging import join_salted
from strikelens.operators.ordering import with_row_numbers
from strikelens.workspace import materialize_parquet


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of multiple sequences whose ``symbol`` values are non-negative integers.

    Each symbol has a unique position ``place``, and its sequence covers the range ``[start, end)``.
    ``salts`` is the number of salt buckets for a symbol's occurrences. The result adds ``slot``, the
    suffix's 1-based sort position, and ``lcp``, the length of its common prefix with the preceding
    suffix. Ties are broken by ``place``.
    """
    sorted_suffixes = with_row_numbers(_rank_suffixes(symbols), [], ["ranks", "place"])
    predecessors = sorted_suffixes.select(
        (col("pos") + 1).alias("pos"), struct("place", "end", "ranks").alias("other")
    )
    rank_matches = zip_with("ranks", "other.ranks", lambda left, right: left == right)
    lcp_lower_bound = F.pow(
        lit(2),
        zeroifnull(array_size(F.filter(rank_matches, lambda is_match: is_match))) - 1,
    )
    min_length = least(_suffix_length(), col("other.end") - col("other.place"))
    lcp_bounds = materialize_parquet(
        sorted_suffixes.join(predecessors, "pos", "left")
        .withColumn("known", lcp_lower_bound.cast("long"))
        .select(
            *symbols.columns,
            col("pos").alias("slot"),
            least("known", min_length).alias("lcp"),
            least(greatest(2 * col("known") - 1, lit(0)), min_length).alias("most"),
            (col("other.place") - col("place")).alias("shift"),
        )
    )
    resolved = materialize_parquet(
        _compute_lcp(lcp_bounds.filter("lcp < most"), symbols)
    )
    return lcp_bounds.filter("lcp = most").unionByName(resolved).drop("most", "shift")


def _suffix_length() -> Column:
    return col("end") - col("place")


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Add the ``ranks`` of each suffix. Fully ranked sequences are excluded from later passes."""
    symbol = col("symbol").cast("long")
    sequence_length = col("end") - col("start")
    initial = symbols.withColumns({"rank": symbol, "ranks": array(symbol)})
    finished = []
    active = _with_rank_ahead(initial.filter(sequence_length > 1), 1)
    prefix_length = 1
    max_length = symbols.agg(F.max(sequence_length)).first()[0] or 0
    while prefix_length < max_length:
        reranked = materialize_parquet(
            _with_rank_ahead(
                _rerank_by_rank_pairs(active, prefix_length), 2 * prefix_length
            )
        )
        prefix_length *= 2
        finished.append(reranked.filter(sequence_length <= prefix_length).drop("ahead"))
        active = reranked.filter(sequence_length > prefix_length)
    return reduce(
        DataFrame.unionByName, finished, initial.filter(sequence_length == 1)
    ).drop("rank")


def _with_rank_ahead(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add the rank of the suffix ``offset`` symbols ahead, or -1 (sorts first) past the end."""
    sequence_window = Window.partitionBy("end").orderBy("place")
    return suffixes.withColumn("ahead", lead("rank", offset, -1).over(sequence_window))


def _rerank_by_rank_pairs(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Rank the distinct (``rank``, ``ahead``) pairs. Ranks preserve order but are not dense."""
    pair_cols = ["rank", "ahead"]
    pair_ranks = (
        suffixes.select(*pair_cols, "salts")
        .distinct()
        .repartitionByRange(*pair_cols)
        .sortWithinPartitions(*pair_cols)
        .withColumn("renamed", monotonically_increasing_id())
    )
    extended_ranks = when(
        _suffix_length() > prefix_length, array_append("ranks", col("renamed"))
    )
    return (
        join_salted(suffixes, pair_ranks, pair_cols, "place")
        .withColumns(
            {"rank": col("renamed"), "ranks": extended_ranks.otherwise(col("ranks"))}
        )
        .drop("renamed")
    )


def _compute_lcp(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` of adjacent suffixes, given offset ``shift`` and bound ``most``.

    Consecutive positions with the same shift mismatch at the same symbol, so only the first of each
    run is compared. This takes at most n log n comparisons (Kärkkäinen, Manzini and Puglisi,
    "Permuted Longest-Common-Prefix Array", 2009).
    """
    position = col("place")
    shift_window = Window.partitionBy("end", "shift").orderBy("place")
    is_run_start = ~lag("place").over(shift_window).eqNullSafe(position - 1)
    runs = pairs.withColumn("is_head", is_run_start).withColumn(
        "head", F.max(when(col("is_head"), position)).over(shift_window)
    )
    offsets = explode(sequence(position + col("lcp"), position + col("most") - 1))
    left_symbols, right_symbols = (
        symbols.select(position.alias(name), col("symbol").alias(f"{name}_symbol"))
        for name in ("own", "other")
    )
    is_mismatch = col("own_symbol") != col("other_symbol")
    first_mismatches = (
        runs.filter("is_head")
        .select(
            "head",
            "shift",
            (position + col("most")).alias("limit"),
            offsets.alias("own"),
        )
        .join(left_symbols, "own")
        .join(right_symbols, col("other") == col("own") + col("shift"))
        .groupBy("head")
        .agg(
            F.min(when(is_mismatch, col("own")).otherwise(col("limit"))).alias(
                "parting"
            )
        )
    )
    resolved = runs.join(first_mismatches, "head").withColumn(
        "lcp", col("parting") - position
    )
    return resolved.select(*pairs.columns)
