"""Find the nearest contract that passes the risk screen for each flagged contract.

One underlying may hold a third of all contracts, so a self-join is avoided. The target expiry is
chosen from the distinct expiries. Flagged contracts are then unioned with that expiry's candidates
and sorted by strike, and a scan in each direction finds the adjacent candidates below and above.
"""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)

from strikelens.operators.joins import lookup_join
from strikelens.operators.ordering import with_running_extreme
from strikelens.operators.quotes import CONTRACT_KEY
from strikelens.operators.validation import is_valid_quote
from strikelens.workspace import materialize

_SIDE_KEY = ("ticker", "type")
_LADDER_KEY = (*_SIDE_KEY, "alt_exp")
_FLAGGED_COLUMNS = (*CONTRACT_KEY, "score", "risk", "mid", "alt_exp")


def find_safer_alternatives(scored: DataFrame) -> DataFrame:
    """Return one row per ``caution`` or ``avoid`` contract, with its best alternative.

    ``scored`` must have one row per contract. Candidates have the same ticker and type, expire no
    sooner, are labelled ``review`` and have a valid quote, which excludes contracts that are
    unflagged only because data is missing. They are ranked by earliest expiry, then nearest strike,
    lowest score and name. ``extra_cost`` is the difference in mid price. The ``alt_`` columns are
    null if there is no candidate, or the contract has no type, expiry or strike.
    """
    is_candidate = ((col("risk") == "review") & is_valid_quote()).alias("passes")
    contracts = materialize(
        scored.select(
            *CONTRACT_KEY, "type", "exp", "k", "mid", "score", "risk", is_candidate
        )
    )
    candidates = (
        contracts.filter("passes")
        .groupBy(*_SIDE_KEY, col("exp").alias("alt_exp"), "k")
        .agg(F.min(struct("k", "score", "name", "mid")).alias("rung"))
    )
    flagged = contracts.filter(col("risk") != "review")
    flagged = lookup_join(flagged, _find_next_expiries(contracts), [*_SIDE_KEY, "exp"])
    is_matchable = isnotnull("alt_exp") & isnotnull("k")
    unmatched = flagged.filter(~is_matchable).select(*_FLAGGED_COLUMNS).drop("alt_exp")
    matched = _with_best_candidate(flagged.filter(is_matchable), candidates)
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *CONTRACT_KEY,
        "score",
        "risk",
        col("best.name").alias("alt_name"),
        "alt_exp",
        col("best.k").alias("alt_k"),
        col("best.score").alias("alt_score"),
        (col("best.mid") - col("mid")).alias("extra_cost"),
    )


def _find_next_expiries(contracts: DataFrame) -> DataFrame:
    """Find ``alt_exp``, the first expiry on or after ``exp`` with a candidate, per ticker and type."""
    expiry_desc_window = Window.partitionBy(*_SIDE_KEY).orderBy(desc("exp"))
    expiries = contracts.dropna(subset=["exp"]).groupBy(*_SIDE_KEY, "exp")
    return expiries.agg(bool_or("passes").alias("passes")).select(
        *_SIDE_KEY,
        "exp",
        F.min(when(col("passes"), col("exp")))
        .over(expiry_desc_window)
        .alias("alt_exp"),
    )


def _with_best_candidate(flagged: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``best`` candidate in each flagged contract's target expiry.

    This is one of the two adjacent candidates, unless the strike is so extreme that the distances
    to several candidates round to the same value. Only those contracts fall back to a join against
    all candidates in the expiry.
    """
    scanned = materialize(
        _with_adjacent_candidates(
            flagged.unionByName(candidates, allowMissingColumns=True)
        )
    )
    min_step = F.min(col("k") - col("below.k")).alias("finest_step")
    strike_steps = scanned.filter(isnotnull("rung")).groupBy(*_LADDER_KEY).agg(min_step)
    nearest = least(
        _candidate_sort_key(col("below")), _candidate_sort_key(col("above"))
    )
    matched = lookup_join(
        scanned.filter(isnull("rung")), strike_steps, _LADDER_KEY
    ).withColumn("best", nearest)
    rounding_error = 2 * sys.float_info.epsilon * col("best.distance")
    needs_fallback = (rounding_error >= col("finest_step")).eqNullSafe(True)
    fallback_matches = (
        matched.filter(needs_fallback)
        .drop("rung")
        .join(candidates.drop("k"), list(_LADDER_KEY))
        .groupBy(*_FLAGGED_COLUMNS)
        .agg(F.min(_candidate_sort_key(col("rung"))).alias("best"))
    )
    return (
        matched.filter(~needs_fallback)
        .select(*_FLAGGED_COLUMNS, "best")
        .union(fallback_matches)
    )


def _with_adjacent_candidates(contracts: DataFrame) -> DataFrame:
    """Add the nearest candidates by strike: ``below`` (or at the same strike) and ``above``."""
    candidate = col("rung")
    ascending = ["k", isnull(candidate)]
    descending = [desc("k"), isnotnull(candidate)]
    contracts = with_running_extreme(
        contracts, _LADDER_KEY, ascending, {"below": candidate}, greatest=True
    )
    return with_running_extreme(
        contracts, _LADDER_KEY, descending, {"above": candidate}, greatest=False
    )


def _candidate_sort_key(candidate: Column) -> Column:
    """Build a sort key of distance from strike ``k``, score and name; null if there is no candidate."""
    distance = F.abs(candidate["k"] - col("k")).alias("distance")
    fields = (candidate[name].alias(name) for name in ("score", "name", "k", "mid"))
    return when(candidate.isNotNull(), struct(distance, *fields))
