"""The seven risk flags, and the risk score and label derived from them.

All flag comparisons are strict, and a null input never sets a flag. Expired or unquoted contracts
therefore look safer than they are; ``operators.validation.find_quote_faults`` lists them.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from strikelens.functions.numbers import indicator
from strikelens.settings import STANDARD_RULES, RiskRules

FLAG_NAMES = ("f_spread", "f_oi", "f_vol", "f_be", "f_prob", "f_prem", "f_iv")


def risk_flags(rules: RiskRules = STANDARD_RULES) -> dict[str, Column]:
    """Return 0/1 flag expressions by name. Requires the valuation and risk measure columns."""
    conditions = {
        "f_spread": col("spr") > rules.max_spr,
        "f_oi": col("oi") < rules.min_oi,
        "f_vol": col("opt_vol") < rules.min_opt_vol,
        "f_be": col("be_dist") > rules.max_be_dist,
        "f_prob": col("itm_prob") < rules.min_itm_prob,
        "f_prem": col("prem") > rules.max_prem,
        "f_iv": col("iv") > col("hist_vol") * rules.max_iv_ratio,
    }
    return {name: indicator(condition) for name, condition in conditions.items()}


def risk_score(flags: Iterable[Column]) -> Column:
    """Return the number of flags that are set."""
    return reduce(operator.add, flags)


def risk_label(score: Column, rules: RiskRules = STANDARD_RULES) -> Column:
    """Map a score to ``avoid``, ``caution`` or ``review``, in descending order of risk."""
    return (
        when(score >= rules.avoid_from, "avoid")
        .when(score >= rules.caution_from, "caution")
        .otherwise("review")
    )
