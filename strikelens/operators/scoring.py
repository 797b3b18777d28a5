"""Risk scoring: compute risk measures, flags and a label for each valued contract."""

from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from strikelens.functions import measures
from strikelens.functions.black_scholes import payoff_sign
from strikelens.functions.flags import FLAG_NAMES, risk_flags, risk_label, risk_score
from strikelens.functions.numbers import finite_or_null
from strikelens.operators.joins import cross_join_settings
from strikelens.operators.valuation import attach_market_state, with_model_value
from strikelens.settings import (
    RISK_FREE_RATE,
    STANDARD_RULES,
    VOLATILITY_WINDOWS,
    RiskRules,
)


def with_risk_measures(valued_df: DataFrame) -> DataFrame:
    """Add break-even ``be``, its distance ``be_dist``, spread ``spr``, ``prem`` and ``iv_gap``."""
    sign = payoff_sign(col("type"))
    mid = col("mid")
    break_even = measures.break_even(sign, col("k"), mid)
    return valued_df.withColumns(
        {
            "be": break_even,
            "be_dist": measures.break_even_distance(sign, break_even, col("s")),
            "spr": measures.relative_spread(col("bid"), col("ask"), mid),
            "prem": measures.model_premium(mid, col("bs")),
            "iv_gap": measures.iv_gap(col("iv"), col("hist_vol")),
        }
    )


def with_risk_labels(
    measures_df: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Add the seven flags, their sum ``score`` and the label ``risk``, all non-null."""
    return (
        measures_df.withColumns(risk_flags(rules))
        .withColumn("score", risk_score(map(col, FLAG_NAMES)))
        .withColumn("risk", risk_label(col("score"), rules))
    )


def score_attached(attached: DataFrame, rules: RiskRules = STANDARD_RULES) -> DataFrame:
    """Add model values, risk measures and labels to contracts with market state attached."""
    return with_risk_labels(with_risk_measures(with_model_value(attached)), rules)


def score_chain(
    contracts: DataFrame,
    market: DataFrame,
    rules: RiskRules = STANDARD_RULES,
    rate: float = RISK_FREE_RATE,
) -> DataFrame:
    """Score cleaned contracts. Incomplete rows are kept and scored on their available inputs."""
    return score_attached(attach_market_state(contracts, market, rate), rules)


def compare_rule_sets(scored_df: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count labels per rule set and ticker, and how many differ from the existing ``risk``.

    Contracts are valued once; only the threshold comparisons are repeated for each rule set. A
    non-finite threshold never triggers a flag.
    """
    rule_fields = [rule_field.name for rule_field in fields(RiskRules)]
    rules = RiskRules(**{name: col(name) for name in rule_fields})
    rule_sets = rule_sets.withColumns(
        {name: finite_or_null(col(name).cast("double")) for name in rule_fields}
    )
    joined_df = cross_join_settings(
        scored_df.withColumnRenamed("risk", "standard_risk"), rule_sets
    )
    risk = col("risk")
    return (
        with_risk_labels(joined_df, rules)
        .groupBy("rule_set", "ticker")
        .agg(
            count_if(risk == "review").alias("n_review"),
            count_if(risk == "caution").alias("n_caution"),
            count_if(risk == "avoid").alias("n_avoid"),
            count_if(risk != col("standard_risk")).alias("n_changed"),
        )
    )


def score_by_volatility_window(contracts: DataFrame, market: DataFrame) -> DataFrame:
    """Score the contracts, and add ``bs20``, ``risk20``, ``bs60`` and ``risk60``.

    These are the model value and risk label using ``vol20`` or ``vol60`` instead of ``hist_vol``.
    """
    vol_cols = [f"vol{window}" for window in VOLATILITY_WINDOWS]
    attached = attach_market_state(contracts, market, also=vol_cols)
    df = attached.withColumnRenamed("hist_vol", "whole_history_vol")
    for window in VOLATILITY_WINDOWS:
        df = score_attached(df.withColumn("hist_vol", col(f"vol{window}"))).select(
            *df.columns,
            col("bs").alias(f"bs{window}"),
            col("risk").alias(f"risk{window}"),
        )
    return score_attached(df.withColumnRenamed("whole_history_vol", "hist_vol"))
