"""DuckDB reference SQL for the queries in ``screen``."""

from strikelens.plans.formulas_sql import select_finite, with_model_values
from strikelens.plans.prices_sql import MARKET_STATE, ROLLING_VOLATILITY


def with_market_state_sql(contracts_sql: str, market_sql: str = MARKET_STATE) -> str:
    """Build SQL that left joins ``contracts_sql`` to the market state on ticker."""
    return f"""
    SELECT contracts.*, val_dt, s, 0.045e0 AS rf, hist_vol, (exp - val_dt) / 365e0 AS t,
           (bid + ask) / 2 AS mid
    FROM ({contracts_sql}) AS contracts LEFT JOIN ({market_sql}) USING (ticker)"""


def with_risk_scores_sql(contracts_sql: str, market_sql: str = MARKET_STATE) -> str:
    """Build SQL that adds model values, risk measures, scores and labels to ``contracts_sql``."""
    return f"""
    SELECT *, f_spread + f_oi + f_vol + f_be + f_prob + f_prem + f_iv AS score,
           if(score >= 5, 'avoid', if(score >= 3, 'caution', 'review')) AS risk
    FROM (
        SELECT *,
               CASE type WHEN 'call' THEN k + mid WHEN 'put' THEN k - mid END AS be,
               if(type = 'call', be - s, s - be) / nullif(s, 0) AS be_dist,
               CASE WHEN mid > 0 THEN (ask - bid) / mid END AS spr,
               CASE WHEN bs > 0 THEN (mid - bs) / bs END AS prem,
               iv - hist_vol AS iv_gap,
               if(spr > 0.3e0, 1, 0) AS f_spread, if(oi < 25, 1, 0) AS f_oi,
               if(opt_vol < 10, 1, 0) AS f_vol, if(be_dist > 0.15e0, 1, 0) AS f_be,
               if(itm_prob < 0.25e0, 1, 0) AS f_prob, if(prem > 0.5e0, 1, 0) AS f_prem,
               if(iv > hist_vol * 1.3e0, 1, 0) AS f_iv
        FROM ({with_model_values(with_market_state_sql(contracts_sql, market_sql))})
    )"""


def with_stress_scenarios_sql(contracts_sql: str, join_key: str) -> str:
    """Build SQL that scores ``contracts_sql`` and adds stress scenarios.

    ``join_key`` must uniquely identify each row.
    """
    inputs_sql = "SELECT * EXCLUDE (d1, d2, bs, delta, itm_prob) FROM shocked"
    return f"""
    WITH shocked AS (
        SELECT *, s * 1.1e0 AS s_up10, s * 0.9e0 AS s_dn10, hist_vol * 1.25e0 AS vol_up25
        FROM ({with_risk_scores_sql(contracts_sql)})
    )
    SELECT *, CASE WHEN mid > 0 THEN (bs_up10 - mid) / mid END AS up10_ret,
           CASE WHEN mid > 0 THEN (bs_dn10 - mid) / mid END AS dn10_ret
    FROM shocked
    JOIN (SELECT {join_key}, bs AS bs_up10 FROM ({with_model_values(inputs_sql, spot="s_up10")})) USING ({join_key})
    JOIN (SELECT {join_key}, bs AS bs_dn10 FROM ({with_model_values(inputs_sql, spot="s_dn10")})) USING ({join_key})
    JOIN (SELECT {join_key}, bs AS bs_vol_up FROM ({with_model_values(inputs_sql, vol="vol_up25")})) USING ({join_key})"""


FLAG_COLUMNS = "f_spread, f_oi, f_vol, f_be, f_prob, f_prem, f_iv"
SCENARIO_COLUMNS = (
    "s_up10, s_dn10, vol_up25, bs_up10, bs_dn10, bs_vol_up, up10_ret, dn10_ret"
)
_TOP_RISK_COLUMNS = """
quote_id, name, type, k, mid, bs, iv, spr, oi, opt_vol, be_dist, itm_prob, score, risk"""

QUOTES = f"""
SELECT * REPLACE ({select_finite("k", "last_px", "bid", "ask", "chg", "pct_chg", "opt_vol", "oi", "iv")})
FROM option_quotes"""
QUOTES_WITH_MARKET_STATE = with_market_state_sql(QUOTES)
SCORED_QUOTES = with_risk_scores_sql(QUOTES)
STRESSED_QUOTES = with_stress_scenarios_sql(QUOTES, "quote_id")

QUOTE_MARKET_STATE = f"""
SELECT quote_id, ticker, val_dt, s, rf, hist_vol, t, mid FROM ({QUOTES_WITH_MARKET_STATE})"""

MODEL_VALUES = f"SELECT quote_id, d1, d2, bs, delta, itm_prob FROM ({SCORED_QUOTES})"

SCENARIO_PRICES = f"SELECT quote_id, {SCENARIO_COLUMNS} FROM ({STRESSED_QUOTES})"

RISK_MEASURES = (
    f"SELECT quote_id, be, be_dist, spr, prem, iv_gap FROM ({SCORED_QUOTES})"
)

RISK_SCORES = (
    f"SELECT quote_id, ticker, name, {FLAG_COLUMNS}, score, risk FROM ({SCORED_QUOTES})"
)

DISTINCT_TYPES = "SELECT DISTINCT ticker, type FROM option_quotes"

COUNT_BY_TYPE = "SELECT ticker, type, count(*) AS n FROM option_quotes GROUP BY ALL"

CHAIN_SUMMARY = f"""
SELECT ticker, type, count(*) AS n, avg(k) AS avg_strike, avg(bid) AS avg_bid, avg(ask) AS avg_ask,
       avg(iv) AS avg_iv, avg(oi) AS avg_oi
FROM ({QUOTES}) GROUP BY ALL"""

RISK_COUNTS = f"""
SELECT ticker, type, risk, type || ' - ' || risk AS label, count(*) AS n
FROM ({SCORED_QUOTES}) GROUP BY ALL"""

RISK_AVERAGES = f"""
SELECT ticker, type, count(*) AS n, avg(score) AS avg_score, avg(spr) AS avg_spread,
       avg(iv) AS avg_iv, avg(be_dist) AS avg_be_dist, avg(itm_prob) AS avg_itm_prob
FROM ({SCORED_QUOTES}) GROUP BY ALL"""

RISK_SUMMARY = f"""
SELECT ticker, type, risk, count(*) AS n,
       round(avg(score)::DECIMAL(38, 12), 2)::DOUBLE AS avg_score,
       round(avg(spr)::DECIMAL(38, 12), 3)::DOUBLE AS avg_spread,
       round(avg(itm_prob)::DECIMAL(38, 12), 3)::DOUBLE AS avg_itm_prob
FROM ({SCORED_QUOTES}) GROUP BY ALL"""

TOP_RISK_BY_TICKER = f"""
SELECT ticker, row_number() OVER (
           PARTITION BY ticker ORDER BY score DESC, spr DESC NULLS LAST, name, quote_id
       )::INT AS pos, {_TOP_RISK_COLUMNS}
FROM ({SCORED_QUOTES}) QUALIFY pos <= 30"""

TOP_RISK = f"""
SELECT row_number() OVER (
           ORDER BY score DESC, spr DESC NULLS LAST, ticker, name, quote_id
       )::INT AS pos, ticker, {_TOP_RISK_COLUMNS}
FROM ({SCORED_QUOTES}) QUALIFY pos <= 10"""

OPTION_REPORT = f"""
SELECT quote_id, ticker, type, k, mid, bs, iv, risk, spr, score, be_dist, itm_prob, up10_ret,
       dn10_ret
FROM ({STRESSED_QUOTES})"""

MARKET_VS_MODEL = f"""
SELECT quote_id, ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY k NULLS LAST, quote_id) AS pos, k, mid, bs
FROM ({SCORED_QUOTES}) WHERE type = 'call'"""

IV_BY_STRIKE = (
    f"SELECT quote_id, ticker, type, k, iv, hist_vol FROM ({QUOTES_WITH_MARKET_STATE})"
)

BREAK_EVEN_VS_ITM = (
    f"SELECT quote_id, ticker, type, risk, be_dist, itm_prob FROM ({SCORED_QUOTES})"
)

REPLICATED_SCORES = f"""
SELECT quote_id, unnest(range(10)) AS dup, ticker, name, score, risk FROM ({SCORED_QUOTES})"""

FLAG_COMBINATIONS = f"""
SELECT *, n / sum(n) OVER (PARTITION BY type) AS share
FROM (
    SELECT type, concat({FLAG_COLUMNS}) AS flags, score, count(*) AS n, count(DISTINCT ticker) AS n_tickers
    FROM ({SCORED_QUOTES}) GROUP BY ALL
)"""

_RULE_THRESHOLDS = select_finite(
    "max_spr",
    "min_oi",
    "min_opt_vol",
    "max_be_dist",
    "min_itm_prob",
    "max_prem",
    "max_iv_ratio",
)
RULE_SET_COMPARISON = f"""
SELECT rule_set, ticker, count(*) FILTER (label = 'review') AS n_review,
       count(*) FILTER (label = 'caution') AS n_caution,
       count(*) FILTER (label = 'avoid') AS n_avoid, count(*) FILTER (label <> risk) AS n_changed
FROM (
    SELECT rule_set, ticker, risk,
           if(spr > max_spr, 1, 0) + if(oi < min_oi, 1, 0) + if(opt_vol < min_opt_vol, 1, 0)
           + if(be_dist > max_be_dist, 1, 0) + if(itm_prob < min_itm_prob, 1, 0)
           + if(prem > max_prem, 1, 0) + if(iv > hist_vol * max_iv_ratio, 1, 0) AS raised,
           if(raised >= avoid_from, 'avoid', if(raised >= caution_from, 'caution', 'review'))
               AS label
    FROM ({SCORED_QUOTES}), (SELECT * REPLACE ({_RULE_THRESHOLDS}) FROM rule_sets)
) GROUP BY ALL"""


def _scores_for_window_sql(window_size: int) -> str:
    market_sql = f"""
    SELECT ticker, val_dt, s, arg_max_null(vol{window_size}, dt) AS hist_vol
    FROM ({MARKET_STATE}) LEFT JOIN ({ROLLING_VOLATILITY}) USING (ticker) GROUP BY ALL"""
    return f"SELECT quote_id, bs AS bs{window_size}, risk AS risk{window_size} FROM ({with_risk_scores_sql(QUOTES, market_sql)})"


VOLATILITY_WINDOW_LABELS = f"""
SELECT * FROM (SELECT quote_id, risk FROM ({SCORED_QUOTES}))
JOIN ({_scores_for_window_sql(20)}) USING (quote_id) JOIN ({_scores_for_window_sql(60)}) USING (quote_id)"""

QUOTE_VALIDATION_ERRORS = f"""
SELECT quote_id, reason, ticker
FROM (
    UNPIVOT (
        SELECT quote_id, ticker,
               type IS NULL OR type NOT IN ('call', 'put') AS bad_type,
               k IS NULL OR k <= 0 AS bad_strike,
               exp IS NULL AS no_expiry,
               exp <= val_dt AS expired,
               NOT coalesce(s > 0 AND hist_vol > 0, false) AS no_market,
               mid IS NULL OR bid < 0 OR ask < 0 OR (bid = 0 AND ask = 0) AS no_quote,
               bid > ask AS crossed,
               iv IS NULL OR iv <= 0 AS no_iv,
               oi IS NULL OR opt_vol IS NULL AS no_liquidity
        FROM ({QUOTES_WITH_MARKET_STATE})
    ) ON COLUMNS(* EXCLUDE (quote_id, ticker)) INTO NAME reason VALUE broken
) WHERE broken"""
