"""DuckDB reference SQL for the jobs in ``runs`` that read from tables."""

from strikelens.plans import chain_sql, prices_sql, screen_sql, volume_sql
from strikelens.plans.ingest_sql import EXTRA_CELLS, TYPED_CONTRACTS
from strikelens.plans.screen_sql import (
    FLAG_COLUMNS,
    QUOTES,
    SCENARIO_COLUMNS,
    STRESSED_QUOTES,
    with_stress_scenarios_sql,
)

SCORED_SHEETS = f"""
SELECT source, row_no, ticker, name, type, exp, k, t, mid, bs, delta, itm_prob, bs_up10, bs_dn10,
       bs_vol_up, {FLAG_COLUMNS}, score, risk
FROM ({with_stress_scenarios_sql(TYPED_CONTRACTS, "source, row_no")})"""

SHEETS_WITH_EXTRAS = f"""
SELECT source, row_no, ticker, name, chg, pct_chg, score, risk,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS extra_names,
       coalesce(list(cell ORDER BY title) FILTER (title IS NOT NULL), []) AS extra_values
FROM ({with_stress_scenarios_sql(TYPED_CONTRACTS, "source, row_no")})
LEFT JOIN ({EXTRA_CELLS}) USING (source, row_no) GROUP BY ALL"""

SCORED_EXPORT = f"""
SELECT quote_id, ticker, name, type, exp, k, last_trade, last_px, bid, ask, chg, pct_chg, opt_vol,
       oi, iv, val_dt, t, s, rf, hist_vol, mid, bs, delta, itm_prob, be, be_dist, {SCENARIO_COLUMNS}, spr,
       prem, iv_gap, {FLAG_COLUMNS}, score, risk
FROM ({STRESSED_QUOTES})"""

SAFER_ALTERNATIVES = f"""
WITH labelled AS ({chain_sql.SCORED_CONTRACTS}), candidates AS (
    FROM labelled ANTI JOIN ({screen_sql.QUOTE_VALIDATION_ERRORS}) USING (quote_id) WHERE risk = 'review'
)
SELECT own.ticker, own.name, own.score, own.risk, alt.name AS alt_name, alt.exp AS alt_exp,
       alt.k AS alt_k, alt.score AS alt_score, alt.mid - own.mid AS extra_cost
FROM labelled AS own LEFT JOIN candidates AS alt
    ON alt.ticker = own.ticker AND alt.type = own.type
    AND alt.exp >= if(own.k IS NULL, NULL, own.exp)
WHERE own.risk != 'review'
QUALIFY 1 = row_number() OVER (
    PARTITION BY own.ticker, own.name ORDER BY alt.exp, abs(alt.k - own.k), alt.score, alt.name
)"""

PARTITION_SUMMARY = f"""
SELECT nullif(type, '') AS type, exp, count(*) AS n, count(DISTINCT ticker) AS n_tickers,
       sum(oi) AS tot_oi
FROM ({QUOTES}) GROUP BY ALL"""

CHART_DATASETS = {
    "rolling_volatility": prices_sql.ROLLING_VOLATILITY,
    "return_histogram": prices_sql.RETURN_HISTOGRAM,
    "market_vs_model": screen_sql.MARKET_VS_MODEL,
    "iv_by_strike": screen_sql.IV_BY_STRIKE,
    "risk_counts": screen_sql.RISK_COUNTS,
    "option_report": screen_sql.OPTION_REPORT,
    "volume_series": volume_sql.VOLUME_SERIES,
}
CHART_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
    FROM ({dataset_sql})"""
    for name, dataset_sql in CHART_DATASETS.items()
)
