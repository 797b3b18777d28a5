"""DuckDB reference SQL for the queries in ``chain``."""

from strikelens.plans.formulas_sql import select_finite, fit_line, with_model_values
from strikelens.plans.prices_sql import LOG_RETURNS, ROLLING_VOLATILITY
from strikelens.plans.screen_sql import (
    QUOTES,
    with_market_state_sql,
    with_risk_scores_sql,
)

CURRENT_CHAIN = f"""
SELECT ticker, name, * EXCLUDE (ticker, name, loaded_at) FROM ({QUOTES})
QUALIFY row_number() OVER (PARTITION BY ticker, name ORDER BY quoted_at DESC, quote_id DESC) = 1"""
SCORED_CONTRACTS = with_risk_scores_sql(CURRENT_CHAIN)

_POSITIONS = f"""
SELECT ticker, type, k, t, s, rf, hist_vol, oi, bs AS base
FROM ({SCORED_CONTRACTS}) WHERE oi > 0 AND bs IS NOT NULL"""

_STRESS_TRIALS = f"""
SELECT *, s * spot_factor AS spot, hist_vol * vol_factor AS vol
FROM ({_POSITIONS}),
     (SELECT scenario, {select_finite("spot_factor", "vol_factor")} FROM stress_scenarios)"""
STRESS_GRID = f"""
SELECT ticker, scenario, count(*) AS n, sum(oi * base) AS base_value,
       sum(oi * bs) AS stressed_value, stressed_value - base_value AS pnl
FROM ({with_model_values(_STRESS_TRIALS, "spot", "vol")}) GROUP BY ticker, scenario"""

_DAILY_TRIALS = f"""
SELECT *, s * exp(ret) AS spot FROM ({_POSITIONS}) JOIN ({LOG_RETURNS}) USING (ticker)"""
VALUE_AT_RISK = f"""
SELECT ticker, n_contracts, n_days, min(loss) AS var95, avg(loss) AS es95, max(loss) AS worst_loss
FROM (
    SELECT ticker, count(*) AS n_contracts, sum(oi * (base - bs)) AS loss,
           count(*) OVER (PARTITION BY ticker) AS n_days
    FROM ({with_model_values(_DAILY_TRIALS, "spot")}) GROUP BY ticker, dt
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY loss DESC) <= ceil(n_days / 20)
) GROUP BY ALL"""

EXPIRY_EXPOSURE = f"""
SELECT ticker, exp, sum(if(type = 'call', oi, 0)) AS call_oi,
       sum(if(type = 'put', oi, 0)) AS put_oi, put_oi / nullif(call_oi, 0) AS put_call_ratio,
       sum(oi * delta) AS net_delta, sum(if(risk = 'avoid', oi, 0)) AS avoid_oi
FROM ({SCORED_CONTRACTS}) WHERE type IN ('call', 'put') AND exp IS NOT NULL AND oi > 0
GROUP BY ticker, exp"""

_LIVE_CONTRACTS = f"""
SELECT * FROM ({with_market_state_sql(CURRENT_CHAIN)})
WHERE type IN ('call', 'put') AND k > 0 AND s > 0 AND t > 0"""

PARITY_GAPS = f"""
WITH legs AS (
    SELECT *, ask - bid AS width FROM ({_LIVE_CONTRACTS}) WHERE 0 < bid AND bid <= ask
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY ticker, exp, k, type)
)
SELECT ticker, c.name AS call_name, p.name AS put_name, exp, k, c.mid AS call_mid, p.mid AS put_mid,
       c.mid - p.mid - (c.s - k * exp(-c.rf * c.t)) AS gap,
       if(abs(gap) > (c.width + p.width) / 2, 1, 0) AS beyond_spread
FROM legs AS c JOIN legs AS p USING (ticker, exp, k) WHERE c.type = 'call' AND p.type = 'put'"""

STRIKE_VIOLATIONS = f"""
WITH listed AS (SELECT * FROM ({CURRENT_CHAIN}) WHERE type IN ('call', 'put') AND k > 0)
SELECT ticker, own.name, type, exp, own.k, own.bid, min(rival.ask) AS best_ask,
       first(rival.name ORDER BY rival.ask, rival.name) AS best_name
FROM listed AS own JOIN listed AS rival USING (ticker, type, exp)
WHERE 0 < rival.ask AND rival.ask < own.bid AND if(type = 'call', rival.k < own.k, rival.k > own.k)
GROUP BY ALL"""

ATM_TERM_STRUCTURE = f"""
WITH strikes AS (
    SELECT ticker, exp, t, s, hist_vol, k, avg(iv) AS iv FROM ({_LIVE_CONTRACTS}) WHERE iv > 0 GROUP BY ALL
),
lo AS (FROM strikes WHERE k <= s QUALIFY k = max(k) OVER (PARTITION BY ticker, exp)),
hi AS (FROM strikes WHERE k >= s QUALIFY k = min(k) OVER (PARTITION BY ticker, exp))
SELECT ticker, exp, lo.t, lo.k AS k_lo, hi.k AS k_hi,
       if(lo.k = hi.k, lo.iv, lo.iv + (hi.iv - lo.iv) * (lo.s - lo.k) / (hi.k - lo.k)) AS atm_iv,
       atm_iv - lo.hist_vol AS iv_gap
FROM lo JOIN hi USING (ticker, exp)"""

SKEW_LINES = fit_line(QUOTES, "k", "iv", "ticker, type, exp")

SKEW_RESIDUALS = f"""
SELECT quote_id, intercept + slope * k AS pred, iv - pred AS resid
FROM ({QUOTES}) AS q LEFT JOIN ({SKEW_LINES}) AS fit
ON q.ticker = fit.ticker AND q.type IS NOT DISTINCT FROM fit.type
   AND q.exp IS NOT DISTINCT FROM fit.exp"""

_AS_OF_TRADE = f"""
SELECT q.*, dt, close, vol60, (exp - last_trade) / 365e0 AS t, 0.045e0 AS rf
FROM ({QUOTES}) AS q ASOF LEFT JOIN ({ROLLING_VOLATILITY}) AS r
ON q.ticker = r.ticker AND q.last_trade >= r.dt WHERE last_trade IS NOT NULL"""
LAST_TRADE_VALUES = f"""
SELECT quote_id, dt AS asof_dt, close AS asof_close, vol60 AS asof_vol, bs AS asof_bs,
       last_px - bs AS overpaid
FROM ({with_model_values(_AS_OF_TRADE, "close", "vol60")})"""
