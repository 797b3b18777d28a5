"""DuckDB reference SQL for the final output of the jobs in ``streams``, over the full input."""

from strikelens.plans.prices_sql import DAILY_BARS, MARKET_STATE
from strikelens.plans.screen_sql import QUOTES, SCORED_QUOTES
from strikelens.plans.volume_sql import DAILY_VOLUME, SPIKE_DAYS, VOLUME_LINES

DISTINCT_VOLUME_TOTALS = f"""
SELECT ticker, dt, count(*) AS n_lines, sum(vol) AS tot_vol
FROM (SELECT DISTINCT * FROM ({VOLUME_LINES})) WHERE ticker IS NOT NULL AND dt IS NOT NULL
GROUP BY ALL"""

SPIKE_ALERTS = SPIKE_DAYS

LIVE_MARKET_STATE = f"SELECT ticker, val_dt, s, n, hist_vol FROM ({MARKET_STATE})"

STREAMED_SCORES = (
    f"SELECT quote_id, ticker, name, mid, bs, score, risk FROM ({SCORED_QUOTES})"
)

QUOTE_WINDOWS = f"""
SELECT ticker, to_timestamp(floor(epoch(quoted_at) / 900) * 900) AS window_start, count(*) AS n,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(quoted_at) > 900e6) AS n_late,
       count(*) FILTER (spr > 0.3e0) AS n_wide, avg(spr) AS avg_spr
FROM (
    SELECT *, (bid + ask) / 2 AS mid, CASE WHEN mid > 0 THEN (ask - bid) / mid END AS spr
    FROM ({QUOTES})
) GROUP BY ALL"""

RISK_CHANGES = f"""
SELECT quote_id, ticker, name, lag(quote_id) OVER in_order AS prev_quote_id,
       lag(risk) OVER in_order AS prev_risk, risk
FROM ({SCORED_QUOTES}) WINDOW in_order AS (PARTITION BY ticker, name ORDER BY quoted_at, quote_id)
QUALIFY risk <> prev_risk"""

OPTION_TO_STOCK_VOLUME = f"""
SELECT ticker, dt, close, stk_vol, tot_vol,
       CASE WHEN stk_vol > 0 THEN tot_vol / stk_vol END AS opt_to_stock
FROM ({DAILY_BARS}) JOIN ({DAILY_VOLUME}) USING (ticker, dt)"""
