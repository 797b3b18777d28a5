"""DuckDB reference SQL for the queries in ``volume``."""

from strikelens.plans.chain_sql import SCORED_CONTRACTS
from strikelens.plans.formulas_sql import parse_us_date
from strikelens.plans.prices_sql import (
    DAILY_BARS,
    LOG_RETURNS,
    MARKET_STATE,
    ROLLING_VOLATILITY,
)
from strikelens.plans.screen_sql import SCORED_QUOTES


def volume_series_sql(lines_sql: str) -> str:
    """Build SQL that aggregates ``lines_sql`` to daily volume with a moving average and spike flag."""
    return f"""
    SELECT *, if(tot_vol > 2 * ma20, 1, 0) AS weird_vol
    FROM (
        SELECT ticker, dt, sum(vol) AS tot_vol,
               avg(tot_vol) OVER (PARTITION BY ticker ORDER BY dt NULLS FIRST ROWS 19 PRECEDING)
                   AS ma20
        FROM ({lines_sql}) GROUP BY ticker, dt
    )"""


VOLUME_LINES = f"""
SELECT {parse_us_date("trade_date")} AS dt, options_class AS cls, underlying AS ticker,
       product_type AS prod, exchange AS exch, volume::DOUBLE AS vol
FROM exchange_volume"""

DAILY_VOLUME = f"""
SELECT ticker, dt, count(*) AS n_lines, sum(vol) AS tot_vol FROM ({VOLUME_LINES}) GROUP BY ALL"""

VOLUME_SERIES = volume_series_sql(VOLUME_LINES)
_SERIES_WITH_VALID_KEYS = (
    f"SELECT * FROM ({VOLUME_SERIES}) WHERE ticker IS NOT NULL AND dt IS NOT NULL"
)

SPIKE_DAYS = (
    f"SELECT ticker, dt, tot_vol, ma20 FROM ({VOLUME_SERIES}) WHERE weird_vol = 1"
)

TOP_VOLUME_DAYS = f"""
SELECT ticker, row_number() OVER (
           PARTITION BY ticker ORDER BY tot_vol DESC NULLS LAST, dt NULLS FIRST
       )::INT AS pos, dt, tot_vol, ma20, weird_vol
FROM ({VOLUME_SERIES}) QUALIFY pos <= 10"""

LATEST_VOLUME = f"""
SELECT ticker, dt AS vol_dt, tot_vol, ma20, weird_vol FROM ({VOLUME_SERIES})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY dt DESC NULLS LAST) = 1"""

SCORES_WITH_VOLUME = f"""
SELECT quote_id, ticker, name, type, k, mid, score, risk, vol_dt, tot_vol, ma20, weird_vol
FROM ({SCORED_QUOTES}) LEFT JOIN ({LATEST_VOLUME}) USING (ticker)"""

EXCHANGE_SHARES = f"""
SELECT *, CASE WHEN sum(tot_vol) OVER peers > 0 THEN tot_vol / sum(tot_vol) OVER peers END AS share
FROM (
    SELECT date_trunc('month', dt)::DATE AS month_start, prod, exch, sum(vol) AS tot_vol,
           count(DISTINCT ticker) AS n_tickers
    FROM ({VOLUME_LINES}) WHERE dt IS NOT NULL AND vol IS NOT NULL GROUP BY ALL
) WINDOW peers AS (PARTITION BY month_start, prod)"""

SPIKE_EPISODES = f"""
SELECT ticker, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n_days, sum(tot_vol) AS sum_vol,
       max(tot_vol) AS peak_vol, first(dt ORDER BY tot_vol DESC, dt) AS peak_dt
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dt)
              - row_number() OVER (PARTITION BY ticker, weird_vol ORDER BY dt) AS run
    FROM ({_SERIES_WITH_VALID_KEYS})
) WHERE weird_vol = 1 GROUP BY ticker, run"""

SPIKE_DAY_RETURNS = f"""
SELECT * EXCLUDE (later), CASE WHEN len(later) >= 5 THEN list_sum(later[:5]) END AS ret_next5
FROM (
    SELECT ticker, spike.dt, tot_vol, max(ret) FILTER (price.dt = spike.dt) AS ret,
           arg_max_null(vol20, price.dt) FILTER (price.dt < spike.dt) AS vol20_before,
           list(ret ORDER BY price.dt) FILTER (price.dt > spike.dt) AS later
    FROM ({_SERIES_WITH_VALID_KEYS}) AS spike LEFT JOIN ({ROLLING_VOLATILITY}) AS price USING (ticker)
    WHERE weird_vol = 1 GROUP BY ticker, spike.dt, tot_vol
)"""

DAILY_OVERVIEW = f"""
SELECT dt, count(weird_vol) AS n_traded, count(*) FILTER (weird_vol = 1) AS n_spikes,
       sum(tot_vol) AS tot_vol, count(ret) AS n_returns, avg(ret) AS avg_ret,
       median(vol20) AS median_vol20
FROM (({_SERIES_WITH_VALID_KEYS}) UNION ALL BY NAME ({ROLLING_VOLATILITY})) GROUP BY dt"""

TICKER_OVERVIEW = f"""
SELECT ticker, max(val_dt) AS val_dt, max(s) AS s, max(hist_vol) AS hist_vol,
       count(risk) AS n_contracts, count(*) FILTER (risk = 'caution') AS n_caution,
       count(*) FILTER (risk = 'avoid') AS n_avoid, avg(score) AS avg_score, max(vol_dt) AS vol_dt,
       max(weird_vol) AS weird_vol, count(spike) AS n_spike_days
FROM (
    SELECT ticker, val_dt, s, hist_vol FROM ({MARKET_STATE})
    UNION ALL BY NAME SELECT ticker, score, risk FROM ({SCORED_CONTRACTS})
    UNION ALL BY NAME SELECT ticker, vol_dt, weird_vol FROM ({LATEST_VOLUME})
    UNION ALL BY NAME SELECT ticker, 1 AS spike FROM ({SPIKE_DAYS})
) WHERE ticker IS NOT NULL GROUP BY ticker"""

ROW_COUNTS = f"""
SELECT 'prices' AS table_name, count(*) AS n FROM ({DAILY_BARS})
UNION ALL SELECT 'rets', count(*) FROM ({LOG_RETURNS})
UNION ALL SELECT 'chain', count(*) FROM option_quotes
UNION ALL SELECT 'daily', count(*) FROM ({VOLUME_SERIES})
UNION ALL SELECT 'opts', count(*) FROM ({SCORED_QUOTES})"""
