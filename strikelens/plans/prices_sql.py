"""DuckDB reference SQL for the queries in ``prices``."""

from strikelens.plans.formulas_sql import select_finite, fit_line, with_model_values

DAILY_BARS = f"""
SELECT ticker, dt, bar_id, {select_finite("open", "high", "low", "close", "adj", "stk_vol")}
FROM price_bars WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY loaded_at DESC, bar_id DESC) = 1"""

PREVIOUS_CLOSE = f"""
SELECT ticker, dt, close, lag(close) OVER (PARTITION BY ticker ORDER BY dt) AS prev
FROM ({DAILY_BARS})"""

LOG_RETURNS = f"""
SELECT *, ln(close / prev) AS ret FROM ({PREVIOUS_CLOSE}) WHERE sign(close) * sign(prev) > 0"""

MARKET_STATE = f"""
SELECT ticker, val_dt, s, 0.045e0 AS rf, count(ret) AS n, min(dt) AS start_dt, max(dt) AS end_dt,
       avg(ret) AS avg_ret, stddev_samp(ret) AS day_vol, day_vol * sqrt(252) AS hist_vol
FROM (
    SELECT ticker, max(dt) AS val_dt, arg_max_null(close, dt) AS s
    FROM ({DAILY_BARS}) GROUP BY ticker
) LEFT JOIN ({LOG_RETURNS}) USING (ticker)
GROUP BY ticker, val_dt, s"""

ROLLING_VOLATILITY = f"""
SELECT ticker, dt, close, ret,
       stddev_samp(ret) OVER (by_day ROWS 19 PRECEDING) * sqrt(252) AS vol20,
       stddev_samp(ret) OVER (by_day ROWS 59 PRECEDING) * sqrt(252) AS vol60
FROM ({LOG_RETURNS}) WINDOW by_day AS (PARTITION BY ticker ORDER BY dt)"""

RETURN_HISTOGRAM = f"""
WITH rets AS ({LOG_RETURNS}),
spans AS (
    SELECT ticker, if(min(ret) = max(ret), 0.5e0, 0) AS margin, min(ret) - margin AS lowest,
           (max(ret) + margin - lowest) / 35 AS width
    FROM rets GROUP BY ticker
),
bins AS (
    SELECT ticker, bin, lowest + (bin - 1) * width AS lo, lowest + bin * width AS hi
    FROM (SELECT *, unnest(range(1, 36))::INT AS bin FROM spans)
)
SELECT ticker, bin, lo, hi, count(*) FILTER (lo <= ret AND (ret < hi OR bin = 35)) AS n
FROM bins JOIN rets USING (ticker) GROUP BY ALL"""

PRICE_SUMMARY = f"""
SELECT ticker, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n,
       round(avg(close)::DECIMAL(38, 12), 2)::DOUBLE AS avg_close,
       round(min(close)::DECIMAL(38, 12), 2)::DOUBLE AS min_close,
       round(max(close)::DECIMAL(38, 12), 2)::DOUBLE AS max_close
FROM ({DAILY_BARS}) GROUP BY ticker"""

BAR_FAULT_COUNTS = f"""
SELECT ticker, n_rows, n_undated, n_rows - n_undated - count(dt) AS n_superseded,
       count(dt) AS n_bars,
       count(dt) FILTER (close IS NULL OR close <= 0) AS n_bad_close,
       count(dt) FILTER (
           high < low OR open > high OR open < low OR close > high OR close < low
       ) AS n_bad_range,
       count(dt) FILTER (stk_vol IS NULL OR stk_vol < 0) AS n_bad_volume
FROM (
    SELECT ticker, count(*) AS n_rows, count(*) - count(dt) AS n_undated
    FROM price_bars GROUP BY ticker
) LEFT JOIN ({DAILY_BARS}) USING (ticker)
GROUP BY ticker, n_rows, n_undated"""

HISTORY_GAPS = """
WITH present AS (SELECT DISTINCT ticker, dt FROM price_bars WHERE dt IS NOT NULL),
steps AS (
    SELECT ticker, dt AS last_dt, lead(dt) OVER (PARTITION BY ticker ORDER BY dt) AS next_dt
    FROM present
)
SELECT ticker, last_dt, next_dt, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT dt FROM present) ON last_dt < dt AND dt < next_dt GROUP BY ALL"""

_WITH_MARKET_RETURN = (
    f"SELECT *, avg(ret) OVER (PARTITION BY dt) AS market_ret FROM ({LOG_RETURNS})"
)
MARKET_BETA = f"""
SELECT ticker, n, slope AS beta, intercept AS alpha, r2
FROM ({fit_line(_WITH_MARKET_RETURN, "market_ret", "ret", "ticker")})"""

_TRIAL_CALLS = f"""
SELECT *, unnest([90, 95, 100, 105, 110]) AS strike_pct,
       close * unnest([0.9e0, 0.95e0, 1e0, 1.05e0, 1.1e0]) AS k, 'call' AS type, 0.045e0 AS rf
FROM (
    SELECT close, vol60, lead(close, 20) OVER by_day AS end_close,
           (lead(dt, 20) OVER by_day - dt) / 365e0 AS t
    FROM ({ROLLING_VOLATILITY}) WINDOW by_day AS (PARTITION BY ticker ORDER BY dt)
) WHERE close > 0 AND vol60 > 0 AND t IS NOT NULL"""
ITM_BACKTEST = f"""
SELECT strike_pct, least(floor(10 * itm_prob), 9)::INT AS bucket, count(*) AS n,
       count(*) FILTER (end_close > k) AS n_hits, avg(itm_prob) AS avg_prob
FROM ({with_model_values(_TRIAL_CALLS, "close", "vol60")}) GROUP BY ALL"""

_HEDGE_DAYS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dt) AS place
    FROM ({ROLLING_VOLATILITY})
)
SELECT sale.ticker, sale.dt AS sold, held.place - sale.place AS day, held.close, sale.close AS k,
       sale.vol60, (max(held.dt) OVER path - held.dt) / 365e0 AS t, 'call' AS type, 0.045e0 AS rf
FROM numbered AS sale JOIN numbered AS held
    ON held.ticker = sale.ticker AND held.place BETWEEN sale.place AND sale.place + 20
WHERE sale.vol60 > 0 WINDOW path AS (PARTITION BY sale.ticker, sale.dt)
QUALIFY count(*) OVER path = 21 AND min(held.close) OVER path > 0"""
HEDGE_ERRORS = f"""
SELECT ticker, count(*) AS n, avg(error) AS avg_error, stddev_samp(error) AS sd_error,
       min(error) AS worst_error
FROM (
    SELECT ticker, sum((option_flow - bought * close) * exp(rf * t) / k) AS error
    FROM (
        SELECT *,
               CASE day WHEN 0 THEN bs WHEN 20 THEN -greatest(close - k, 0) ELSE 0 END
                   AS option_flow,
               if(day < 20, delta, 0)
                   - lag(delta, 1, 0) OVER (PARTITION BY ticker, sold ORDER BY day) AS bought
        FROM ({with_model_values(_HEDGE_DAYS, "close", "vol60")})
    ) GROUP BY ticker, sold
) GROUP BY ticker"""

CLIPPED_VOLATILITY = f"""
WITH RECURSIVE passes AS (
    SELECT ticker, count(*) AS n, 0 AS rounds, list(ret) AS kept
    FROM ({LOG_RETURNS}) GROUP BY ticker
    UNION ALL
    SELECT ticker, n, rounds + 1, inliers
    FROM (
        SELECT *, list_filter(kept, lambda r: abs(r - centre) <= 3 * deviation) AS inliers
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS deviation FROM passes)
        WHERE deviation > 0
    ) WHERE len(inliers) < len(kept)
)
SELECT ticker, n, len(kept) AS n_kept, rounds, list_stddev_samp(kept) * sqrt(252) AS clipped_vol
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY ticker)"""

EWMA_VOLATILITY = f"""
SELECT ticker, dt,
       sqrt(252 * list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square))
           AS ewma_vol
FROM (
    SELECT *, list(ret * ret) OVER (PARTITION BY ticker ORDER BY dt) AS squares FROM ({LOG_RETURNS})
)"""

CORPORATE_ACTIONS = f"""
SELECT ticker, dt, prev_dt,
       CASE WHEN abs(ln(factor)) > 0.15 THEN 'split' WHEN factor > 1 THEN 'dividend'
            ELSE 'unexplained' END AS kind,
       factor, if(kind = 'dividend', prev_close * (1 - 1 / factor), NULL) AS dividend
FROM (
    SELECT *, lag(dt) OVER by_day AS prev_dt, lag(close) OVER by_day AS prev_close,
           lag(adj) OVER by_day AS prev_adj, (prev_close / prev_adj) / (close / adj) AS factor
    FROM ({DAILY_BARS}) WHERE close > 0 AND adj > 0
    WINDOW by_day AS (PARTITION BY ticker ORDER BY dt)
)
WHERE abs(ln(factor)) > 0.005 * (1 / close + 1 / adj + 1 / prev_close + 1 / prev_adj)"""
