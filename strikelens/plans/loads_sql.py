"""DuckDB reference SQL for the final results of the jobs in ``loads``, over the full input."""

from strikelens.plans import chain_sql, prices_sql
from strikelens.plans.screen_sql import QUOTES, SCORED_QUOTES, with_risk_scores_sql
from strikelens.plans.volume_sql import DAILY_VOLUME, VOLUME_SERIES

STORED_BARS = prices_sql.DAILY_BARS

STORED_CONTRACTS = chain_sql.CURRENT_CHAIN

STORED_VOLUME_SERIES = f"""
SELECT daily.*, ma20, weird_vol FROM ({DAILY_VOLUME}) AS daily JOIN ({VOLUME_SERIES}) AS series
ON daily.ticker IS NOT DISTINCT FROM series.ticker AND daily.dt IS NOT DISTINCT FROM series.dt"""

_EARLIER_BARS = """(
    FROM price_bars
    WHERE epoch_us(loaded_at) < (SELECT epoch_us(max(dt)::TIMESTAMP) FROM price_bars)
)"""
_EARLIER_MARKET = prices_sql.MARKET_STATE.replace("price_bars", _EARLIER_BARS)
SCORE_MOVES = f"""
SELECT quote_id, new.ticker, new.name, old.score AS old_score, new.score AS new_score,
       old.risk AS old_risk, new.risk AS new_risk
FROM ({with_risk_scores_sql(QUOTES, _EARLIER_MARKET)}) AS old JOIN ({SCORED_QUOTES}) AS new USING (quote_id)
WHERE old.score <> new.score"""
