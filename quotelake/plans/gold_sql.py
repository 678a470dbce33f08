"""Reference SQL for the expected output of the `gold` jobs."""

from quotelake.plans.common_sql import CLEAN_CTES
from quotelake.plans.silver_sql import THREE_MERGE_CTES

_TILE_COLUMNS = (
    "symbol, c AS current_price, d AS change_amount, dp AS change_percent, o AS day_open, h AS day_high, "
    "l AS day_low, pc AS prev_close, clock AS market_time_local"
)
_AS_OF = "to_timestamp(fetched_at) AS as_of_time"

LAST_FETCHED_TILES = f"""
WITH {CLEAN_CTES} SELECT DISTINCT ON (symbol) {_TILE_COLUMNS}, {_AS_OF} FROM quotes ORDER BY fetched_at DESC NULLS LAST, t DESC
"""

KPI_HISTORY = f"WITH {THREE_MERGE_CTES} SELECT {_TILE_COLUMNS}, to_timestamp(t) AS market_time_utc, {_AS_OF} FROM quotes"

LAST_TRADED_TILES = f"WITH {CLEAN_CTES} SELECT DISTINCT ON (symbol) {_TILE_COLUMNS}, {_AS_OF} FROM quotes ORDER BY t DESC"

DAILY_BARS = f"WITH {CLEAN_CTES} SELECT * EXCLUDE (ticks) FROM bars"

MOVING_AVERAGES = f"WITH {CLEAN_CTES} SELECT symbol, trade_date, close, sma_20d, sma_50d, sma_200d FROM panel"

RELATIVE_STRENGTH = f"WITH {CLEAN_CTES} SELECT symbol, trade_date, rsi_14 FROM panel"

AVERAGE_TRUE_RANGE = f"WITH {CLEAN_CTES} SELECT symbol, trade_date, atr_14 FROM panel"

CANDLES = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date AS candle_time, min(l) AS candle_low, max(h) AS candle_high,
    open AS candle_open, close AS candle_close, avg(c) AS trend_line
FROM quotes JOIN bars USING (symbol, trade_date) GROUP BY ALL
"""

TREECHART = f"""
WITH {CLEAN_CTES}
SELECT symbol, avg(c) FILTER (trade_date = last_day) AS avg_price,
    stddev_pop(c) AS volatility, stddev_pop(c) / avg(c) AS relative_volatility
FROM (SELECT *, max(trade_date) OVER () AS last_day FROM quotes) GROUP BY symbol HAVING avg_price IS NOT NULL
"""

CHART_RANGE = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, open, high, low, close, atr_14 FROM panel
WHERE symbol = 'ZEVQAN' AND trade_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
"""
