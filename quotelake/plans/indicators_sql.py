"""Reference SQL for the expected output of the `indicators` jobs."""

from quotelake.plans.common_sql import BY_DATE, CLEAN_CTES, trailing_window_sql

_RSI_ZONES_CTE = """
zones AS (
    SELECT *, CASE WHEN round(rsi_14, 6) > 70 THEN 'overbought' WHEN round(rsi_14, 6) < 30 THEN 'oversold'
        ELSE 'neutral' END AS zone
    FROM panel
)"""

GAINS_AND_LOSSES = f"WITH {CLEAN_CTES} SELECT symbol, trade_date, close, close - p AS delta, gain, loss FROM moves"

TRUE_RANGES = f"WITH {CLEAN_CTES} SELECT symbol, trade_date, high, low, p AS prev_close, true_range FROM moves"

INDICATOR_PANEL = f"""
WITH {CLEAN_CTES} SELECT symbol, trade_date, close, sma_20d, sma_50d, sma_200d, rsi_14, atr_14 FROM panel
"""

BOLLINGER_BANDS = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, close, sma_20d AS middle_band,
    sma_20d + 2 * stddev_pop(close) OVER {trailing_window_sql(20)} AS upper_band,
    sma_20d - 2 * stddev_pop(close) OVER {trailing_window_sql(20)} AS lower_band
FROM panel
"""

ROLLING_VOLATILITY = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, log_return, stddev_pop(log_return) OVER {trailing_window_sql(20)} * sqrt(252) AS volatility_20d FROM moves
"""

MACD = f"""
WITH RECURSIVE {CLEAN_CTES},
series AS MATERIALIZED (FROM steps),
averages AS (
    SELECT symbol, trade_date, bar, close AS ema_12, close AS ema_26, CAST(0 AS DOUBLE) AS macd_signal
    FROM series WHERE bar = 1
    UNION ALL
    SELECT s.symbol, s.trade_date, s.bar, ema_12 + (close - ema_12) * 2 / 13 AS quick,
        ema_26 + (close - ema_26) * 2 / 27 AS steady, macd_signal + (quick - steady - macd_signal) * 2 / 10
    FROM averages AS a JOIN series AS s ON s.symbol = a.symbol AND s.bar = a.bar + 1
)
SELECT symbol, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages
"""

SMOOTHED_RSI_ATR = f"""
WITH RECURSIVE {CLEAN_CTES},
series AS MATERIALIZED (FROM moves),
smoothed AS (
    SELECT symbol, max(trade_date) AS trade_date, max(bar) AS reached, avg(gain) AS up, avg(loss) AS down,
        avg(true_range) AS atr
    FROM series WHERE bar BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT s.symbol, s.trade_date, bar, (13 * up + gain) / 14, (13 * down + loss) / 14, (13 * atr + true_range) / 14
    FROM smoothed AS a JOIN series AS s ON s.symbol = a.symbol AND bar = reached + 1
)
SELECT symbol, trade_date, if(down = 0, 100, 100 * up / (up + down)) AS rsi, atr FROM smoothed
"""

RSI_ALERTS = f"""
WITH {CLEAN_CTES}, {_RSI_ZONES_CTE}
SELECT symbol, trade_date, zone, close, rsi_14 FROM zones
QUALIFY bar >= 15 AND zone <> 'neutral' AND zone <> lag(zone) OVER ({BY_DATE})
"""

FORWARD_RETURNS = f"""
WITH {CLEAN_CTES}, {_RSI_ZONES_CTE}
SELECT zone, horizon, count(*) AS cases, avg(later.close / z.close - 1) AS mean_return,
    avg(CAST(later.close > z.close AS INTEGER)) AS up_share
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM zones) AS z
JOIN steps AS later ON later.symbol = z.symbol AND later.bar = z.bar + horizon
WHERE z.bar >= 15 GROUP BY zone, horizon
"""

CROSSOVERS = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, if(sma_50d > sma_200d, 'golden', 'death') AS signal, close, sma_50d, sma_200d
FROM panel WHERE abs(sma_50d - sma_200d) > 1e-9 * close
QUALIFY signal <> lag(signal) OVER ({BY_DATE})
"""

BREAKOUTS = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, close, close - p AS move, lag(atr_14) OVER ({BY_DATE}) AS prior_atr FROM panel
QUALIFY bar >= 16 AND abs(close - p) - 2 * prior_atr > 1e-9 * close
"""

MAX_DRAWDOWNS = f"""
WITH {CLEAN_CTES},
falls AS (SELECT *, max(close) OVER ({BY_DATE}) AS peak FROM bars),
troughs AS (
    SELECT DISTINCT ON (symbol) symbol, 1 - close / peak AS depth, trade_date AS trough_date, peak
    FROM falls WHERE close < peak ORDER BY depth DESC, trade_date
)
SELECT symbol, coalesce(depth, 0) AS max_drawdown, min(trade_date) FILTER (close = peak) AS peak_date, trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND close >= peak) AS recovery_date
FROM bars LEFT JOIN troughs USING (symbol) GROUP BY symbol, depth, trough_date
"""

TREND_BACKTEST = f"""
WITH {CLEAN_CTES},
growths AS (
    SELECT symbol, trade_date, last(least(greatest(c, l), h) / pc ORDER BY clock, t) AS growth FROM quotes GROUP BY ALL
),
signals AS (
    SELECT symbol, trade_date, growth, unnest([20, 20, 50]) AS fast, unnest([50, 200, 200]) AS slow,
        unnest([sma_20d - sma_50d, sma_20d - sma_200d, sma_50d - sma_200d]) > 1e-9 * close AS signal
    FROM panel JOIN growths USING (symbol, trade_date)
),
positions AS (
    SELECT *, lag(signal, 1, false) OVER rule AS held, lag(signal, 2, false) OVER rule AS held_before
    FROM signals WINDOW rule AS (PARTITION BY symbol, fast, slow ORDER BY trade_date)
)
SELECT symbol, fast, slow, count(*) FILTER (held) AS bars_held, count(*) FILTER (held AND NOT held_before) AS trades,
    product(if(held, growth, 1)) AS rule_growth, product(growth) AS hold_growth
FROM positions GROUP BY ALL
"""
