"""DuckDB reference queries for the jobs in `charts`."""

from quotelake.plans.common_sql import BY_DATE, CLEAN_CTES, HAS_KEY, IS_VALID
from quotelake.plans.gold_sql import CANDLES

RECENT_CANDLES = f"""
SELECT *, CAST(rank() OVER (PARTITION BY symbol ORDER BY candle_time DESC) AS INTEGER) AS recency
FROM ({CANDLES}) QUALIFY recency <= 12
"""

PERIOD_BARS = f"""
WITH {CLEAN_CTES}
SELECT symbol, period, CAST(date_trunc(period, trade_date) AS DATE) AS period_start, arg_min(open, trade_date) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close, count(*) AS trade_days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY 1, 2, 3
"""

FILLED_CLOSES = f"""
WITH {CLEAN_CTES},
lives AS (SELECT symbol, min(trade_date) AS born, max(trade_date) AS gone FROM bars GROUP BY symbol),
calendar AS (SELECT DISTINCT trade_date FROM bars),
grid AS (SELECT symbol, trade_date FROM lives JOIN calendar ON trade_date BETWEEN born AND gone)
SELECT g.symbol, g.trade_date, b.trade_date AS source_date, close, b.trade_date < g.trade_date AS filled
FROM grid AS g ASOF JOIN bars AS b ON g.symbol = b.symbol AND g.trade_date >= b.trade_date
"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH {CLEAN_CTES},
closing AS (
    SELECT DISTINCT ON (symbol, trade_date) *, CASE WHEN c > h THEN h WHEN c < l THEN l ELSE c END AS plausible
    FROM quotes ORDER BY clock DESC, t DESC
),
ratios AS (
    SELECT *, lag(if(plausible > 0, plausible, NULL)) OVER ({BY_DATE}) / pc AS seen,
        trade_date - lag(trade_date) OVER ({BY_DATE}) AS gap
    FROM closing
),
found AS (
    SELECT *, if(seen >= 1, round(2 * seen) / 2, 2 / round(2 / seen)) AS nearest,
        if(nearest <> 1 AND abs(seen / nearest - 1) <= 0.05 AND gap <= 7, nearest, NULL) AS split_ratio
    FROM ratios
)
SELECT symbol, trade_date, c AS close, split_ratio, c / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close
FROM found WINDOW later AS ({BY_DATE} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""

CHART_POINTS = f"""
WITH {CLEAN_CTES},
points AS (
    SELECT symbol, t, CAST(200 * (t - min(t) OVER own) // (max(t) OVER own - min(t) OVER own + 1) AS INTEGER) AS bucket,
        c AS price
    FROM quotes WINDOW own AS (PARTITION BY symbol)
)
SELECT * FROM points WINDOW pixel AS (PARTITION BY symbol, bucket)
QUALIFY t IN (
    min(t) OVER pixel, max(t) OVER pixel,
    first(t) OVER (pixel ORDER BY price, t), first(t) OVER (pixel ORDER BY price DESC, t)
)
"""

SYMBOL_VOLATILITY = f"""
WITH {CLEAN_CTES}
SELECT symbol, count(*) AS quotes, avg(c) AS mean_price, stddev_pop(c) AS volatility,
    volatility / mean_price AS relative_volatility
FROM quotes GROUP BY symbol
"""

MONTH_END_QUOTES = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM raw_quotes),
newest AS (
    SELECT DISTINCT ON (month, symbol, t) * FROM months JOIN raw_quotes ON loaded_at < month + INTERVAL 1 MONTH
    WHERE {HAS_KEY} ORDER BY fetched_at DESC NULLS LAST, arrival_seq DESC
)
SELECT DISTINCT ON (month, symbol) month, symbol, c AS current_price, dp AS change_percent,
    to_timestamp(t) AS market_time_utc
FROM newest WHERE {IS_VALID} ORDER BY t DESC
"""

# Exact prices, used to validate the approximate percentiles.
CLEAN_PRICES = f"WITH {CLEAN_CTES} SELECT symbol, c AS price FROM quotes"
