"""Batch SQL equivalents of the `streams` jobs, giving their final results over the full input."""

from quotelake.plans.common_sql import HAS_KEY, MESSAGE_CTES, IS_VALID, bar_ctes


def _first_valid_ctes(table: str, order_by: str) -> str:
    return bar_ctes(
        f"SELECT DISTINCT ON (symbol, t) * FROM {table} WHERE {HAS_KEY} AND {IS_VALID} ORDER BY {order_by}"
    )


_TICK_CTES = f"{MESSAGE_CTES}, {_first_valid_ctes('messages', 'msg_offset')}"

STREAMED_QUOTES = f"""
WITH {_TICK_CTES}
SELECT symbol, to_timestamp(t) AS market_time_utc, clock AS market_time_us, c AS current_price, h AS day_high,
    l AS day_low, o AS day_open, pc AS prev_close, to_timestamp(fetched_at) AS fetched_at, msg_offset
FROM quotes
"""

STREAMED_DAILY_BARS = f"WITH {_TICK_CTES} FROM bars"

FIVE_MINUTE_BARS = f"""
WITH {_TICK_CTES}
SELECT symbol, to_timestamp(floor(t / 300) * 300) AS bar_start, arg_min(c, t) AS open, max(c) AS high, min(c) AS low,
    arg_max(c, t) AS close, count(*) AS ticks
FROM quotes GROUP BY ALL
"""

PRICE_ALERTS = f"""
WITH {_TICK_CTES}
SELECT DISTINCT ON (symbol, trade_date, direction) symbol, trade_date, if(dp > 0, 'up', 'down') AS direction,
    msg_offset, c AS price, dp AS change_percent, to_timestamp(t) AS market_time_utc
FROM quotes WHERE dp >= 2 OR dp <= -2 ORDER BY msg_offset
"""

LIVE_TILES = f"""
WITH {_TICK_CTES}
SELECT DISTINCT ON (symbol) symbol, c AS current_price, d AS change_amount, dp AS change_percent, pc AS prev_close,
    to_timestamp(t) AS market_time_utc, msg_offset
FROM quotes ORDER BY t DESC
"""

LIVE_INDICATORS = f"""
WITH {_first_valid_ctes("raw_quotes", "arrival_seq")} SELECT symbol, trade_date, close, sma_20d, rsi_14 FROM panel
"""

LATE_MESSAGES = f"""
WITH {MESSAGE_CTES}
SELECT msg_offset, symbol, fetched_at, max(fetched_at) OVER earlier AS high_water,
    high_water - fetched_at AS seconds_late
FROM messages WHERE symbol IS NOT NULL AND fetched_at IS NOT NULL
WINDOW earlier AS (PARTITION BY symbol ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_late >= 0
"""

FEED_SESSIONS = f"""
WITH {MESSAGE_CTES},
gaps AS (
    SELECT symbol, sent_at,
        (epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY symbol ORDER BY sent_at)) / 1e6 AS gap
    FROM messages WHERE symbol IS NOT NULL
),
started AS (
    SELECT *, max(if(gap <= 1800, NULL, sent_at)) OVER (PARTITION BY symbol ORDER BY sent_at) AS session_start FROM gaps
)
SELECT symbol, session_start, max(sent_at) AS session_end, count(*) AS messages,
    max(gap) FILTER (gap > 1800) AS silence_seconds
FROM started GROUP BY symbol, session_start
"""
