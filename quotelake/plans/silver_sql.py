"""Reference SQL for the expected output of the `silver` jobs."""

from quotelake.plans.common_sql import (
    CLEAN_CTES,
    MARKET_LOCAL_TIME,
    IS_LATEST_FETCH,
    HAS_KEY,
    QUOTE_FIELDS,
    IS_VALID,
    merge_run_ctes,
    bar_ctes,
)

ALIASED_PRICE_COLUMNS = (
    "c AS current_price, d AS change_amount, dp AS change_percent, h AS day_high, l AS day_low, "
    "o AS day_open, pc AS prev_close"
)
_SILVER_SELECT = f"""
SELECT symbol, {ALIASED_PRICE_COLUMNS}, t AS market_timestamp_raw, to_timestamp(t) AS market_time_utc,
    clock AS market_time_us, to_timestamp(fetched_at) AS fetched_at
FROM quotes"""

THREE_MERGE_CTES = (
    f"{merge_run_ctes('2024-07-01', '2025-01-01')}, {bar_ctes('FROM run_3')}"
)

RENAMED_RAW_ROWS = f"SELECT {ALIASED_PRICE_COLUMNS}, t AS market_timestamp, symbol, fetched_at FROM raw_quotes"

QUOTE_TIMES = f"""
SELECT arrival_seq, symbol, c AS current_price, to_timestamp(t) AS market_time_utc, {MARKET_LOCAL_TIME} AS market_time_us,
    CAST({MARKET_LOCAL_TIME} AS DATE) AS trade_date, to_timestamp(fetched_at) AS fetched_at
FROM raw_quotes
"""

NEWEST_FETCHES = f"""
SELECT arrival_seq, {QUOTE_FIELDS}, {IS_VALID} AS valid FROM raw_quotes WHERE {HAS_KEY} QUALIFY {IS_LATEST_FETCH}
"""

REFRESHED_SILVER = f"WITH {CLEAN_CTES} {_SILVER_SELECT}"

MERGED_SILVER = f"WITH {THREE_MERGE_CTES} {_SILVER_SELECT}"

REJECTED_QUOTES = f"""
WITH classified AS (
    SELECT arrival_seq, symbol, t,
        CASE WHEN coalesce(c, 0) <= 0 THEN 'price' WHEN coalesce(pc, 0) <= 0 THEN 'prev_close'
            WHEN coalesce(o, 0) <= 0 THEN 'day_open' WHEN coalesce(h < l, true) THEN 'day_range' END AS reason,
        bool_or({IS_VALID}) OVER (PARTITION BY symbol, t) AS older_valid
    FROM raw_quotes WHERE {HAS_KEY} QUALIFY {IS_LATEST_FETCH}
)
SELECT * FROM classified WHERE reason IS NOT NULL
UNION
SELECT arrival_seq, symbol, t, 'null_key', false FROM raw_quotes WHERE NOT ({HAS_KEY})
"""

AFFECTED_BARS = f"""
WITH {merge_run_ctes("2025-01-01")}, {bar_ctes("FROM run_2")},
earlier AS (SELECT symbol, CAST({MARKET_LOCAL_TIME} AS DATE) AS trade_date, count(*) AS had FROM run_1 GROUP BY ALL)
SELECT symbol, trade_date, open, high, low, close, ticks - coalesce(had, 0) AS new_quotes,
    if(had IS NULL, 'inserted', 'updated') AS action
FROM bars LEFT JOIN earlier USING (symbol, trade_date) WHERE new_quotes > 0
"""
