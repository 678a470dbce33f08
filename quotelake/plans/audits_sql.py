"""DuckDB reference queries for the jobs in `audits`."""

from quotelake.plans.common_sql import (
    CLEAN_CTES,
    IS_LATEST_FETCH,
    HAS_KEY,
    MESSAGE_CTES,
    OBJECT_CTES,
    IS_VALID,
    clean_quotes_sql,
    is_json_object_sql,
    merge_run_ctes,
)

DAILY_QUALITY = f"""
WITH once AS (SELECT *, count(*) AS copies FROM raw_quotes GROUP BY ALL),
classified AS (
    SELECT CAST(loaded_at AS DATE) AS load_date, copies,
        CASE WHEN NOT ({HAS_KEY}) THEN 'null_key' WHEN NOT ({IS_LATEST_FETCH}) THEN 'superseded'
            WHEN {IS_VALID} THEN 'accepted' ELSE 'invalid' END AS verdict
    FROM once
)
SELECT load_date, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated,
    count(*) FILTER (verdict = 'null_key') AS null_key, count(*) FILTER (verdict = 'superseded') AS superseded,
    count(*) FILTER (verdict = 'accepted') AS accepted, count(*) FILTER (verdict = 'invalid') AS invalid
FROM classified GROUP BY load_date
"""

REVISIONS = f"""
SELECT symbol, t, count(DISTINCT arrival_seq) AS fetches, count(DISTINCT c) AS prices,
    first(c ORDER BY fetched_at NULLS FIRST, arrival_seq) AS first_price,
    last(c ORDER BY fetched_at NULLS FIRST, arrival_seq) AS last_price,
    max(fetched_at) - min(fetched_at) AS span_seconds
FROM raw_quotes WHERE {HAS_KEY} AND c > 0 GROUP BY symbol, t HAVING prices > 1
"""

CURSOR_STATUS = """
WITH symbols AS (
    SELECT symbol, w.symbol IS NOT NULL AS listed, last_ts FROM watchlist AS w FULL JOIN load_cursors USING (symbol)
)
SELECT symbol, listed, last_ts, max(fetched_at) AS max_fetched_at,
    CASE WHEN last_ts IS NULL THEN 'no_cursor' WHEN max_fetched_at IS NULL THEN 'no_rows'
        WHEN last_ts < max_fetched_at THEN 'behind' WHEN last_ts > max_fetched_at THEN 'ahead'
        ELSE 'equal' END AS status,
    count(DISTINCT arrival_seq) FILTER (fetched_at > coalesce(last_ts, 0)) AS rows_beyond
FROM symbols LEFT JOIN raw_quotes USING (symbol) GROUP BY symbol, listed, last_ts
"""

MERGE_DRIFT = f"""
WITH {merge_run_ctes("2024-07-01", "2025-01-01")}
SELECT symbol, t,
    CASE WHEN f.c IS NULL THEN 'only_incremental' WHEN f.c <> i.c THEN 'price_differs' ELSE 'same_price' END AS kind,
    i.c AS incremental_price, f.c AS full_price, i.arrival_seq AS incremental_seq, f.arrival_seq AS full_seq
FROM run_3 AS i FULL JOIN ({clean_quotes_sql("raw_quotes")}) AS f USING (symbol, t)
WHERE i.arrival_seq IS DISTINCT FROM f.arrival_seq
"""

KPI_MISMATCHES = f"""
WITH {CLEAN_CTES}
SELECT symbol, last(c ORDER BY fetched_at NULLS FIRST, t) AS fetched_price, last(c ORDER BY t) AS market_price,
    max(t) - last(t ORDER BY fetched_at NULLS FIRST, t) AS seconds_behind
FROM quotes GROUP BY symbol HAVING seconds_behind <> 0
"""

VENDOR_CHECK = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, last(pc ORDER BY clock, t) AS vendor_prev_close, p AS prev_close,
    vendor_prev_close / p AS close_ratio, count(*) FILTER (c > h OR c < l) AS ticks_outside
FROM quotes JOIN steps USING (symbol, trade_date) GROUP BY symbol, trade_date, p
"""

FRESHNESS = f"""
WITH {CLEAN_CTES},
ages AS (
    SELECT symbol, to_timestamp(max(t)) AS last_market_time, to_timestamp(max(fetched_at)) AS last_fetch_time,
        (SELECT CAST(floor(epoch(max(loaded_at))) AS BIGINT) FROM raw_quotes) - max(t) AS age_seconds
    FROM watchlist LEFT JOIN quotes USING (symbol) GROUP BY symbol
)
SELECT *, CASE WHEN age_seconds IS NULL THEN 'never' WHEN age_seconds > 345600 THEN 'stale' ELSE 'fresh' END AS status
FROM ages
"""

TRADING_GAPS = f"""
WITH {CLEAN_CTES},
verdicts AS (
    SELECT calendar_date AS day, avg(CAST(is_open AS INT)) > 0.5 AS is_open
    FROM (SELECT DISTINCT ON (venue, calendar_date) * FROM exchange_calendar WHERE is_open NOTNULL ORDER BY -entry_id)
    GROUP BY day
),
span AS (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS day FROM bars
),
market_days AS (
    SELECT day, day IN (SELECT trade_date FROM bars) AS is_fed
    FROM span LEFT JOIN verdicts USING (day) WHERE coalesce(is_open, isodow(day) <= 5)
),
pauses AS (
    SELECT symbol, trade_date AS last_seen_on,
        lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS resumed_on
    FROM (SELECT symbol, trade_date FROM bars UNION SELECT NULL, trade_date FROM bars)
)
SELECT symbol, last_seen_on, resumed_on, count(*) AS missed_days
FROM pauses JOIN market_days ON day > last_seen_on AND day < coalesce(resumed_on, DATE 'infinity')
WHERE is_fed OR symbol IS NULL
GROUP BY ALL HAVING missed_days >= 3 OR symbol IS NULL
"""

UNLISTED_SYMBOLS = """
WITH strays AS (
    SELECT symbol, count(*) AS raw_rows, max(loaded_at) AS last_loaded_at
    FROM raw_quotes ANTI JOIN watchlist USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol
),
narrowed AS (
    SELECT *, array_to_string(
        [if(unicode(x) BETWEEN 65281 AND 65374, chr(unicode(x) - 65248), x) FOR x IN string_split(symbol, '')], ''
    ) AS narrow
    FROM strays
)
SELECT n.symbol, raw_rows, last_loaded_at, w.symbol AS listed_symbol
FROM narrowed AS n LEFT JOIN watchlist AS w ON w.symbol = upper(trim(split_part(narrow, ',', 1), ' '))
"""

STAGE_PROGRESS = f"""
WITH {MESSAGE_CTES}, {OBJECT_CTES},
answered AS (FROM poll_responses WHERE http_status < 400 AND {is_json_object_sql("body")}),
progress AS (
    SELECT symbol,
        (SELECT CAST(floor(epoch(max(polled_at))) AS BIGINT) FROM answered WHERE symbol = w.symbol) AS last_polled,
        (SELECT max(fetched_at) FROM messages WHERE symbol = w.symbol) AS last_published,
        (SELECT max(object_time) FROM objects WHERE folder = w.symbol) AS last_landed,
        (SELECT max(fetched_at) FROM raw_quotes WHERE symbol = w.symbol) AS last_loaded
    FROM watchlist AS w
),
backlogs AS (
    SELECT *, greatest(last_polled - greatest(last_published, last_landed, last_loaded, 0), 0) AS to_publish,
        greatest(last_published - greatest(last_landed, last_loaded, 0), 0) AS to_land,
        greatest(last_landed - coalesce(last_loaded, 0), 0) AS to_load
    FROM progress
)
SELECT * EXCLUDE (to_publish, to_land, to_load), to_publish + to_land + to_load AS seconds_behind,
    CASE WHEN coalesce(last_polled, last_published, last_landed, last_loaded) IS NULL THEN 'poll'
        WHEN seconds_behind = 0 THEN 'nowhere' WHEN to_publish >= greatest(to_land, to_load) THEN 'publish'
        WHEN to_land >= to_load THEN 'land' ELSE 'load' END AS stuck_at
FROM backlogs
"""

# Exact delays and counts, used to validate the approximate results.
LOAD_DELAYS = """
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(floor(epoch(loaded_at)) AS BIGINT) - fetched_at AS delay
FROM raw_quotes WHERE fetched_at IS NOT NULL
"""

DISTINCT_COUNTS = f"""
SELECT period, count(*) AS row_count, count(DISTINCT (symbol, t)) AS distinct_quotes,
    count(DISTINCT symbol) AS distinct_symbols
FROM (
    SELECT symbol, t, unnest([strftime(loaded_at, '%Y-%m-%d'), strftime(loaded_at, '%Y-%m'), 'all']) AS period
    FROM raw_quotes WHERE {HAS_KEY}
)
GROUP BY period
"""
