"""Shared CTEs and SQL fragments for the reference queries. They expect a DuckDB session in UTC."""

IS_VALID = "coalesce(c > 0 AND pc > 0 AND o > 0 AND h >= l, false)"
HAS_KEY = "symbol IS NOT NULL AND t IS NOT NULL"
IS_LATEST_FETCH = "row_number() OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC NULLS LAST, arrival_seq DESC) = 1"
MARKET_LOCAL_TIME = "timezone('America/New_York', to_timestamp(t))"
BY_DATE = "PARTITION BY symbol ORDER BY trade_date"

PRICE_FIELDS = ("c", "d", "dp", "h", "l", "o", "pc")
QUOTE_FIELDS = f"symbol, {', '.join(PRICE_FIELDS)}, t, fetched_at"

INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
NUMBER_PATTERN = INTEGER_PATTERN + "([.][0-9]+)?([eE][-+]?[0-9]+)?"


def trailing_window_sql(length: int) -> str:
    """Build a window specification over a symbol's last `length` bars."""
    return f"({BY_DATE} ROWS {length - 1} PRECEDING)"


def clean_quotes_sql(raw: str) -> str:
    """Build a query that deduplicates `raw` to the latest row per quote key, then drops invalid rows."""
    return f"SELECT * FROM (SELECT * FROM {raw} WHERE {HAS_KEY} QUALIFY {IS_LATEST_FETCH}) WHERE {IS_VALID}"


def merged(target: str, raw: str) -> str:
    """Build a query for an insert-only merge: all of `target` plus the clean quotes in `raw` with new keys."""
    return f"SELECT * FROM {target} UNION ALL SELECT * FROM ({clean_quotes_sql(raw)}) ANTI JOIN {target} USING (symbol, t)"


def merge_run_ctes(*merge_dates: str) -> str:
    """Build CTEs `run_1`, `run_2`, etc. with the silver quotes after each merge date and a final merge of all rows."""
    raw_snapshots = [
        *(
            f"(FROM raw_quotes WHERE loaded_at < TIMESTAMPTZ '{merge_date} 00:00:00+00')"
            for merge_date in merge_dates
        ),
        "raw_quotes",
    ]
    incremental_ctes = (
        f"run_{prev_run + 1} AS ({merged(f'run_{prev_run}', raw)})"
        for prev_run, raw in enumerate(raw_snapshots[1:], 1)
    )
    return ",\n".join(
        [f"run_1 AS ({clean_quotes_sql(raw_snapshots[0])})", *incremental_ctes]
    )


def bar_ctes(quotes: str) -> str:
    """Build CTEs for `quotes` with New York local times, their daily `bars`, and the indicator `panel`."""
    return f"""
quotes AS (SELECT *, {MARKET_LOCAL_TIME} AS clock, CAST({MARKET_LOCAL_TIME} AS DATE) AS trade_date FROM ({quotes})),
bars AS (
    SELECT symbol, trade_date, first(c ORDER BY clock, t) AS open, max(c) AS high, min(c) AS low,
        last(c ORDER BY clock, t) AS close, count(*) AS ticks, max(clock) AS last_tick_time
    FROM quotes GROUP BY ALL
),
steps AS (
    SELECT *, row_number() OVER ({BY_DATE}) AS bar, lag(close) OVER ({BY_DATE}) AS p FROM bars
),
moves AS (
    SELECT *, greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss, ln(close / p) AS log_return,
        if(p IS NULL, NULL, greatest(high - low, abs(high - p), abs(low - p))) AS true_range
    FROM steps
),
panel AS (
    SELECT *, avg(close) OVER {trailing_window_sql(20)} AS sma_20d, avg(close) OVER {trailing_window_sql(50)} AS sma_50d,
        avg(close) OVER {trailing_window_sql(200)} AS sma_200d, avg(true_range) OVER recent AS atr_14,
        if(sum(loss) OVER recent = 0, 100, 100 * sum(gain) OVER recent / sum(gain + loss) OVER recent) AS rsi_14
    FROM moves WINDOW recent AS {trailing_window_sql(14)}
)"""


def is_json_object_sql(json_col: str) -> str:
    return f"coalesce(json_type(try_cast({json_col} AS JSON)) = 'OBJECT', false)"


def decode_json_sql(source: str, json_col: str) -> str:
    """Build a query over `source` that parses the JSON object in `json_col` as `doc` and extracts its quote fields."""

    def parse_number(field: str, pattern: str, sql_type: str) -> str:
        text_expr = f"doc ->> '{field}'"
        return f"if(regexp_full_match({text_expr}, '{pattern}'), try_cast({text_expr} AS {sql_type}), NULL) AS {field}"

    numeric_exprs = [
        parse_number(field, NUMBER_PATTERN, "DOUBLE") for field in PRICE_FIELDS
    ]
    numeric_exprs += [
        parse_number(field, INTEGER_PATTERN, "BIGINT") for field in ("t", "fetched_at")
    ]
    return f"""
    SELECT *, doc IS NOT NULL AS readable, if(json_type(doc, 'symbol') = 'VARCHAR', doc ->> 'symbol', NULL) AS symbol,
        {", ".join(numeric_exprs)}
    FROM (SELECT *, if({is_json_object_sql(json_col)}, try_cast({json_col} AS JSON), NULL) AS doc FROM {source})"""


def parse_objects_sql(
    lake: str, folder_expr: str = "split_part(object_key, '/', 1)"
) -> str:
    """Build a query that decodes the objects in `lake` and adds the `folder` and `object_time` of their keys."""
    return f"""
    SELECT *, {folder_expr} AS folder,
        try_cast(regexp_extract(replace(split_part(object_key, '/', -1), '.json', ''), '^[0-9]{{1,18}}$') AS BIGINT)
            AS object_time
    FROM ({decode_json_sql(lake, "body")})"""


def new_objects_sql(objects: str) -> str:
    """Build a query for the parsed `objects` that belong to a watchlist symbol and are newer than its load cursor."""
    return f"""
    SELECT o.* FROM {objects} AS o
    JOIN watchlist AS w ON w.symbol = o.folder LEFT JOIN load_cursors AS k ON k.symbol = o.folder
    WHERE object_time > coalesce(last_ts, 0)"""


CLEAN_CTES = bar_ctes(clean_quotes_sql("raw_quotes"))

OBJECT_CTES = f"objects AS ({parse_objects_sql('lake_objects')}), new_objects AS ({new_objects_sql('objects')})"

MESSAGE_CTES = f"""
messages AS ({decode_json_sql("(SELECT DISTINCT * FROM topic_messages)", "payload")}),
landed AS (
    SELECT *, coalesce(doc ->> 'symbol', 'None') || '/' || if(
        json_exists(doc, 'fetched_at'), coalesce(doc ->> 'fetched_at', 'None'),
        CAST(CAST(floor(epoch(sent_at)) AS BIGINT) AS VARCHAR)
    ) || '.json' AS object_key
    FROM messages WHERE readable
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY object_key)
)"""
