"""DuckDB reference queries for the jobs in `end_to_end`."""

from quotelake.plans.common_sql import (
    CLEAN_CTES,
    MARKET_LOCAL_TIME,
    MESSAGE_CTES,
    OBJECT_CTES,
    QUOTE_FIELDS,
    new_objects_sql,
    clean_quotes_sql,
    parse_objects_sql,
    merge_run_ctes,
    merged,
    bar_ctes,
)

_TILES = "(SELECT DISTINCT symbol FROM quotes)"
_MODEL_ROWS = {
    "bronze_quotes": "raw_quotes",
    **dict.fromkeys(["silver_quotes", "gold_kpi_history"], "quotes"),
    **dict.fromkeys(["gold_kpi", "gold_kpi_latest"], _TILES),
    **dict.fromkeys(["gold_ohlc_daily", "gold_candlestick"], "bars"),
    **dict.fromkeys(["gold_sma_daily", "gold_rsi_daily", "gold_atr_daily"], "panel"),
    "gold_treechart": "(FROM bars WHERE trade_date = (SELECT max(trade_date) FROM bars))",
}

MODEL_SIZES = f"WITH {CLEAN_CTES} " + " UNION ALL ".join(
    f"SELECT '{model}' AS model, count(*) AS row_count, count(DISTINCT symbol) AS symbols FROM {source}"
    for model, source in _MODEL_ROWS.items()
)


def _cycle_report_sql(arrival_order: str) -> str:
    return f"""
appended AS (
    SELECT {QUOTE_FIELDS}, row_number() OVER (ORDER BY {arrival_order})
        + (SELECT coalesce(max(arrival_seq), 0) FROM raw_quotes) AS arrival_seq
    FROM new_objects WHERE readable
),
earlier AS ({clean_quotes_sql("raw_quotes")}),
{bar_ctes(merged("earlier", "(FROM raw_quotes UNION ALL BY NAME FROM appended)"))}
SELECT symbol, count(*) AS quotes, count(*) - count(earlier.c) AS quotes_added,
    count(DISTINCT trade_date) AS trade_days, arg_max(q.c, t) AS current_price, to_timestamp(max(t)) AS market_time_utc
FROM quotes AS q LEFT JOIN earlier USING (symbol, t) GROUP BY symbol"""


CYCLE_REPORT = f"WITH {OBJECT_CTES}, {_cycle_report_sql('object_key')}"

LIVE_CYCLE_REPORT = f"""
WITH {MESSAGE_CTES},
lake AS (
    SELECT object_key, payload AS body, msg_offset, coalesce(doc ->> 'symbol', 'None') AS owner FROM landed
    UNION ALL
    SELECT object_key, body, NULL, split_part(object_key, '/', 1) FROM lake_objects ANTI JOIN landed USING (object_key)
),
new_objects AS ({new_objects_sql(f"({parse_objects_sql('lake', 'owner')})")}),
{_cycle_report_sql("msg_offset NULLS FIRST, object_key")}
"""

BARS_FROM_TOPIC = f"""
WITH {MESSAGE_CTES},
loaded AS (
    SELECT DISTINCT ON (symbol, coalesce(fetched_at, floor(epoch(sent_at)))) *, msg_offset AS arrival_seq
    FROM messages SEMI JOIN watchlist USING (symbol)
    WHERE fetched_at > 0 OR NOT json_exists(doc, 'fetched_at') ORDER BY msg_offset DESC
),
{bar_ctes(clean_quotes_sql("loaded"))}
SELECT * EXCLUDE (last_tick_time) FROM bars
"""

_RUN_CUTOFF_DATES = ("2024-07-01", "2025-01-01")


def _dashboard_snapshot_sql(run: int, loaded_before: str) -> str:
    return f"""(
WITH {bar_ctes(f"FROM run_{run}")}
SELECT {run} AS load_run, symbol,
    (SELECT count(*) FROM raw_quotes WHERE symbol = q.symbol AND loaded_at < TIMESTAMPTZ '{loaded_before}') AS raw_rows,
    count(*) AS quotes, count(DISTINCT trade_date) AS bars, arg_max(c, t) AS latest_price,
    last(c ORDER BY fetched_at NULLS FIRST, t) AS fetched_price,
    (SELECT arg_max(sma_20d, trade_date) FROM panel WHERE symbol = q.symbol) AS sma_20d
FROM quotes AS q GROUP BY symbol)"""


DASHBOARD_SNAPSHOTS = (
    f"WITH {merge_run_ctes(*_RUN_CUTOFF_DATES)} "
    + " UNION ALL ".join(
        _dashboard_snapshot_sql(*run)
        for run in enumerate([*_RUN_CUTOFF_DATES, "infinity"], 1)
    )
)

CORRECTED_BARS = f"""
WITH {merge_run_ctes(*_RUN_CUTOFF_DATES)},
compared AS (
    SELECT symbol, t, {MARKET_LOCAL_TIME} AS clock, stored.c AS old_price, fresh.c AS price,
        stored.arrival_seq != fresh.arrival_seq AS is_replaced
    FROM run_3 AS stored LEFT JOIN ({clean_quotes_sql("raw_quotes")}) AS fresh USING (symbol, t)
)
SELECT symbol, CAST(clock AS DATE) AS trade_date, count(*) FILTER (is_replaced) AS replaced,
    count(*) - count(price) AS removed, last(old_price ORDER BY clock, t) AS old_close,
    last(price ORDER BY clock, t) FILTER (price IS NOT NULL) AS close
FROM compared GROUP BY symbol, trade_date HAVING replaced + removed > 0
"""
