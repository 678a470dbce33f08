"""Explicit schemas for the input data. Schemas are never inferred on read."""

# Maps the vendor's price fields to descriptive column names.
PRICE_COLUMN_MAP = {
    "c": "current_price",
    "d": "change_amount",
    "dp": "change_percent",
    "h": "day_high",
    "l": "day_low",
    "o": "day_open",
    "pc": "prev_close",
}

# Market time and poll time, both in epoch seconds.
TIME_FIELDS = ("t", "fetched_at")

QUOTE_TYPES = {
    "symbol": "string",
    **dict.fromkeys(PRICE_COLUMN_MAP, "double"),
    **dict.fromkeys(TIME_FIELDS, "bigint"),
}
PRICE_COLUMNS_DDL = ", ".join(f"{name} double" for name in PRICE_COLUMN_MAP.values())
QUOTE = ", ".join(f"{name} {data_type}" for name, data_type in QUOTE_TYPES.items())

POLL_RESPONSES = (
    "poll_id bigint, symbol string, polled_at timestamp, http_status int, body string"
)
TOPIC_MESSAGES = "msg_offset bigint, sent_at timestamp, payload string"
LAKE_OBJECTS = "object_key string, modified_at timestamp, body string"
RAW_QUOTES = f"arrival_seq bigint, {QUOTE}, loaded_at timestamp"
LOAD_CURSORS = "symbol string, last_ts bigint"
WATCHLIST = "symbol string"
EXCHANGE_CALENDAR = "entry_id bigint, venue string, calendar_date date, is_open boolean"
