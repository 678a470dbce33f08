"""Test data builders. All quotes, responses and malformed documents in the tests are synthetic."""

import io
import json
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.operators.quotes import silver_quotes


def day(offset: int) -> date:
    """Return the date of the bar at zero-based `offset` in `make_bars_df`."""
    return date(2024, 1, 1) + timedelta(offset)


def new_york_epoch(local_time: str, fold: int = 0) -> int:
    """Convert New York local time to epoch seconds; `fold=1` selects the later of two ambiguous times when DST ends."""
    return int(
        datetime.fromisoformat(local_time)
        .replace(tzinfo=ZoneInfo("America/New_York"), fold=fold)
        .timestamp()
    )


NOON = new_york_epoch("2025-03-17 12:00")
SECONDS_PER_DAY = 86_400


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def quote(symbol="AAA", t=NOON, c=10.0, **fields) -> dict:
    """Build a quote with valid defaults, overridden by `fields`."""
    defaults = {
        "d": 0.5,
        "dp": 1.0,
        "h": 1000.0,
        "l": 0.5,
        "o": 9.0,
        "pc": 9.5,
        "fetched_at": t,
    }
    return {"symbol": symbol, "t": t, "c": c, **defaults, **fields}


def document(*args, without=(), **fields) -> str:
    return json.dumps(
        {
            name: value
            for name, value in quote(*args, **fields).items()
            if name not in without
        }
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_raw_df(spark: SparkSession, *quotes: dict, first_seq: int = 1) -> DataFrame:
    """Create a DataFrame of raw quotes, assigning `arrival_seq` in argument order."""
    rows = [
        {"arrival_seq": seq, "loaded_at": to_utc_datetime(NOON), **row}
        for seq, row in enumerate(quotes, first_seq)
    ]
    return table(spark, schemas.RAW_QUOTES, rows)


def make_silver_df(spark: SparkSession, *quotes: dict) -> DataFrame:
    return silver_quotes(make_raw_df(spark, *quotes))


def make_messages_df(spark: SparkSession, payloads: dict[int, str | None]) -> DataFrame:
    """Create a DataFrame of topic messages from payloads keyed by offset."""
    rows = [
        (offset, to_utc_datetime(NOON + 0.75), payload)
        for offset, payload in payloads.items()
    ]
    return table(spark, schemas.TOPIC_MESSAGES, rows)


def objects(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    """Create a DataFrame of lake objects from a mapping of object key to body."""
    return table(
        spark,
        schemas.LAKE_OBJECTS,
        [(key, to_utc_datetime(NOON), body) for key, body in bodies.items()],
    )


def watchlist(spark: SparkSession, *symbols: str) -> DataFrame:
    return table(spark, schemas.WATCHLIST, [(symbol,) for symbol in symbols])


def cursors(spark: SparkSession, **last_ts: int) -> DataFrame:
    return table(spark, schemas.LOAD_CURSORS, last_ts.items())


def make_bars_df(spark: SparkSession, **bars_by_symbol) -> DataFrame:
    """Create consecutive daily bars per symbol from closing prices or (high, low, close) tuples. None skips a day."""
    rows = [
        (
            symbol,
            day(offset),
            *(map(float, bar if isinstance(bar, tuple) else (bar,) * 3)),
        )
        for symbol, bars in bars_by_symbol.items()
        for offset, bar in enumerate(bars)
        if bar is not None
    ]
    return table(
        spark,
        "symbol string, trade_date date, high double, low double, close double",
        rows,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by value with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by symbol and trade date."""
    return [row[-1] for row in collect_sorted_rows(df, "symbol", "trade_date", column)]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def disable_broadcast_and_coalescing(session: SparkSession) -> SparkSession:
    """Disable broadcasts and partition coalescing so small inputs are planned like large ones."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.quotelake.lookup.broadcastBytes", "-1")
    session.conf.set("spark.quotelake.lookup.rowsPerTask", "20")
    return session
