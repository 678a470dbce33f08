"""Silver layer jobs that build clean quotes from the raw table by full refresh or incremental merge."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import quotes
from quotelake.operators.bars import DAILY_KEY, PRICES
from quotelake.plans.common import MERGE_DATES, iter_increments, read_raw_quotes
from quotelake.schemas import QUOTE_TYPES, RAW_QUOTES
from quotelake.sources.files import Location, fresh_location
from quotelake.sources.inputs import table_path
from quotelake.sources.tables import Table
from quotelake.warehouse import followers
from quotelake.warehouse.models import register_bronze_view
from quotelake.warehouse.silver import SilverLayer


def bronze_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a view of the raw table with descriptive column names. The view reflects later appends."""
    return register_bronze_view(Location(spark, table_path(data_dir, "raw_quotes")))


def typed_quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's epoch seconds to timestamps, New York local time and trading date, without cleaning."""
    return quotes.to_typed_quotes(read_raw_quotes(spark, data_dir)).select(
        "arrival_seq",
        "symbol",
        "current_price",
        "market_time_utc",
        "market_time_us",
        "trade_date",
        "fetched_at",
    )


def newest_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched raw row per symbol and market time, with a validity flag."""
    return quotes.get_latest_fetches(read_raw_quotes(spark, data_dir)).select(
        "arrival_seq", *QUOTE_TYPES, "valid"
    )


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table, keeping the latest fetch per symbol and market time if it is valid."""
    silver = SilverLayer(fresh_location(spark))
    silver.refresh(read_raw_quotes(spark, data_dir))
    return silver.table.read().select(*quotes.SILVER_COLUMNS)


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, merge_dates: Sequence[date] = MERGE_DATES
) -> DataFrame:
    """Build the silver table with one merge per date plus a final merge. Existing quotes are never updated."""
    silver = SilverLayer(fresh_location(spark))
    for increment in iter_increments(read_raw_quotes(spark, data_dir), merge_dates):
        silver.merge(increment)
    return silver.table.read().select(*quotes.SILVER_COLUMNS)


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by silver validation, recording the first rule each one fails."""
    quarantine = Table(
        fresh_location(spark) / "rejected_quotes",
        f"{RAW_QUOTES}, reason string, older_valid boolean",
    )
    quarantine.replace(quotes.get_rejected_quotes(read_raw_quotes(spark, data_dir)))
    return quarantine.read().select(
        "arrival_seq", "symbol", "t", "reason", "older_valid"
    )


def upsert_touched_bars(
    spark: SparkSession, data_dir: str, merge_dates: Sequence[date] = MERGE_DATES[-1:]
) -> DataFrame:
    """Upsert daily bars on each silver merge and return the bars inserted or updated by the last merge."""
    root = fresh_location(spark)
    bars = followers.create_daily_bars_table(root, "month")
    silver = SilverLayer(root, [bars])
    for increment in iter_increments(read_raw_quotes(spark, data_dir), merge_dates):
        silver.merge(increment)
    return bars.touched_by(silver.last_run()).select(
        *DAILY_KEY, *PRICES, "new_quotes", "action"
    )
