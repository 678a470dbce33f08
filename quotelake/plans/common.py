"""Input readers and helpers shared by most jobs."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_midnight
from quotelake.operators.bars import daily_bars, daily_summary
from quotelake.operators.quotes import silver_quotes, to_silver_quotes_by_day
from quotelake.sources.inputs import read_table

# UTC cutoff dates for the intermediate merges in jobs that replay the raw table's history.
MERGE_DATES = (date(2024, 7, 1), date(2025, 1, 1))


def read_loader_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the lake objects, the watchlist and the load cursors."""
    return [
        read_table(spark, data_dir, name)
        for name in ("lake_objects", "watchlist", "load_cursors")
    ]


def read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw quotes table without transformations."""
    return read_table(spark, data_dir, "raw_quotes")


def read_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean quotes produced by a full refresh of the silver layer."""
    return silver_quotes(read_raw_quotes(spark, data_dir))


def read_clean_quotes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean quotes, partitioned for aggregation by symbol and trade date."""
    return to_silver_quotes_by_day(read_raw_quotes(spark, data_dir))


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars aggregated from the clean quotes."""
    return daily_bars(read_clean_quotes_by_day(spark, data_dir))


def read_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars with the additional metrics needed by the candlestick and tree charts."""
    return daily_summary(read_clean_quotes_by_day(spark, data_dir))


def iter_increments(raw: DataFrame, merge_dates: Sequence[date]) -> Iterator[DataFrame]:
    """Yield the incremental batch of raw rows loaded before each of `merge_dates`, then the remaining rows."""
    for merge_date in sorted(merge_dates):
        is_before_cutoff = F.col("loaded_at") < utc_midnight(merge_date)
        yield raw.filter(is_before_cutoff)
        raw = raw.filter(~is_before_cutoff)
    yield raw
