"""Data quality checks on the feed, the loader and the models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import audits, bars, coverage, kpis
from quotelake.plans.common import (
    MERGE_DATES,
    read_daily_bars,
    read_clean_quotes_by_day,
    read_clean_quotes,
    read_raw_quotes,
)
from quotelake.session import repartition_if_small
from quotelake.sources.inputs import read_table


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per load date by outcome: duplicate, null key, superseded, accepted or invalid."""
    return audits.daily_quality(read_raw_quotes(spark, data_dir))


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market timestamps for which the vendor reported multiple prices, with the first and last price."""
    return audits.find_revised_quotes(read_raw_quotes(spark, data_dir))


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile load cursors with the raw table to find cursors that are missing, behind or ahead of the data."""
    watchlist, cursors = (
        read_table(spark, data_dir, name) for name in ("watchlist", "load_cursors")
    )
    return audits.cursor_status(read_raw_quotes(spark, data_dir), watchlist, cursors)


def incremental_drift(
    spark: SparkSession, data_dir: str, merge_dates: Sequence[date] = MERGE_DATES
) -> DataFrame:
    """Find quotes that differ between an incrementally merged silver table and a full refresh."""
    return audits.merge_drift(read_raw_quotes(spark, data_dir), merge_dates)


def kpi_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose KPI tile is stale because the latest fetch does not have the latest market timestamp."""
    return kpis.find_latest_quote_mismatches(read_clean_quotes(spark, data_dir))


def vendor_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bars with the vendor's previous close and day range to detect splits, missed closes and bad ticks."""
    return bars.reconcile_with_vendor(read_clean_quotes_by_day(spark, data_dir))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each watchlist symbol's latest clean quote at the last load, to find halts and stale feeds."""
    last_load = read_raw_quotes(spark, data_dir).agg(F.max("loaded_at")).scalar()
    return kpis.freshness(
        read_clean_quotes(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        last_load,
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more trading days in a symbol's bars, and feed-wide outages on trading days."""
    return coverage.find_trading_gaps(
        read_daily_bars(spark, data_dir),
        read_table(spark, data_dir, "exchange_calendar"),
    )


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw symbols that are not on the watchlist, with their watchlist match after normalization, if any."""
    return coverage.find_unlisted_symbols(
        read_raw_quotes(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each watchlist symbol's progress through the polls, topic, lake and raw table, and its bottleneck."""
    polls, messages = (
        repartition_if_small(read_table(spark, data_dir, name))
        for name in ("poll_responses", "topic_messages")
    )
    objects, watchlist = (
        read_table(spark, data_dir, name) for name in ("lake_objects", "watchlist")
    )
    return coverage.stage_progress(
        polls, messages, objects, read_raw_quotes(spark, data_dir), watchlist
    )


def approx_load_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of fetch-to-load latency."""
    return audits.load_delays(read_raw_quotes(spark, data_dir))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct quotes and symbols per load date, per month and overall, to measure feed duplication."""
    return audits.estimate_distinct_counts(read_raw_quotes(spark, data_dir))
