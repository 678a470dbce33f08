"""Gold layer jobs. Each builds its table independently from the raw table and reads it back from storage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import kpis
from quotelake.plans.common import (
    MERGE_DATES,
    read_daily_bars,
    iter_increments,
    read_clean_quotes,
    read_raw_quotes,
    read_daily_summary,
)
from quotelake.session import materialize, run_concurrently
from quotelake.sources.files import fresh_location
from quotelake.warehouse import followers, gold
from quotelake.warehouse.models import register_latest_view
from quotelake.warehouse.silver import SilverLayer


def gold_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table from each symbol's most recently fetched clean quote."""
    table = gold.KPI.table(fresh_location(spark))
    table.replace(kpis.get_last_fetched_quotes(read_clean_quotes(spark, data_dir)))
    return table.read()


def gold_kpi_history(
    spark: SparkSession, data_dir: str, merge_dates: Sequence[date] = MERGE_DATES
) -> DataFrame:
    """Build the insert-only KPI history by appending new silver quotes after each merge."""
    root = fresh_location(spark)
    history = followers.kpi_history(root, "month")
    silver = SilverLayer(root, [history])
    for increment in iter_increments(read_raw_quotes(spark, data_dir), merge_dates):
        silver.merge(increment)
    return history.table.read().select(*kpis.HISTORY_COLUMNS)


def gold_kpi_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest KPI row by market time, as a view over the stored KPI history."""
    history = followers.kpi_history(fresh_location(spark), "month")
    history.table.replace(
        history.derive(read_clean_quotes(spark, data_dir)).withColumn(
            "run", F.lit(1).cast("bigint")
        )
    )
    return register_latest_view(history.table)


def gold_ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC bars from clean tick prices, per symbol and New York trading date."""
    return gold.OHLC.build(
        fresh_location(spark), read_daily_bars(spark, data_dir)
    ).read()


def gold_sma_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 20-, 50- and 200-bar simple moving averages of the close, allowing partial windows."""
    return gold.SMA.build(
        fresh_location(spark), read_daily_bars(spark, data_dir)
    ).read()


def gold_rsi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14-bar relative strength index table, partitioned by date and clustered by symbol."""
    return gold.RSI.build(
        fresh_location(spark), read_daily_bars(spark, data_dir)
    ).read()


def gold_atr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14-bar average true range table, partitioned by date and clustered by symbol."""
    return gold.ATR.build(
        fresh_location(spark), read_daily_bars(spark, data_dir)
    ).read()


def gold_candlestick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candlesticks using the vendor's day range, with the mean price as the trend line."""
    return gold.CANDLESTICK.build(
        fresh_location(spark), read_daily_summary(spark, data_dir)
    ).read()


def gold_treechart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest trading day's mean price and all-time volatility for each symbol quoted that day."""
    return gold.TREECHART.build(
        fresh_location(spark), read_daily_summary(spark, data_dir)
    ).read()


def dashboard_range_read(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "ZEVQAN",
    first: date = date(2024, 10, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Build the OHLC and ATR tables for all symbols, then query them for one symbol and date range."""
    root = fresh_location(spark)
    bars = materialize(read_daily_bars(spark, data_dir))
    run_concurrently(
        spark, lambda: gold.OHLC.build(root, bars), lambda: gold.ATR.build(root, bars)
    )
    return gold.chart_range(root, symbol, first, last)
