"""Streaming jobs. Each processes all available input and returns the final state of its output table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.bars import DAILY_KEY, PRICES
from quotelake.sources.files import Location, fresh_location
from quotelake.sources.inputs import stream_table
from quotelake.streaming.arrivals import FeedSessionsJob, LateMessagesJob
from quotelake.streaming.indicators import LiveIndicatorsJob
from quotelake.streaming.ticks import LiveTilesJob, SilverStream
from quotelake.warehouse import followers


def stream_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic directly into the silver table, keeping the first valid message per symbol and market time."""
    job = SilverStream(fresh_location(spark))
    job.drain(stream_table(spark, data_dir, "topic_messages"))
    return job.silver.table.read().selectExpr(
        "symbol",
        "market_time_utc",
        "market_time_us",
        "current_price",
        "day_high",
        "day_low",
        "day_open",
        "prev_close",
        "fetched_at",
        "arrival_seq AS msg_offset",
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily bars from the quote stream, updating earlier days when late quotes arrive."""
    root = fresh_location(spark)
    bars = _followed(root, data_dir, followers.create_daily_bars_table(root))
    return bars.select(*DAILY_KEY, *PRICES, "ticks", "last_tick_time")


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute bars for live charts, including the in-progress interval."""
    root = fresh_location(spark)
    return _followed(
        root, data_dir, followers.create_interval_bars_table(root, 300)
    ).select("symbol", "bar_start", *PRICES, "ticks")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per symbol, day and direction when the price moves 2% from the previous close."""
    root = fresh_location(spark)
    return _followed(
        root, data_dir, followers.create_price_alerts_table(root)
    ).withColumnRenamed("arrival_seq", "msg_offset")


def stream_latest_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest KPI row per symbol. Late-arriving quotes never overwrite newer ones."""
    job = LiveTilesJob(fresh_location(spark))
    job.drain(stream_table(spark, data_dir, "topic_messages"))
    return job.table.read().withColumnRenamed("arrival_seq", "msg_offset")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the moving average and RSI from streamed raw rows, recomputing subsequent days after a late quote."""
    job = LiveIndicatorsJob(fresh_location(spark))
    job.drain(stream_table(spark, data_dir, "raw_quotes"))
    return job.table.read()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture late messages at or below their symbol's high-water mark, which a cursor-based load would skip."""
    job = LateMessagesJob(fresh_location(spark))
    job.drain(stream_table(spark, data_dir, "topic_messages"))
    return job.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's messages to show the timing and duration of gaps in its feed."""
    job = FeedSessionsJob(fresh_location(spark))
    job.drain(stream_table(spark, data_dir, "topic_messages"))
    return job.read()


def _followed(
    root: Location, data_dir: str, downstream: followers.DownstreamTable
) -> DataFrame:
    SilverStream(root, [downstream]).drain(
        stream_table(root.spark, data_dir, "topic_messages")
    )
    return downstream.table.read()
