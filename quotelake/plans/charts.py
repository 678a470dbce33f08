"""Time series and per-symbol metrics for dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import bars, kpis, splits
from quotelake.plans.common import (
    read_daily_bars,
    read_clean_quotes,
    read_raw_quotes,
    read_daily_summary,
)


def recent_candles(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Return each symbol's latest `count` daily candles, regardless of their age."""
    return bars.recent_candles(read_daily_summary(spark, data_dir), count)


def ohlc_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars to weekly and monthly bars for long-range charts."""
    return bars.roll_up_bars(read_daily_bars(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close across trading days on which it has no bar."""
    return bars.forward_fill_closes(read_daily_bars(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted daily closes, so that a split does not look like a crash on a long-range chart."""
    return splits.compute_split_adjusted_closes(read_clean_quotes(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str, width: int = 200) -> DataFrame:
    """Downsample each symbol's tick history to the points needed for a chart `width` pixels wide."""
    return bars.downsample(read_clean_quotes(spark, data_dir), width)


def symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time mean price and volatility of every symbol, including those no longer quoted."""
    return kpis.volatility(read_clean_quotes(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's 5th, 50th and 95th price percentiles, giving a range that is robust to outliers."""
    return kpis.price_percentiles(read_clean_quotes(spark, data_dir))


def kpi_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote as of each month end, matching a full refresh at that point in time."""
    return kpis.month_end_quotes(read_raw_quotes(spark, data_dir))
