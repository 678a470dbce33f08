"""Market analytics jobs that compare symbols with each other and with the overall market."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import correlation, market
from quotelake.plans.common import read_daily_bars, read_clean_quotes_by_day
from quotelake.sources.inputs import read_table


def market_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's latest close with its 52-week range, 200-bar SMA and RSI."""
    return market.compute_screener_metrics(
        read_daily_bars(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers, ranked by the vendor's percent change."""
    return market.get_top_movers(read_clean_quotes_by_day(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the advance-decline line and daily counts of advancers, decliners and symbols above their 50-bar SMA."""
    return market.compute_breadth(read_daily_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted average return of all symbols."""
    return market.compute_betas(read_daily_bars(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, linking pairs with highly correlated daily returns."""
    return correlation.correlated_groups(read_daily_bars(spark, data_dir))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's three most correlated peers using an approximate hash-based search, which may miss a few."""
    return correlation.correlated_peers(read_daily_bars(spark, data_dir))
