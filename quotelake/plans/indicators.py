"""Jobs that compute technical indicators and trading signals from each symbol's daily bars."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import indicators, signals, smoothing
from quotelake.operators.bars import DAILY_KEY
from quotelake.plans.common import read_daily_bars, read_clean_quotes_by_day


def daily_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close-to-close change, split into gain and loss."""
    return indicators.with_gain_loss(read_daily_bars(spark, data_dir)).select(
        *DAILY_KEY, "close", "delta", "gain", "loss"
    )


def daily_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range, which includes the gap from the previous close."""
    true_ranges = indicators.with_true_range(read_daily_bars(spark, data_dir))
    return true_ranges.select(*DAILY_KEY, "high", "low", "prev_close", "true_range")


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the close, the three moving averages, RSI and ATR into one wide daily table."""
    panel = indicators.with_atr(
        indicators.with_rsi(indicators.with_sma(read_daily_bars(spark, data_dir)))
    )
    return panel.select(
        *DAILY_KEY, "close", "sma_20d", "sma_50d", "sma_200d", "rsi_14", "atr_14"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the 20-bar moving average."""
    bands = indicators.with_bollinger_bands(read_daily_bars(spark, data_dir))
    return bands.select(*DAILY_KEY, "close", "middle_band", "upper_band", "lower_band")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their annualised volatility over a rolling 20-bar window."""
    returns = indicators.with_rolling_volatility(read_daily_bars(spark, data_dir))
    return returns.select(*DAILY_KEY, "log_return", "volatility_20d")


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full history."""
    return smoothing.compute_macd(read_daily_bars(spark, data_dir))


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and ATR with Wilder's smoothing, which charting tools use instead of simple averages."""
    return smoothing.compute_wilder_rsi_atr(read_daily_bars(spark, data_dir))


def rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where a symbol's RSI enters the overbought or oversold zone."""
    return signals.get_rsi_alerts(read_daily_bars(spark, data_dir))


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 1-, 5- and 20-bar forward returns by RSI zone (overbought, oversold or neutral)."""
    return signals.compute_forward_returns(read_daily_bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when the 50-bar SMA crosses the 200-bar SMA."""
    return signals.get_crossovers(read_daily_bars(spark, data_dir))


def atr_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when the close moves by more than twice the previous bar's ATR."""
    return signals.get_breakouts(read_daily_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown on closing prices, with peak, trough and recovery dates."""
    return signals.compute_max_drawdowns(read_daily_bars(spark, data_dir))


def backtest_trend_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding a symbol only while a fast SMA is above a slow SMA, with buy-and-hold as the benchmark."""
    return signals.run_trend_backtest(read_clean_quotes_by_day(spark, data_dir))
