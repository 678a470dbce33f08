"""Technical indicators over daily bars.

Each function adds columns to the input bars. They all use the same window ordering, so chaining
them requires only one shuffle and one sort.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.series import (
    trailing_window,
    moving_mean,
    previous_value,
    relative_strength,
)

SMA_LENGTHS = (20, 50, 200)
RSI_LENGTH = 14
ATR_LENGTH = 14
TRADING_DAYS_PER_YEAR = 252


def with_sma(bars: DataFrame, lengths: Sequence[int] = SMA_LENGTHS) -> DataFrame:
    """Add `sma_<n>d`, the simple moving average of the last n closes, for each length."""
    return bars.withColumns({f"sma_{n}d": moving_mean("close", n) for n in lengths})


def with_gain_loss(bars: DataFrame) -> DataFrame:
    """Add `delta`, the change from the previous close, and split it into non-negative `gain` and `loss`."""
    delta = F.col("delta")
    return bars.withColumn(
        "delta", F.col("close") - previous_value("close")
    ).withColumns(
        {
            "gain": F.when(delta > 0, delta).otherwise(0.0),
            "loss": F.when(delta < 0, -delta).otherwise(0.0),
        }
    )


def with_rsi(bars: DataFrame, length: int = RSI_LENGTH) -> DataFrame:
    """Add `rsi_<length>` using simple averages of gains and losses. RSI is 100 for first bars and flat series."""
    rolling_sums = {
        f"_{name}": F.sum(name).over(trailing_window(length))
        for name in ("gain", "loss")
    }
    with_sums = with_gain_loss(bars).withColumns(rolling_sums)
    return with_sums.withColumn(
        f"rsi_{length}", relative_strength(F.col("_gain"), F.col("_loss"))
    ).drop(*rolling_sums)


def with_true_range(bars: DataFrame) -> DataFrame:
    """Add `prev_close` and `true_range`, the bar's range extended to that close; null for a symbol's first bar."""
    high = F.col("high")
    low = F.col("low")
    prev_close = F.col("prev_close")
    true_range = F.greatest(high, prev_close) - F.least(low, prev_close)
    # `greatest` and `least` skip nulls, so the first bar must be excluded explicitly.
    return bars.withColumn("prev_close", previous_value("close")).withColumn(
        "true_range", F.when(prev_close.isNotNull(), true_range)
    )


def with_atr(bars: DataFrame, length: int = ATR_LENGTH) -> DataFrame:
    """Add `atr_<length>`, the simple average of the non-null true ranges over the last `length` bars."""
    return with_true_range(bars).withColumn(
        f"atr_{length}", F.avg("true_range").over(trailing_window(length))
    )


def with_bollinger_bands(
    bars: DataFrame, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Add the moving average as `middle_band`, with bands `num_std` standard deviations above and below it."""
    window = trailing_window(length)
    middle_band = F.col("middle_band")
    band_offset = num_std * F.col("_deviation")
    return (
        bars.withColumns(
            {
                "middle_band": F.avg("close").over(window),
                "_deviation": F.stddev_pop("close").over(window),
            }
        )
        .withColumns(
            {
                "upper_band": middle_band + band_offset,
                "lower_band": middle_band - band_offset,
            }
        )
        .drop("_deviation")
    )


def with_log_return(bars: DataFrame) -> DataFrame:
    """Add `log_return` relative to the previous close; null for a symbol's first bar."""
    return bars.withColumn(
        "log_return", F.log(F.col("close") / previous_value("close"))
    )


def with_rolling_volatility(bars: DataFrame, length: int = 20) -> DataFrame:
    """Add `volatility_<length>d`, the annualised standard deviation of the last `length` log returns."""
    daily_volatility = F.stddev_pop("log_return").over(trailing_window(length))
    return with_log_return(bars).withColumn(
        f"volatility_{length}d", daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR)
    )
