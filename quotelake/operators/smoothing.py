"""Recursive indicators that depend on a symbol's full history and cannot be expressed with a window frame.

Spark partitions and sorts the bars; pandas then smooths all the symbols of an Arrow batch at once.
"""

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.series import bar_number, trailing_window, relative_strength
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.indicators import with_gain_loss, with_true_range

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference `macd`, and its EMA `macd_signal`."""
    fast_col, slow_col = f"ema_{fast}", f"ema_{slow}"

    def compute_emas(histories: pd.DataFrame) -> dict[str, pd.Series]:
        symbols = histories["symbol"]
        fast_ema, slow_ema = (
            _compute_ewma(histories["close"], symbols, 2 / (n + 1))
            for n in (fast, slow)
        )
        macd_line = fast_ema - slow_ema
        signal_line = _compute_ewma(macd_line, symbols, 2 / (signal + 1))
        return {
            fast_col: fast_ema,
            slow_col: slow_ema,
            "macd": macd_line,
            "macd_signal": signal_line,
        }

    return _map_symbol_histories(
        bars.select(*DAILY_KEY, "close"),
        compute_emas,
        [fast_col, slow_col, "macd", "macd_signal"],
    )


def compute_wilder_rsi_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute RSI and ATR with Wilder's smoothing, starting at the first bar that has `length` price changes."""
    value_cols = ["gain", "loss", "true_range"]
    # Seed with a simple moving average, then smooth exponentially with alpha = 1 / length.
    is_seed_bar = F.col("bar") == length + 1
    seeded_cols = {
        name: F.when(is_seed_bar, F.avg(name).over(trailing_window(length))).otherwise(
            F.col(name)
        )
        for name in value_cols
    }
    seeded_bars = (
        with_true_range(with_gain_loss(bars))
        .withColumn("bar", bar_number())
        .withColumns(seeded_cols)
    )

    def apply_smoothing(histories: pd.DataFrame) -> dict[str, pd.Series]:
        return {
            name: _compute_ewma(histories[name], histories["symbol"], 1 / length)
            for name in value_cols
        }

    smoothed = _map_symbol_histories(
        seeded_bars.where(F.col("bar") > length).select(*DAILY_KEY, *value_cols),
        apply_smoothing,
        value_cols,
    )
    rsi = relative_strength(F.col("gain"), F.col("loss"))
    return smoothed.select(
        *DAILY_KEY, rsi.alias("rsi"), F.col("true_range").alias("atr")
    )


def _compute_ewma(values: pd.Series, symbols: pd.Series, alpha: float) -> pd.Series:
    """Compute each symbol's exponentially weighted moving average, seeded with its first value."""
    return (
        values.groupby(symbols, sort=False)
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .droplevel(0)
    )


def _rebatch_by_symbol(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Realign sorted batches to symbol boundaries. Buffers at most one symbol, which has one bar per day."""
    buffered = None
    for batch in batches:
        rows = pd.concat([buffered, batch], ignore_index=True)
        is_last_symbol = rows["symbol"] == rows["symbol"].iloc[-1]
        buffered = rows[is_last_symbol]
        if not is_last_symbol.all():
            yield rows[~is_last_symbol]
    if buffered is not None:
        yield buffered


def _map_symbol_histories(
    bars: DataFrame,
    compute: Callable[[pd.DataFrame], dict[str, pd.Series]],
    output_cols: list[str],
) -> DataFrame:
    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for histories in _rebatch_by_symbol(batches):
            yield histories[DAILY_KEY].assign(**compute(histories))

    schema = ", ".join(
        [
            "symbol string",
            "trade_date date",
            *(f"{name} double" for name in output_cols),
        ]
    )
    return (
        bars.repartition("symbol")
        .sortWithinPartitions(*DAILY_KEY)
        .mapInPandas(process_partition, schema)
    )
