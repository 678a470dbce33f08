"""Window expressions over each symbol's daily bars.

A symbol has at most one bar per day, so window partition size is bounded by the date range,
regardless of tick volume. Frames count bars, not days, and short histories use partial frames.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Number of bars in each partial sum of a long moving sum.
_CHUNK_BARS = 10


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing_window(length: int) -> WindowSpec:
    """Return a window over the current bar and the preceding `length - 1` bars."""
    return symbol_date_window().rowsBetween(1 - length, Window.currentRow)


def preceding_window(length: int) -> WindowSpec:
    """Return a window over the preceding `length` bars, excluding the current bar."""
    return symbol_date_window().rowsBetween(-length, -1)


def expanding_window() -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def bar_number() -> Column:
    """Return the bar's 1-based row number within its symbol's history."""
    return F.row_number().over(symbol_date_window())


def previous_value(column: Column | str) -> Column:
    """Return the value from the symbol's previous bar, regardless of date gaps."""
    return F.lag(column).over(symbol_date_window())


def moving_sum(sql_expr: str, length: int, bars_back: int = 0) -> Column:
    """Sum a non-null SQL expression over `length` bars, ending `bars_back` bars before the current one.

    Spark recomputes a sliding frame for every row. Combining partial sums of short chunks takes
    a tenth of the operations and, unlike a running total, never subtracts, so an outlier leaves
    no residual rounding error after it exits the frame.
    """
    if length < 1:
        raise ValueError(f"a frame needs at least one bar, not {length}")
    window_sql = "PARTITION BY symbol ORDER BY trade_date"
    partial_sums = (
        f"lag(sum({sql_expr}) OVER ({window_sql} ROWS {min(_CHUNK_BARS, length - offset) - 1} PRECEDING), "
        f"{bars_back + offset}, 0) OVER ({window_sql})"
        for offset in range(0, length, _CHUNK_BARS)
    )
    return F.expr(" + ".join(partial_sums))


def moving_mean(sql_expr: str, length: int) -> Column:
    """Average a non-null SQL expression over the last `length` bars, or all available bars if there are fewer."""
    return moving_sum(sql_expr, length) / F.least(bar_number(), F.lit(length))


def relative_strength(gain: Column, loss: Column) -> Column:
    """Return gains as a percentage of gains plus losses (RSI), or 100 if the loss is zero."""
    return F.when(loss == 0, 100.0).otherwise(100 * (gain / (gain + loss)))


def exceeds(value: Column, threshold: Column) -> Column:
    """Check whether `value` exceeds `threshold` by more than a floating-point tolerance relative to `close`."""
    return value - threshold > 1e-9 * F.col("close")


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to `[-limit, limit]`, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
