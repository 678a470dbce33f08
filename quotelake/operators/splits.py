"""Stock split detection from quote data, and split-adjusted closes.

On the day of a split the vendor reports a split-adjusted previous close, while the stored bar for the
previous day remains unadjusted. An ordinary price move, however large, leaves the two equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.series import expanding_window, previous_value
from quotelake.operators.bars import DAILY_KEY, value_at_close, daily_bars


def compute_split_adjusted_closes(
    silver: DataFrame, tolerance: float = 0.05, max_gap_days: int = 7
) -> DataFrame:
    """Return each bar's close, its split-adjusted close and, on split days, the `split_ratio` of new to old shares.

    The last tick before a split is rarely the official close, so a relative error up to `tolerance` is allowed.
    Splits are not detected across gaps longer than `max_gap_days`, where they could be missed price moves.
    """
    # Clamp to the vendor's day range so that a price spike at the close is not mistaken for a split.
    clamped_price = F.least(F.greatest("current_price", "day_low"), "day_high")
    bars = daily_bars(
        silver,
        value_at_close("prev_close").alias("restated_close"),
        value_at_close(F.when(clamped_price > 0, clamped_price)).alias(
            "plausible_close"
        ),
    )
    observed_ratio = F.col("observed_ratio")
    nearest_ratio = _nearest_split_ratio(observed_ratio)
    is_split = (
        (nearest_ratio != 1)
        & (F.abs(observed_ratio / nearest_ratio - 1) <= tolerance)
        & (F.col("gap_days") <= max_gap_days)
    )
    cumulative_ratio = F.product(F.coalesce("split_ratio", F.lit(1.0)))
    adjustment_factor = cumulative_ratio.over(
        Window.partitionBy("symbol")
    ) / cumulative_ratio.over(expanding_window())
    return (
        bars.withColumn(
            "observed_ratio",
            previous_value("plausible_close") / F.col("restated_close"),
        )
        .withColumn("gap_days", F.datediff("trade_date", previous_value("trade_date")))
        .withColumn("split_ratio", F.when(is_split, nearest_ratio))
        .select(
            *DAILY_KEY,
            "close",
            "split_ratio",
            (F.col("close") / adjustment_factor).alias("adjusted_close")
        )
    )


def _nearest_split_ratio(ratio: Column) -> Column:
    """Round `ratio` to the nearest multiple of 1/2; for a reverse split, round its reciprocal and invert the result."""
    return F.when(ratio >= 1, F.rint(2 * ratio) / 2).otherwise(2 / F.rint(2 / ratio))
