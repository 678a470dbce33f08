"""Build OHLC bars and candles from silver quotes.

Bars use plain aggregations, with a map-side combine before the shuffle. Functions that accept
`extra` compute those additional aggregates in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import fetch_sort_key, tick_sort_key_to_timestamp
from quotelake.functions.series import symbol_date_window, previous_value
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import get_top_n_per_key
from quotelake.schemas import PRICE_COLUMN_MAP
from quotelake.session import materialize

DAILY_KEY = ["symbol", "trade_date"]
PRICES = ["open", "high", "low", "close"]

# SQL expressions that merge two partial bars, `old` and `new`, into one bar covering all their ticks.
BAR_MERGE_EXPRS = {
    "open": "IF(new.first_tick < old.first_tick, new.open, old.open)",
    "high": "greatest(old.high, new.high)",
    "low": "least(old.low, new.low)",
    "close": "IF(new.last_tick > old.last_tick, new.close, old.close)",
    "ticks": "old.ticks + new.ticks",
    "first_tick": "least(old.first_tick, new.first_tick)",
    "last_tick": "greatest(old.last_tick, new.last_tick)",
}
DAILY_BAR_MERGE_EXPRS = {
    **BAR_MERGE_EXPRS,
    "last_tick_time": "greatest(old.last_tick_time, new.last_tick_time)",
}
SUMMARY_MERGE_EXPRS = {
    **DAILY_BAR_MERGE_EXPRS,
    "vendor_low": "least(old.vendor_low, new.vendor_low)",
    "vendor_high": "greatest(old.vendor_high, new.vendor_high)",
    "mean_price": "old.mean_price + (new.mean_price - old.mean_price) * new.ticks / (old.ticks + new.ticks)",
    "price_variance": (
        "(old.ticks * old.price_variance + new.ticks * new.price_variance) / (old.ticks + new.ticks)"
        " + power((new.mean_price - old.mean_price) / (old.ticks + new.ticks), 2) * old.ticks * new.ticks"
    ),
    "last_second": "greatest(old.last_second, new.last_second)",
    "last_price": "IF(new.last_second > old.last_second, new.last_price, old.last_price)",
    "last_fetch": "greatest(old.last_fetch, new.last_fetch)",
    "last_fetched_quote": "IF(new.last_fetch > old.last_fetch, new.last_fetched_quote, old.last_fetched_quote)",
}


def _ohlc_aggregates(order_col: str) -> list[Column]:
    """Return OHLC aggregates. `first_tick` and `last_tick` are the `order_col` values of the open and close."""
    return [
        F.expr(f"min_by(current_price, {order_col}) AS open"),
        F.expr("max(current_price) AS high"),
        F.expr("min(current_price) AS low"),
        F.expr(f"max_by(current_price, {order_col}) AS close"),
        F.expr("count(*) AS ticks"),
        F.expr(f"min({order_col}) AS first_tick"),
        F.expr(f"max({order_col}) AS last_tick"),
    ]


def value_at_close(column: Column | str) -> Column:
    """Return an aggregate that selects `column` from the day's closing quote."""
    return F.max_by(column, "tick_order")


def daily_bars(silver: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate ticks into OHLC bars per symbol and trading date, using exchange local time."""
    last_tick_time = tick_sort_key_to_timestamp(F.max("tick_order")).alias(
        "last_tick_time"
    )
    return silver.groupBy(*DAILY_KEY).agg(
        *_ohlc_aggregates("tick_order"), last_tick_time, *extra
    )


def interval_bars(silver: DataFrame, *extra: Column, seconds: int) -> DataFrame:
    """Aggregate ticks into bars per symbol and epoch-aligned interval, split at trading date boundaries."""
    epoch_seconds = F.col("market_timestamp_raw")
    bar_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, seconds)
    ).alias("bar_start")
    return silver.groupBy(*DAILY_KEY, bar_start).agg(
        *_ohlc_aggregates("market_timestamp_raw"), *extra
    )


def daily_summary(silver: DataFrame, *extra: Column) -> DataFrame:
    """Return daily bars with the additional tick statistics required by the gold tables."""
    quote_columns = [
        "fetched_at",
        "market_time_utc",
        "market_time_us",
        *PRICE_COLUMN_MAP.values(),
    ]
    return daily_bars(
        silver.withColumn(
            "fetch_order", fetch_sort_key("fetched_at", "market_time_utc", "trade_date")
        ),
        F.expr("min(day_low) AS vendor_low"),
        F.expr("max(day_high) AS vendor_high"),
        # Clamp to the day's range so the mean of a constant price has no floating-point error.
        F.expr(
            "least(greatest(avg(current_price), min(current_price)), max(current_price)) AS mean_price"
        ),
        F.expr("var_pop(current_price) AS price_variance"),
        # The latest tick is the close, except during the repeated hour when DST ends.
        F.expr("max(market_timestamp_raw) AS last_second"),
        F.expr("max_by(current_price, market_timestamp_raw) AS last_price"),
        F.expr("max(fetch_order) AS last_fetch"),
        F.struct(
            *(F.max_by(name, "fetch_order").alias(name) for name in quote_columns)
        ).alias("last_fetched_quote"),
        *extra,
    )


def candles(summary: DataFrame) -> DataFrame:
    """Return daily candles using the vendor's day range for low and high and the mean price as the trend line."""
    return summary.selectExpr(
        "symbol",
        "trade_date AS candle_time",
        "vendor_low AS candle_low",
        "vendor_high AS candle_high",
        "open AS candle_open",
        "close AS candle_close",
        "mean_price AS trend_line",
    )


def recent_candles(summary: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` candles per symbol; `recency` is 1 for the most recent."""
    return get_top_n_per_key(
        candles(summary), ["symbol"], [F.desc("candle_time")], count, "recency"
    )


def roll_up_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll up daily bars to calendar periods. Weeks start on Monday."""
    period_starts = [
        F.struct(
            F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")
        )
        for p in periods
    ]
    return (
        bars.select("*", F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.count("*").alias("trade_days"),
        )
    )


def reconcile_with_vendor(silver: DataFrame) -> DataFrame:
    """Compare each daily bar with the vendor's reported previous close and day range."""
    is_out_of_range = ~F.col("current_price").between(
        F.col("day_low"), F.col("day_high")
    )
    vendor_aggs = value_at_close("prev_close").alias("vendor_prev_close"), F.count_if(
        is_out_of_range
    ).alias("ticks_outside")
    return (
        daily_bars(silver, *vendor_aggs)
        .withColumn("prev_close", previous_value("close"))
        .withColumn("close_ratio", F.col("vendor_prev_close") / F.col("prev_close"))
        .select(
            *DAILY_KEY,
            "vendor_prev_close",
            "prev_close",
            "close_ratio",
            "ticks_outside",
        )
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill closes for every market date between a symbol's first and last bar.

    Market dates are those on which any symbol has a bar. Each bar is exploded only over the dates
    it covers.
    """
    closes = materialize(bars.select(*DAILY_KEY, "close"))
    # One row per date, so the unpartitioned window and the broadcasts stay small.
    dates = closes.select("trade_date").distinct()
    calendar = F.broadcast(
        dates.withColumn("day", F.row_number().over(Window.orderBy("trade_date")))
    )
    fill_until = F.coalesce(F.lead("day").over(symbol_date_window()) - 1, F.col("day"))
    return (
        closes.join(calendar, "trade_date")
        .withColumn("until", fill_until)
        .selectExpr(
            "symbol",
            "trade_date AS source_date",
            "close",
            "explode(sequence(day, until)) AS day",
        )
        .join(calendar, "day")
        .selectExpr(
            *DAILY_KEY, "source_date", "close", "source_date < trade_date AS filled"
        )
    )


def downsample(silver: DataFrame, width: int) -> DataFrame:
    """Keep the first, last, min and max tick per pixel column (M4 downsampling), preserving the rendered line."""
    ticks = materialize(
        silver.selectExpr(
            "symbol", "market_timestamp_raw AS t", "current_price AS price"
        )
    )
    time_ranges = ticks.groupBy("symbol").agg(
        F.min("t").alias("start"), F.max("t").alias("end")
    )
    bucket = F.expr(f"CAST({int(width)} * (t - start) DIV (end - start + 1) AS INT)")
    point = F.struct("t", "price")
    extremes = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct("price", "t")),
        F.min_by(point, F.struct(-F.col("price"), "t")),
    )
    return (
        lookup(ticks, time_ranges, ["symbol"], spread_by="t")
        .groupBy("symbol", bucket.alias("bucket"))
        .agg(F.array_distinct(extremes).alias("points"))
        .select("symbol", "bucket", F.inline("points"))
        .select("symbol", "t", "bucket", "price")
    )
