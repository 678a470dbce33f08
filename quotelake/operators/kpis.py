"""Per-symbol KPIs for dashboard tiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_date
from quotelake.functions.validation import has_quote_key, is_valid
from quotelake.operators.audits import PERCENTILE_ACCURACY
from quotelake.operators.dates import to_sql_date_list, distinct_days
from quotelake.operators.quotes import RAW_KEY, fetch_order_struct
from quotelake.operators.ranking import get_first_per_key
from quotelake.session import materialize_with_metrics

_PRICES = [
    "current_price",
    "change_amount",
    "change_percent",
    "day_open",
    "day_high",
    "day_low",
    "prev_close",
]
TILE_COLUMNS = ["symbol", *_PRICES, "market_time_local", "as_of_time"]
HISTORY_COLUMNS = [
    "symbol",
    *_PRICES,
    "market_time_local",
    "market_time_utc",
    "as_of_time",
]
HISTORY_KEY = ["symbol", "market_time_utc"]

STALE_AFTER_SECONDS = 4 * 86_400


def history_rows(silver: DataFrame) -> DataFrame:
    """Rename silver quote columns to match the KPI schema."""
    return silver.withColumnsRenamed(
        {"market_time_us": "market_time_local", "fetched_at": "as_of_time"}
    )


def get_last_fetched_quotes(silver: DataFrame) -> DataFrame:
    """Return each symbol's most recently fetched quote, even if another has a later market time."""
    order_by = [F.desc_nulls_last("as_of_time"), F.desc("market_time_utc")]
    return get_first_per_key(history_rows(silver), ["symbol"], order_by).select(
        *TILE_COLUMNS
    )


def get_last_traded_quotes(history: DataFrame) -> DataFrame:
    """Return each symbol's KPI row with the latest market time, regardless of fetch time."""
    return get_first_per_key(history, ["symbol"], [F.desc("market_time_utc")]).select(
        *TILE_COLUMNS
    )


def last_days(df: DataFrame) -> list[date]:
    """Return the distinct values of each symbol's latest trading date."""
    return distinct_days(
        df.groupBy("symbol").agg(F.max("trade_date").alias("last_day")), "last_day"
    )


def update_live_tiles(tiles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Upsert `ticks` into `tiles`, keeping each symbol's latest market time and breaking ties by earliest arrival."""
    combined = tiles.unionByName(ticks.select(*tiles.columns))
    return get_first_per_key(
        combined, ["symbol"], [F.desc("market_time_utc"), "arrival_seq"]
    )


def find_latest_quote_mismatches(silver: DataFrame) -> DataFrame:
    """Return the symbols whose last fetched quote differs from their last traded quote."""
    latest_quotes = silver.groupBy("symbol").agg(
        F.max(F.struct("fetched_at", "market_timestamp_raw", "current_price")).alias(
            "fetched"
        ),
        F.max(F.struct("market_timestamp_raw", "current_price")).alias("traded"),
    )
    return latest_quotes.select(
        "symbol",
        F.col("fetched.current_price").alias("fetched_price"),
        F.col("traded.current_price").alias("market_price"),
        (
            F.col("traded.market_timestamp_raw") - F.col("fetched.market_timestamp_raw")
        ).alias("seconds_behind"),
    ).filter("seconds_behind > 0")


def volatility(silver: DataFrame) -> DataFrame:
    """Compute each symbol's all-time mean price, standard deviation and coefficient of variation."""
    return (
        silver.groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.avg("current_price").alias("mean_price"),
            F.stddev_pop("current_price").alias("volatility"),
        )
        .withColumn("relative_volatility", F.try_divide("volatility", "mean_price"))
    )


def price_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate price percentiles per symbol, using sketches merged across tasks."""
    quantiles = F.percentile_approx(
        "current_price",
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    percentile_cols = (
        quantiles[index].alias(f"p{percentile:02}")
        for index, percentile in enumerate(percentiles)
    )
    return silver.groupBy("symbol").agg(F.count("*").alias("quotes"), *percentile_cols)


def treechart(summary: DataFrame) -> DataFrame:
    """Compute the latest-day mean price and all-time volatility for symbols quoted on the market's latest day.

    Uses the daily summary: total tick variance is the sum of within-day and between-day variance.
    """
    symbol_window = Window.partitionBy("symbol")
    weighted_mean = F.sum(F.col("ticks") * F.col("mean_price")).over(
        symbol_window
    ) / F.sum("ticks").over(symbol_window)
    variance = F.expr(
        "sum(ticks * (price_variance + power(mean_price - all_time_mean, 2))) / sum(ticks)"
    )
    stddev = F.when(F.min("low") < F.max("high"), F.sqrt(variance)).otherwise(0.0)
    per_symbol = (
        summary.withColumn("all_time_mean", weighted_mean)
        .groupBy("symbol")
        .agg(
            F.max_by("mean_price", "trade_date").alias("avg_price"),
            stddev.alias("volatility"),
            F.try_divide(stddev, F.max("all_time_mean")).alias("relative_volatility"),
            F.max("trade_date").alias("last_day"),
        )
    )
    symbol_stats, metrics = materialize_with_metrics(
        per_symbol, last_day=F.max(F.unix_date("last_day"))
    )
    return symbol_stats.filter(F.unix_date("last_day") == metrics["last_day"]).drop(
        "last_day"
    )


def freshness(
    silver: DataFrame,
    watchlist: DataFrame,
    now: Column,
    stale_after_seconds: int = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Return the age and freshness status of each watchlist symbol's latest quote as of `now`."""
    latest_times = silver.groupBy("symbol").agg(
        F.max("market_time_utc").alias("last_market_time"),
        F.max("fetched_at").alias("last_fetch_time"),
    )
    status = (
        F.when(F.col("last_market_time").isNull(), "never")
        .when(F.col("age_seconds") > stale_after_seconds, "stale")
        .otherwise("fresh")
    )
    return (
        watchlist.join(latest_times, "symbol", "left")
        .withColumn(
            "age_seconds", F.unix_seconds(now) - F.unix_seconds("last_market_time")
        )
        .withColumn("status", status)
    )


def month_end_quotes(raw: DataFrame) -> DataFrame:
    """Return each symbol's latest quote as a full refresh would have produced it at the end of each load month.

    To avoid one refresh per month, compute the month intervals in which each quote's latest fetch
    was valid. Only the latest quote per symbol and interval is then exploded into monthly rows.
    """
    with_month = raw.withColumn("month", F.trunc(utc_date("loaded_at"), "month"))
    months_sql = f"array({to_sql_date_list(distinct_days(with_month, 'month'))})"
    covered_months = F.expr(
        f"filter({months_sql}, m -> m >= month AND (next_month IS NULL OR m < next_month))"
    )
    # This window sees at most one row per quote and month.
    month_window = Window.partitionBy(*RAW_KEY).orderBy("month")
    validity_intervals = (
        with_month.filter(has_quote_key())
        .groupBy(*RAW_KEY, "month")
        .agg(
            F.max(fetch_order_struct(is_valid().alias("valid"), "c", "dp")).alias(
                "newest"
            )
        )
        .withColumns(
            {
                "newest": F.max("newest").over(month_window),
                "next_month": F.lead("month").over(month_window),
            }
        )
        .filter("newest.valid")
        .groupBy("symbol", "month", "next_month")
        .agg(F.max(F.struct("t", "newest.c", "newest.dp")).alias("quote"))
    )
    return (
        validity_intervals.select(
            "symbol", "quote", F.explode(covered_months).alias("month")
        )
        .groupBy("month", "symbol")
        .agg(F.max("quote").alias("quote"))
        .select(
            "month",
            "symbol",
            F.col("quote.c").alias("current_price"),
            F.col("quote.dp").alias("change_percent"),
            F.timestamp_seconds("quote.t").alias("market_time_utc"),
        )
    )


def quote_totals(summary: DataFrame) -> DataFrame:
    """Aggregate a daily summary into each symbol's quote count, trading day count, and latest price and market time."""
    return summary.groupBy("symbol").agg(
        F.sum("ticks").alias("quotes"),
        F.count("*").alias("trade_days"),
        F.max_by("last_price", "last_second").alias("current_price"),
        F.timestamp_seconds(F.max("last_second")).alias("market_time_utc"),
    )


def growth_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `quote_totals` snapshots, returning `after` with the number of quotes added since `before`."""
    joined = after.join(
        before.select("symbol", F.col("quotes").alias("had")), "symbol", "left"
    )
    quotes_added_sql = "quotes - coalesce(had, 0) AS quotes_added"
    return joined.selectExpr(
        "symbol",
        "quotes",
        quotes_added_sql,
        "trade_days",
        "current_price",
        "market_time_utc",
    )
