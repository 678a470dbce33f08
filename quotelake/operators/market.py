"""Market-wide analytics. Broadcasts and single-partition windows here only handle one row per date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.series import exceeds, relative_strength
from quotelake.operators.bars import DAILY_KEY, value_at_close, daily_bars
from quotelake.operators.indicators import (
    RSI_LENGTH,
    with_gain_loss,
    with_log_return,
    with_sma,
)
from quotelake.operators.ranking import get_top_n_per_key
from quotelake.session import materialize


def get_top_movers(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` gainers and losers, ranked by the vendor's percent change at the close."""
    change = F.col("change_percent")
    movers = daily_bars(
        silver, value_at_close("change_percent").alias("change_percent")
    ).filter(change != 0)
    with_side = movers.withColumn(
        "side", F.when(change > 0, "gainer").otherwise("loser")
    )
    ranked = get_top_n_per_key(
        with_side, ["trade_date", "side"], [F.abs(change).desc(), "symbol"], n
    )
    return ranked.select(
        "trade_date", "side", "place", "symbol", "close", "change_percent"
    )


def compute_breadth(bars: DataFrame, sma_length: int = 50) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, symbols above their SMA, and the advance-decline line."""
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_gain_loss(with_sma(bars, [sma_length]))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(F.col("delta") > 0).alias("advancers"),
            F.count_if(F.col("delta") < 0).alias("decliners"),
            F.count_if(exceeds(F.col("close"), F.col(f"sma_{sma_length}d"))).alias(
                f"above_sma_{sma_length}"
            ),
        )
        .withColumn(
            "ad_line",
            F.sum(F.col("advancers") - F.col("decliners")).over(cumulative_window),
        )
    )


def compute_betas(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted mean return of all symbols."""
    returns = materialize(
        with_log_return(bars).selectExpr(*DAILY_KEY, "log_return AS own").dropna()
    )
    market_returns = returns.groupBy("trade_date").agg(F.avg("own").alias("market"))
    market_varies = F.min("market") < F.max("market")
    symbol_varies = F.min("own") < F.max("own")
    covariance = F.covar_pop("own", "market")
    return (
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            F.when(market_varies, F.try_divide(covariance, F.var_pop("market"))).alias(
                "beta"
            ),
            F.when(
                market_varies & symbol_varies,
                F.try_divide(covariance, F.stddev_pop("own") * F.stddev_pop("market")),
            ).alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def compute_screener_metrics(
    bars: DataFrame,
    watchlist: DataFrame,
    lookback_weeks: int = 52,
    sma_length: int = 200,
) -> DataFrame:
    """Return each watchlist symbol's latest close, closing range over `lookback_weeks`, SMA and RSI.

    Only the latest bar is needed, so each metric uses a single aggregate instead of a sliding window.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    recent_close = F.when(
        F.datediff("latest", "trade_date") < 7 * lookback_weeks, F.col("close")
    )
    gain, loss = (
        F.sum(F.when(F.col("recency") <= RSI_LENGTH, F.col(name)))
        for name in ("gain", "loss")
    )
    latest_metrics = (
        with_gain_loss(bars)
        .withColumns(
            {
                "recency": F.row_number().over(latest_first_window),
                "latest": F.first("trade_date").over(latest_first_window),
            }
        )
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("trade_date"),
            F.max_by("close", "trade_date").alias("close"),
            F.max(recent_close).alias(f"high_{lookback_weeks}w"),
            F.min(recent_close).alias(f"low_{lookback_weeks}w"),
            F.avg(F.when(F.col("recency") <= sma_length, F.col("close"))).alias(
                f"sma_{sma_length}d"
            ),
            relative_strength(gain, loss).alias(f"rsi_{RSI_LENGTH}"),
        )
    )
    return watchlist.join(latest_metrics, "symbol", "left")
