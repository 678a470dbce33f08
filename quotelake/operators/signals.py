"""Trading signals and statistics derived from each symbol's ticks and daily indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.series import (
    bar_number,
    expanding_window,
    symbol_date_window,
    exceeds,
    previous_value,
    preceding_window,
)
from quotelake.operators.bars import DAILY_KEY, value_at_close, daily_bars
from quotelake.operators.indicators import (
    ATR_LENGTH,
    RSI_LENGTH,
    with_rsi,
    with_sma,
    with_true_range,
)
from quotelake.operators.ranking import get_first_per_key

OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30


def price_alerts(silver: DataFrame, percent: float) -> DataFrame:
    """Return the first quote to arrive at least `percent` from the previous close, per symbol, day and `direction`."""
    change = F.col("change_percent")
    large_moves = silver.filter(F.abs(change) >= percent).withColumn(
        "direction", F.when(change > 0, "up").otherwise("down")
    )
    return get_first_per_key(
        large_moves, [*DAILY_KEY, "direction"], ["arrival_seq"]
    ).selectExpr(
        *DAILY_KEY,
        "direction",
        "arrival_seq",
        "current_price AS price",
        "change_percent",
        "market_time_utc",
    )


def add_rsi_zone(bars: DataFrame, length: int = RSI_LENGTH) -> DataFrame:
    """Add the RSI, its `zone`, and a `settled` flag that is true once the lookback window is full."""
    # Round to six decimals so that floating-point summation order cannot push the RSI across a threshold.
    rounded_rsi = F.round(f"rsi_{length}", 6)
    zone = F.when(rounded_rsi > OVERBOUGHT_THRESHOLD, "overbought").when(
        rounded_rsi < OVERSOLD_THRESHOLD, "oversold"
    )
    flagged_bars = bars.withColumn("settled", bar_number() > length)
    return with_rsi(flagged_bars, length).withColumn("zone", zone.otherwise("neutral"))


def get_rsi_alerts(bars: DataFrame, length: int = RSI_LENGTH) -> DataFrame:
    """Return the bars where the RSI enters the overbought or oversold zone, excluding the warm-up period."""
    return (
        add_rsi_zone(bars, length)
        .withColumn("zone_before", previous_value("zone"))
        .filter("settled AND zone NOT IN ('neutral', zone_before)")
        .select(*DAILY_KEY, "zone", "close", f"rsi_{length}")
    )


def compute_forward_returns(
    bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns per RSI zone and horizon (in bars), excluding the RSI warm-up period."""
    returns = {
        str(horizon): F.lead("close", horizon).over(symbol_date_window())
        / F.col("close")
        - 1
        for horizon in horizons
    }
    return (
        add_rsi_zone(bars)
        .withColumns(returns)
        .filter("settled")
        .unpivot("zone", list(returns), "horizon", "return")
        .filter(F.col("return").isNotNull())
        .groupBy("zone", F.col("horizon").cast("int").alias("horizon"))
        .agg(
            F.count("*").alias("cases"),
            F.avg("return").alias("mean_return"),
            F.avg((F.col("return") > 0).cast("double")).alias("up_share"),
        )
    )


def get_crossovers(bars: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Return the bars where the fast SMA crosses above (`golden`) or below (`death`) the slow SMA."""
    fast_sma = F.col(f"sma_{fast}d")
    slow_sma = F.col(f"sma_{slow}d")
    signal = F.when(exceeds(fast_sma, slow_sma), "golden").when(
        exceeds(slow_sma, fast_sma), "death"
    )
    return (
        with_sma(bars, (fast, slow))
        .withColumn("signal", signal)
        .filter("signal IS NOT NULL")
        .withColumn("side_before", previous_value("signal"))
        .filter("signal != side_before")
        .select(*DAILY_KEY, "signal", "close", fast_sma, slow_sma)
    )


def get_breakouts(
    bars: DataFrame, length: int = ATR_LENGTH, atr_multiplier: float = 2.0
) -> DataFrame:
    """Return the bars whose close moved by more than `atr_multiplier` times the ATR of the preceding bars."""
    return (
        with_true_range(bars)
        .withColumns(
            {
                "prior_atr": F.avg("true_range").over(preceding_window(length)),
                "bar": bar_number(),
            }
        )
        .withColumn("move", F.col("close") - F.col("prev_close"))
        .filter(
            (F.col("bar") > length + 1)
            & exceeds(F.abs("move"), atr_multiplier * F.col("prior_atr"))
        )
        .select(*DAILY_KEY, "close", "move", "prior_atr")
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from a peak close, with its peak, trough and recovery dates."""
    # Ties go to the earliest bar, both for peaks and for troughs.
    tiebreaker = (-F.unix_date("trade_date")).alias("earliness")
    depth = 1 - F.col("close") / F.col("peak.close")
    drawdown = F.when(
        depth > 0, F.struct(depth.alias("depth"), tiebreaker, "trade_date", "peak")
    )
    is_recovered = F.expr("trade_date > worst.trade_date AND close >= worst.peak.close")
    return (
        bars.withColumn(
            "peak",
            F.max(F.struct("close", tiebreaker, "trade_date")).over(expanding_window()),
        )
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.coalesce(F.max("worst.depth"), F.lit(0.0)).alias("max_drawdown"),
            F.max("worst.peak.trade_date").alias("peak_date"),
            F.max("worst.trade_date").alias("trough_date"),
            F.min(F.when(is_recovered, F.col("trade_date"))).alias("recovery_date"),
        )
    )


def run_trend_backtest(
    silver: DataFrame,
    sma_pairs: Sequence[tuple[int, int]] = ((20, 50), (20, 200), (50, 200)),
) -> DataFrame:
    """Backtest, per symbol and SMA pair, a strategy that is long only while the `fast` SMA is above the `slow` SMA.

    A bar's growth factor is its close, clamped to the vendor's day range, divided by the vendor's
    previous close, so price spikes and splits do not count as gains. Signals are executed with a one-bar
    lag and no transaction costs. `hold_growth` is the buy-and-hold benchmark.
    """
    growth = value_at_close(
        F.expr("least(greatest(current_price, day_low), day_high) / prev_close")
    ).alias("growth")
    bars = with_sma(
        daily_bars(silver, growth),
        sorted({length for pair in sma_pairs for length in pair}),
    )
    signals = {
        pair: exceeds(*(F.col(f"sma_{length}d") for length in pair))
        for pair in sma_pairs
    }
    positions = {
        f"held_{fast}_{slow}_{offset}": F.lag(signal, offset + 1, False).over(
            symbol_date_window()
        )
        for (fast, slow), signal in signals.items()
        for offset in (0, 1)
    }

    def aggregate_metrics(fast: int, slow: int) -> Column:
        is_long, was_long = (F.col(f"held_{fast}_{slow}_{offset}") for offset in (0, 1))
        return F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            F.count_if(is_long).alias("bars_held"),
            F.count_if(is_long & ~was_long).alias("trades"),
            F.product(F.when(is_long, F.col("growth")).otherwise(1.0)).alias(
                "rule_growth"
            ),
            F.product("growth").alias("hold_growth"),
        )

    metrics = F.array(*(aggregate_metrics(*pair) for pair in sma_pairs)).alias(
        "outcomes"
    )
    return (
        bars.withColumns(positions)
        .groupBy("symbol")
        .agg(metrics)
        .select("symbol", F.inline("outcomes"))
    )
