"""Incrementally update daily closes and their indicators from raw rows that may arrive out of order."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import MARKET_ZONE
from quotelake.functions.series import bar_number, expanding_window
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.indicators import RSI_LENGTH, with_rsi, with_sma
from quotelake.operators.joins import prefilter_by_keys
from quotelake.operators.quotes import get_valid_quotes
from quotelake.operators.ranking import get_first_per_key

SMA_LENGTH = 20
# Number of bars needed to compute one bar's indicators. RSI needs one extra bar for its first price change.
_LOOKBACK_BARS = max(SMA_LENGTH, RSI_LENGTH + 1)

# SQL condition for replacing an `old` close with a `new` one: keep the latest tick, breaking ties by earliest arrival.
CLOSE_UPDATE_CONDITION = "new.tick_order > old.tick_order OR (new.tick_order = old.tick_order AND new.arrival_seq < old.arrival_seq)"


def closing_ticks(raw: DataFrame, time_zone: str = MARKET_ZONE) -> DataFrame:
    """Return the last valid tick per symbol and trading date, with the ordering columns needed for upserts."""
    ticks = get_valid_quotes(raw, time_zone).selectExpr(
        *DAILY_KEY, "tick_order", "arrival_seq", "current_price AS close"
    )
    return get_first_per_key(ticks, DAILY_KEY, [F.desc("tick_order"), "arrival_seq"])


def select_lookback_bars(
    bars: DataFrame,
    since: date,
    lookback: int = _LOOKBACK_BARS,
    wanted: Column | None = None,
) -> DataFrame:
    """Select enough history to compute windows of `lookback` bars for the rows matching `wanted`.

    `wanted` defaults to all bars on or after `since`. The weeks before that date are enough for most
    symbols. Full history is included only for new or thinly traded symbols with too few bars in that range.
    """
    is_recent = F.col("trade_date") >= since - timedelta(days=2 * lookback)
    is_earlier = F.col("trade_date") < since
    needs_full_history = F.bool_or(~is_earlier if wanted is None else wanted) & (
        F.count_if(is_earlier) < lookback
    )
    symbols = (
        bars.filter(is_recent).groupBy("symbol").agg(needs_full_history.alias("thin"))
    )
    return bars.filter(is_recent).unionByName(
        prefilter_by_keys(
            bars.filter(~is_recent), symbols.filter("thin").select("symbol")
        )
    )


def recompute_affected_indicators(closes: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute SMA and RSI for bars whose lookback window contains a close matching `is_changed`."""
    last_changed_bar = F.max(F.when(is_changed, bar_number())).over(expanding_window())
    flagged = closes.withColumn(
        "affected", bar_number() - last_changed_bar < _LOOKBACK_BARS
    )
    affected = with_rsi(with_sma(flagged, [SMA_LENGTH])).filter("affected")
    return affected.select(
        *DAILY_KEY, "close", f"sma_{SMA_LENGTH}d", f"rsi_{RSI_LENGTH}"
    )
