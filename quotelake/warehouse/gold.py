"""Gold tables derived from the daily summary, without reading tick data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators import bars, indicators, kpis
from quotelake.operators.bars import DAILY_KEY, PRICES
from quotelake.operators.dates import days_between
from quotelake.session import get_parallelism
from quotelake.sources.files import Location
from quotelake.sources.tables import DatePartitionedTable, Grain, Table

# Maximum number of bars needed to compute a row of a date-partitioned gold table.
MAX_LOOKBACK_BARS = max(
    *indicators.SMA_LENGTHS, indicators.RSI_LENGTH + 1, indicators.ATR_LENGTH + 1
)

# Dates are hash-partitioned, so several tasks per core are needed to balance the load.
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class GoldModel:
    """A gold table definition: its schema, its transformation of the daily summary and optional partitioning."""

    name: str
    schema: str
    derive: Callable[[DataFrame], DataFrame]
    grain: Grain | None = None
    day: str = "trade_date"

    def table(self, root: Location) -> Table | DatePartitionedTable:
        if self.grain:
            return DatePartitionedTable(
                root / self.name,
                self.schema,
                ["symbol", self.day],
                self.grain,
                self.day,
            )
        return Table(root / self.name, self.schema)

    def build(self, root: Location, summary: DataFrame) -> Table | DatePartitionedTable:
        """Build the table from a daily summary, overwriting any existing data."""
        table, df = self.table(root), self.derive(summary)
        if self.grain:
            table.replace(self._laid_out(df), clustered=True)
        else:
            table.replace(df)
        return table

    def update(self, root: Location, summary: DataFrame, since: date) -> None:
        """Overwrite the partition containing `since` and later ones. `summary` must include `MAX_LOOKBACK_BARS` earlier bars."""
        table = self.table(root)
        table.replace_partitions(
            self.derive(summary).filter(F.col(self.day) >= table.partition_of(since))
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Hash-partition day-grain tables by date.

        Each date has only one row per symbol, so range partitioning is unnecessary, and sampling
        the range bounds would compute every row twice.
        """
        num_partitions = _TASKS_PER_CORE * get_parallelism(df.sparkSession)
        return df.repartition(num_partitions, self.day) if self.grain == "day" else df


_DAILY_KEY_DDL = "symbol string, trade_date date"

KPI = GoldModel(
    "gold_kpi",
    "symbol string, current_price double, change_amount double, change_percent double, day_open double, "
    "day_high double, day_low double, prev_close double, market_time_local timestamp_ntz, as_of_time timestamp",
    lambda summary: kpis.get_last_fetched_quotes(
        summary.select(*DAILY_KEY, "last_fetched_quote.*")
    ),
)
OHLC = GoldModel(
    "gold_ohlc_daily",
    f"{_DAILY_KEY_DDL}, open double, high double, low double, close double, last_tick_time timestamp_ntz",
    lambda summary: summary,
    "month",
)
SMA = GoldModel(
    "gold_sma_daily",
    f"{_DAILY_KEY_DDL}, close double, sma_20d double, sma_50d double, sma_200d double",
    indicators.with_sma,
    "month",
)
RSI = GoldModel(
    "gold_rsi_daily", f"{_DAILY_KEY_DDL}, rsi_14 double", indicators.with_rsi, "day"
)
ATR = GoldModel(
    "gold_atr_daily", f"{_DAILY_KEY_DDL}, atr_14 double", indicators.with_atr, "day"
)
CANDLESTICK = GoldModel(
    "gold_candlestick",
    "symbol string, candle_time date, candle_low double, candle_high double, candle_open double, "
    "candle_close double, trend_line double",
    bars.candles,
    "month",
    "candle_time",
)
TREECHART = GoldModel(
    "gold_treechart",
    "symbol string, avg_price double, volatility double, relative_volatility double",
    kpis.treechart,
)

MODELS = {
    model.name: model for model in (KPI, OHLC, SMA, RSI, ATR, CANDLESTICK, TREECHART)
}


def chart_range(
    root: Location, symbol: str, start_date: date, end_date: date
) -> DataFrame:
    """Return a symbol's stored bars and ATR for a date range, without listing partitions outside it."""
    days = days_between(start_date, end_date)
    ohlc_df, atr_df = (
        model.table(root).read(days).filter(F.col("symbol") == symbol)
        for model in (OHLC, ATR)
    )
    # Small enough to broadcast: one row per day in the range.
    return ohlc_df.join(F.broadcast(atr_df), DAILY_KEY).select(
        *DAILY_KEY, *PRICES, "atr_14"
    )
