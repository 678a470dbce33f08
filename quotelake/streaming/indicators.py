"""Incremental indicator updates from a stream of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import MARKET_ZONE
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.closes import (
    CLOSE_UPDATE_CONDITION,
    recompute_affected_indicators,
    closing_ticks,
    select_lookback_bars,
)
from quotelake.operators.dates import distinct_days
from quotelake.session import materialize
from quotelake.sources.files import Location
from quotelake.sources.tables import DatePartitionedTable, Grain
from quotelake.streaming.job import StreamJob

# Each close records the `batch` that wrote it, so a replayed batch can still identify the rows it changed.
CLOSES_SCHEMA = "symbol string, trade_date date, tick_order bigint, arrival_seq bigint, close double, batch bigint"
INDICATORS_SCHEMA = (
    "symbol string, trade_date date, close double, sma_20d double, rsi_14 double"
)


class LiveIndicatorsJob(StreamJob):
    """Upserts the moving average and RSI of every bar affected by a batch, including bars on later days.

    Only each day's closing tick is kept as state. Selecting it does not depend on delivery
    order, so batches can arrive in any order and be replayed safely.
    """

    def __init__(self, root: Location, grain: Grain = "month", zone: str = MARKET_ZONE):
        super().__init__(root / "checkpoints/live_indicators")
        self.table = DatePartitionedTable(
            root / "live_indicators", INDICATORS_SCHEMA, DAILY_KEY, grain
        )
        self._closes = DatePartitionedTable(
            root / "live_closes", CLOSES_SCHEMA, DAILY_KEY, grain
        )
        self._zone = zone

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_closes_df = materialize(
            closing_ticks(batch_df, self._zone).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )
        days = distinct_days(batch_closes_df, "trade_date")
        is_changed = F.col("batch") == batch_id
        self._closes.upsert(batch_closes_df, days, only_if=CLOSE_UPDATE_CONDITION)
        if batch_id == 0:
            # The first batch is the entire history, so no lookback is needed.
            self.table.upsert(
                recompute_affected_indicators(batch_closes_df, is_changed), days
            )
        elif changed_days := distinct_days(
            self._closes.read(days).filter(is_changed), "trade_date"
        ):
            history_df = select_lookback_bars(
                self._closes.read(), changed_days[0], wanted=is_changed
            )
            affected_df = materialize(
                recompute_affected_indicators(history_df, is_changed)
            )
            self.table.upsert(affected_df, distinct_days(affected_df, "trade_date"))
