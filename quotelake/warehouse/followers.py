"""Downstream tables that are kept in sync with silver in both batch and streaming jobs.

After a full refresh, silver calls each table's `rebuild` with all quotes. After an incremental
run it calls `follow` with the new quotes and their dates. After a repair it calls `redo` with the
silver table, the repaired (symbol, date) keys and their dates. An interrupted call is retried, so
all three methods must be idempotent.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators import bars, kpis, signals
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.dates import to_sql_date_list
from quotelake.schemas import PRICE_COLUMNS_DDL
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.tables import DatePartitionedTable, Grain

# `run` is the last run that modified the bar, and `new_quotes` is the number of quotes that run added.
BARS_SCHEMA = (
    "symbol string, trade_date date, open double, high double, low double, close double, "
    "ticks bigint, first_tick bigint, last_tick bigint, new_quotes bigint, run bigint"
)
DAILY_BARS_SCHEMA = f"{BARS_SCHEMA}, last_tick_time timestamp_ntz"
INTERVAL_BARS_SCHEMA = f"{BARS_SCHEMA}, bar_start timestamp"
DAILY_SUMMARY_SCHEMA = (
    f"{DAILY_BARS_SCHEMA}, vendor_low double, vendor_high double, mean_price double, price_variance double, "
    "last_second bigint, last_price double, last_fetch bigint, last_fetched_quote "
    f"struct<fetched_at timestamp, market_time_utc timestamp, market_time_us timestamp_ntz, {PRICE_COLUMNS_DDL}>"
)
KPI_HISTORY_SCHEMA = (
    f"symbol string, {PRICE_COLUMNS_DDL}, market_time_local timestamp_ntz, market_time_utc timestamp, "
    "as_of_time timestamp, trade_date date, run bigint"
)
PRICE_ALERTS_SCHEMA = (
    "symbol string, trade_date date, direction string, arrival_seq bigint, price double, "
    "change_percent double, market_time_utc timestamp"
)


@dataclass(frozen=True)
class PerQuoteTable:
    """A table with one row per quote, produced by `derive`.

    Rows read from silver's files are already sorted, and a new quote's key can only exist here if
    its run is being retried, so rows are normally appended without a join or a shuffle.
    """

    table: DatePartitionedTable
    derive: Callable[[DataFrame], DataFrame]

    def rebuild(self, quotes: DataFrame) -> None:
        self.table.replace(self.derive(quotes), clustered=True)

    def follow(self, quotes: DataFrame, run: int, days: Collection[date]) -> None:
        self.table.recover()
        if self.table.read(days).filter(F.col("run") == run).count():
            self.table.insert_missing(self.derive(quotes), days)
        else:
            self.table.append(self.derive(quotes), clustered=True)

    def redo(
        self,
        silver: DatePartitionedTable,
        repaired_keys: DataFrame,
        days: Collection[date],
    ) -> None:
        self.table.overwrite_partitions(
            self.derive(silver.read(self.table.partition_days(days))),
            days,
            clustered=True,
        )


@dataclass(frozen=True)
class FirstPerKeyTable:
    """A table that inserts the rows `derive` produces from new quotes, skipping keys that already exist."""

    table: DatePartitionedTable
    derive: Callable[[DataFrame], DataFrame]

    def rebuild(self, quotes: DataFrame) -> None:
        self.table.replace(self.derive(quotes))

    def follow(self, quotes: DataFrame, run: int, days: Collection[date]) -> None:
        self.table.insert_missing(self.derive(quotes), days)

    def redo(
        self,
        silver: DatePartitionedTable,
        repaired_keys: DataFrame,
        days: Collection[date],
    ) -> None:
        self.table.replace_days(self.derive(silver.read(days)), days)


@dataclass(frozen=True)
class IncrementalBarsTable:
    """A table of bars. Each run aggregates only its new quotes and upserts the result, without rereading old ticks."""

    table: DatePartitionedTable
    aggregate: Callable[..., DataFrame]
    merged: Mapping[str, str]

    def rebuild(self, quotes: DataFrame) -> None:
        self.table.replace(self._bars(quotes), clustered=self.table.is_coarse)

    def follow(self, quotes: DataFrame, run: int, days: Collection[date]) -> None:
        self.table.recover()
        existing_days = self.table.begun_days(days)
        if new_days := sorted(set(days) - set(existing_days)):
            self.table.append(
                self._bars_on(quotes, new_days), clustered=self.table.is_coarse
            )
        if existing_days:
            self.table.upsert(
                self._bars_on(quotes, existing_days),
                existing_days,
                only_if=f"old.run < {run}",
                updates=self.merged,
            )

    def redo(
        self,
        silver: DatePartitionedTable,
        repaired_keys: DataFrame,
        days: Collection[date],
    ) -> None:
        self.table.recover()
        partition_days = self.table.partition_days(days)
        in_progress_marker = NumberFile(self.table.location / "_redoing")
        if in_progress_marker.get():
            # The interrupted attempt may have lost a partition, so recompute whole partitions from silver.
            bars_df = self._bars(silver.read(partition_days))
        else:
            unchanged_bars = self.table.read(partition_days).join(
                repaired_keys, DAILY_KEY, "left_anti"
            )
            bars_df = unchanged_bars.unionByName(
                self._bars(
                    silver.read(days).join(repaired_keys, DAILY_KEY, "left_semi")
                )
            )
        in_progress_marker.set(1)
        self.table.overwrite_partitions(bars_df, days, clustered=self.table.is_coarse)
        in_progress_marker.set(None)

    def touched_by(self, run: int) -> DataFrame:
        """Return the bars last modified by `run`, each marked as `inserted` or `updated`."""
        action = F.when(F.col("ticks") > F.col("new_quotes"), "updated").otherwise(
            "inserted"
        )
        return (
            self.table.read().filter(F.col("run") == run).withColumn("action", action)
        )

    def _bars(self, quotes: DataFrame) -> DataFrame:
        return self.aggregate(
            quotes, F.count("*").alias("new_quotes"), F.max("run").alias("run")
        )

    def _bars_on(self, quotes: DataFrame, days: Collection[date]) -> DataFrame:
        return self._bars(quotes.filter(f"trade_date IN ({to_sql_date_list(days)})"))


DownstreamTable = PerQuoteTable | FirstPerKeyTable | IncrementalBarsTable


def create_daily_bars_table(
    root: Location, grain: Grain = "day"
) -> IncrementalBarsTable:
    """Return the table of OHLC bars per symbol and trading date."""
    return IncrementalBarsTable(
        DatePartitionedTable(root / "daily_bars", DAILY_BARS_SCHEMA, DAILY_KEY, grain),
        bars.daily_bars,
        bars.DAILY_BAR_MERGE_EXPRS,
    )


def create_interval_bars_table(
    root: Location, seconds: int, grain: Grain = "day"
) -> IncrementalBarsTable:
    """Return the table of OHLC bars per symbol and interval, with the interval length given in `seconds`."""
    table = DatePartitionedTable(
        root / f"bars_{seconds}s",
        INTERVAL_BARS_SCHEMA,
        [*DAILY_KEY, "bar_start"],
        grain,
    )
    return IncrementalBarsTable(
        table, partial(bars.interval_bars, seconds=seconds), bars.BAR_MERGE_EXPRS
    )


def daily_summary(root: Location, grain: Grain = "day") -> IncrementalBarsTable:
    """Return the table of daily bars with the additional aggregates that the gold tables need."""
    table = DatePartitionedTable(
        root / "daily_summary", DAILY_SUMMARY_SCHEMA, DAILY_KEY, grain
    )
    return IncrementalBarsTable(table, bars.daily_summary, bars.SUMMARY_MERGE_EXPRS)


def kpi_history(root: Location, grain: Grain = "day") -> PerQuoteTable:
    """Return the KPI history table, which has one row per quote."""
    return PerQuoteTable(
        DatePartitionedTable(
            root / "gold_kpi_history", KPI_HISTORY_SCHEMA, kpis.HISTORY_KEY, grain
        ),
        kpis.history_rows,
    )


def create_price_alerts_table(
    root: Location, percent: float = 2.0, grain: Grain = "day"
) -> FirstPerKeyTable:
    """Return the alerts table: one row per symbol, day and direction for moves of at least `percent` from the previous close."""
    table = DatePartitionedTable(
        root / "price_alerts", PRICE_ALERTS_SCHEMA, [*DAILY_KEY, "direction"], grain
    )
    return FirstPerKeyTable(table, partial(signals.price_alerts, percent=percent))
