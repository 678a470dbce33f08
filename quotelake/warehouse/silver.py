"""Persisted silver layer: one validated quote per symbol and market timestamp."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import MARKET_ZONE, market_date
from quotelake.functions.validation import has_quote_key, is_valid
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.dates import distinct_days
from quotelake.operators.joins import materialize_keys, prefilter_by_keys
from quotelake.operators.quotes import (
    SILVER_KEY,
    compute_corrections,
    get_latest_fetches,
    find_stale_keys,
    silver_quotes,
    to_silver_quotes_by_day,
    build_tombstones,
)
from quotelake.schemas import PRICE_COLUMNS_DDL
from quotelake.session import materialize, run_concurrently
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.tables import DatePartitionedTable, Grain, Table
from quotelake.warehouse.followers import DownstreamTable

SILVER_SCHEMA = (
    f"symbol string, {PRICE_COLUMNS_DDL}, market_timestamp_raw bigint, "
    "market_time_utc timestamp, market_time_us timestamp_ntz, fetched_at timestamp, "
    "trade_date date, tick_order bigint, arrival_seq bigint, run bigint"
)
# An invalid fetch excludes older fetches of the same quote from silver. This only needs its key and ordering columns.
INVALID_FETCHES_SCHEMA = (
    "symbol string, t bigint, fetched_at bigint, arrival_seq bigint, trade_date date"
)


class SilverLayer:
    """Maintains silver and its downstream tables. Merges are insert-only; each quote records the `run` that added it.

    A run first writes its quotes, reading only the affected trading days, and then propagates them
    downstream. If the write fails, a retry with at least the same input rows reuses the run number
    and any rows already written. If the downstream update fails, the next run completes it before
    writing new quotes.
    """

    def __init__(
        self,
        root: Location,
        downstream_tables: Sequence[DownstreamTable] = (),
        grain: Grain = "month",
        zone: str = MARKET_ZONE,
    ):
        self.table = DatePartitionedTable(
            root / "silver_quotes", SILVER_SCHEMA, SILVER_KEY, grain
        )
        self.zone = zone
        self._spark = root.spark
        self._followers = downstream_tables
        self._invalid = DatePartitionedTable(
            root / "invalid_fetches", INVALID_FETCHES_SCHEMA, ["arrival_seq"], grain
        )
        self._stored = NumberFile(root / "silver_runs/stored")
        self._followed = NumberFile(root / "silver_runs/followed")
        self._refreshing = NumberFile(root / "silver_runs/refreshing")
        self._rewrites = NumberFile(root / "silver_runs/rewrites")
        self._repairing = NumberFile(root / "silver_runs/repairing")
        self._corrections = Table(
            root / "silver_runs/corrections", f"{SILVER_SCHEMA}, action string"
        )

    def last_run(self) -> int:
        """Return the number of the last run that wrote all its quotes, or 0 if there is none."""
        return self._stored.get() or self._followed.get() or 0

    def rewrites(self) -> int:
        """Return a counter that increases whenever a refresh or repair may have changed existing quotes."""
        return self._rewrites.get() or 0

    def needs_refresh(self) -> bool:
        """Return whether a full refresh was interrupted and must be rerun to make the tables consistent."""
        return self._refreshing.get() is not None

    def refresh(self, raw_df: DataFrame) -> None:
        """Replace silver and its followers by what all of `raw` gives."""
        run_id = self.last_run() + 1
        self._refreshing.set(run_id)
        self._rewrites.set(self.rewrites() + 1)
        self._repairing.set(None)
        run_concurrently(
            self._spark,
            lambda: self.table.replace(
                self._clustered_quotes(raw_df, run_id), clustered=True
            ),
            lambda: self._invalid.replace(self._invalid_fetches(raw_df)),
        )
        run_concurrently(
            self._spark,
            *(
                partial(downstream.rebuild, self.table.read())
                for downstream in self._followers
            ),
        )
        self._stored.set(run_id)
        self._followed.set(run_id)
        self._refreshing.set(None)

    def merge(self, new_raw_df: DataFrame) -> None:
        """Insert each new quote whose latest fetch so far is valid. The first run creates the tables.

        Only raw rows added since the last run are required. Earlier rows matter only when an invalid
        fetch supersedes a late-arriving valid one, so invalid fetches are persisted between runs.
        """
        if not self.last_run():
            self.refresh(new_raw_df)
            return
        days = distinct_days(
            new_raw_df.filter(has_quote_key()), market_date("t", self.zone)
        )
        self.recover()
        run_id = self.last_run() + 1
        # Include existing keys in the deduplication to avoid a separate join with the new quotes.
        tombstones_df = build_tombstones(
            self.table.read_sifted(
                days, new_raw_df.selectExpr("t AS market_timestamp_raw")
            )
        )
        previous_df = (
            self._invalid.read(days).drop("trade_date").unionByName(tombstones_df)
        )
        fetches_df = new_raw_df.unionByName(previous_df, allowMissingColumns=True)
        run_concurrently(
            self._spark,
            lambda: self.table.append(
                self._clustered_quotes(fetches_df, run_id), clustered=True
            ),
            lambda: self._invalid.insert_missing(
                self._invalid_fetches(new_raw_df), days
            ),
        )
        self._stored.set(run_id)
        self._update_followers(days)

    def admit(
        self, quotes_df: DataFrame, days: Collection[date], seconds: DataFrame
    ) -> None:
        """Insert the validated quotes in `quotes_df` that are not already in silver.

        `days` and `seconds` (market timestamps) must cover every quote; callers derive them more cheaply from raw rows.
        """
        self.recover()
        run_id = self.last_run() + 1
        self.table.insert_missing(
            _add_run_column(run_id, quotes_df),
            days,
            sieve=seconds.toDF("market_timestamp_raw"),
        )
        self._stored.set(run_id)
        self._update_followers(days)

    def repair(self, raw_df: DataFrame) -> DataFrame:
        """Reconcile silver with the full history in `raw_df` and return the corrections, each with its `action`.

        Only affected days are rewritten. The corrections are persisted first, so the next write
        can complete an interrupted repair.
        """
        self.recover()
        existing_df = self.table.read()
        stale_keys_df = materialize_keys(
            find_stale_keys(existing_df, raw_df, self.zone)
        )
        expected_df = _add_run_column(
            self.last_run(),
            silver_quotes(prefilter_by_keys(raw_df, stale_keys_df), self.zone),
        )
        keys_df = stale_keys_df.withColumnRenamed("t", "market_timestamp_raw")
        corrections_df = materialize(
            compute_corrections(
                *(
                    df.join(keys_df, SILVER_KEY, "left_semi")
                    for df in (existing_df, expected_df)
                )
            )
        )
        if not corrections_df.isEmpty():
            self._corrections.replace(corrections_df)
            self._repairing.set(self.rewrites() + 1)
            self.recover()
        return corrections_df

    def recover(self) -> None:
        """Complete any interrupted run or repair."""
        if self.needs_refresh():
            raise RuntimeError(
                f"a full refresh of {self.table.location.path} was cut short; run it again"
            )
        self.table.recover()
        self._update_followers()
        if rewrite_id := self._repairing.get():
            corrections_df = self._corrections.read()
            days = distinct_days(corrections_df, "trade_date")
            unchanged_df = self.table.read(days).join(
                materialize_keys(corrections_df.select(*SILVER_KEY)),
                SILVER_KEY,
                "left_anti",
            )
            self.table.replace_days(
                unchanged_df.unionByName(
                    corrections_df.filter("action != 'removed'").drop("action")
                ),
                days,
            )
            repaired_keys_df = materialize_keys(corrections_df.select(*DAILY_KEY))
            run_concurrently(
                self._spark,
                *(
                    partial(downstream.redo, self.table, repaired_keys_df, days)
                    for downstream in self._followers
                ),
            )
            self._rewrites.set(rewrite_id)
            self._repairing.set(None)

    def compact(self, days: Collection[date]) -> None:
        """Pack the small files that the runs have left on `days`, in silver and its followers."""
        tables = [self.table, *(downstream.table for downstream in self._followers)]
        run_concurrently(
            self._spark, *(partial(table.compact, days) for table in tables)
        )

    def _clustered_quotes(self, raw_df: DataFrame, run_id: int) -> DataFrame:
        """Deduplicate the quotes and cluster them for writing in a single shuffle."""
        return _add_run_column(
            run_id, to_silver_quotes_by_day(raw_df, self.zone, in_ranges=True)
        )

    def _invalid_fetches(self, raw_df: DataFrame) -> DataFrame:
        return get_latest_fetches(raw_df.filter(~is_valid())).withColumn(
            "trade_date", market_date("t", self.zone)
        )

    def _update_followers(self, days: Collection[date] | None = None) -> None:
        """Propagate the last run's quotes downstream if still pending. If given, `days` must cover those quotes."""
        run_id = self.last_run()
        if run_id == (self._followed.get() or 0):
            return
        if self._followers:
            inserted_df = self.table.read(days).filter(F.col("run") == run_id)
            if changed_days := distinct_days(inserted_df, "trade_date"):
                run_concurrently(
                    self._spark,
                    *(
                        partial(downstream.follow, inserted_df, run_id, changed_days)
                        for downstream in self._followers
                    ),
                )
        self._followed.set(run_id)


def _add_run_column(run_id: int, quotes_df: DataFrame) -> DataFrame:
    return quotes_df.withColumn("run", F.lit(run_id).cast("bigint"))
