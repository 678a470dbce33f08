"""The medallion models: a bronze view over the raw table, the silver table and the gold tables."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import MARKET_ZONE
from quotelake.operators.closes import select_lookback_bars
from quotelake.operators.kpis import (
    HISTORY_COLUMNS,
    TILE_COLUMNS,
    last_days,
    quote_totals,
)
from quotelake.operators.quotes import BRONZE_COLUMN_MAP, SILVER_COLUMNS
from quotelake.schemas import RAW_QUOTES
from quotelake.session import (
    default_settings,
    get_listing_settings,
    materialize,
    run_concurrently,
)
from quotelake.sources.files import NumberFile, Location, fresh_location
from quotelake.sources.tables import (
    DatePartitionedTable,
    Grain,
    CompactingBatchTable,
    Table,
    VersionStore,
)
from quotelake.sources.views import define_view
from quotelake.warehouse import followers, gold
from quotelake.warehouse.silver import SilverLayer

BRONZE_VIEW = "bronze_quotes"
LATEST_VIEW = "gold_kpi_latest"
MODEL_NAMES = (
    BRONZE_VIEW,
    "silver_quotes",
    "gold_kpi_history",
    LATEST_VIEW,
    *gold.MODELS,
)

# A gold read remains valid until the fourth subsequent publish begins.
_GOLD_VERSION_COUNT = 4

# Spark config key identifying the warehouse that the session-scoped views point to.
_VIEW_STORE_KEY = "spark.quotelake.views.store"


def register_bronze_view(raw: Location) -> DataFrame:
    """Register a view of the raw table with its declared schema and descriptive column names. It reflects later appends."""
    define_view(
        raw.spark,
        BRONZE_VIEW,
        _build_bronze_query(Table(raw, RAW_QUOTES).relation(fresh_location(raw.spark))),
    )
    return raw.spark.table(BRONZE_VIEW)


def register_latest_view(history: DatePartitionedTable) -> DataFrame:
    """Register a view of the latest KPI `history` row per symbol. It also reflects later runs.

    For existing runs, the view reads only the dates that contain a symbol's latest row.
    """
    spark = history.location.spark
    schema_dir = fresh_location(history.location.spark)
    last_run = history.read().agg(F.max("run")).first()[0] or 0
    pruned_history = history.relation(schema_dir, last_days(history.read()))
    full_history = history.relation(schema_dir)
    subquery = f"(SELECT * FROM {pruned_history} UNION ALL SELECT * FROM {full_history} WHERE run > {last_run})"
    define_view(spark, LATEST_VIEW, _build_latest_query(subquery))
    return spark.table(LATEST_VIEW)


def _build_bronze_query(raw: str) -> str:
    return f"SELECT {', '.join(f'{field} AS {name}' for field, name in BRONZE_COLUMN_MAP.items())} FROM {raw}"


def _build_latest_query(history: str) -> str:
    row_number_expr = (
        "row_number() OVER (PARTITION BY symbol ORDER BY market_time_utc DESC)"
    )
    return f"SELECT {', '.join(TILE_COLUMNS)} FROM (SELECT *, {row_number_expr} AS place FROM {history}) WHERE place = 1"


class _GoldSnapshot:
    """One version of the gold tables, with metadata about the silver state it was built from."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.run = NumberFile(folder / "silver_run")
        self.rewrites = NumberFile(folder / "silver_rewrites")
        self._last_days = folder / "last_days"

    def last_days(self) -> list[date]:
        """Return the dates that contain the latest quote of at least one symbol."""
        return (
            list(map(date.fromisoformat, self._last_days.read_text().split()))
            if self._last_days.exists()
            else []
        )

    def note_last_days(self, summary: DataFrame) -> None:
        self._last_days.write_text("\n".join(map(str, last_days(summary))))


class Models:
    """Manages all models derived from the `raw` table and stored under `root`.

    Silver, the KPI history and a daily summary are updated incrementally and partitioned by `grain`.
    The other gold tables derive from that summary, so building them never reads old ticks. A run's
    changes become visible atomically when it is published.
    """

    def __init__(
        self,
        root: Location,
        raw: Location | CompactingBatchTable,
        grain: Grain = "month",
        zone: str = MARKET_ZONE,
    ):
        self._root, self._spark = root, root.spark
        self._raw = Table(raw, RAW_QUOTES) if isinstance(raw, Location) else raw
        self._history = followers.kpi_history(root, grain)
        self._summary = followers.daily_summary(root, grain)
        self._gold = VersionStore(root / "gold", _GOLD_VERSION_COUNT)
        self._databases = root / "views/databases"
        self.silver = SilverLayer(root, [self._history, self._summary], grain, zone)

    def build(self, full_refresh: bool = False) -> None:
        """Update every table from the entire raw table and register the models as session-scoped views.

        Existing quotes are preserved unless `full_refresh` is set.
        """
        update_silver = (
            self.silver.refresh
            if full_refresh or self.silver.needs_refresh()
            else self.silver.merge
        )
        update_silver(self._raw.read())
        self._spark.conf.set(_VIEW_STORE_KEY, self._root.qualified())
        self.publish(whole=True)

    def repair(self) -> DataFrame:
        """Apply and return the corrections that incremental merges ignored, so all models match a full refresh."""
        corrections = self.silver.repair(self._raw.read())
        if not self.is_published():
            self.publish()
        return corrections

    def is_published(self) -> bool:
        """Return whether the published models reflect the current state of silver."""
        snapshot = _GoldSnapshot(self._gold.folder())
        return (snapshot.run.get() or 0, snapshot.rewrites.get() or 0) == (
            self.silver.last_run(),
            self.silver.rewrites(),
        )

    def publish(self, whole: bool = False) -> None:
        """Update the oldest gold snapshot from silver and switch all readers to it.

        Unless `whole` is set, date-partitioned tables are rewritten only from the earliest date that
        changed since that snapshot was written. The result matches a full rebuild either way.
        """
        summary = self._summary.table.read()
        with self._gold.writing((self._gold.latest() or 0) + 1) as folder:
            snapshot = _GoldSnapshot(folder)
            steps = {
                name: partial(model.build, folder, summary)
                for name, model in gold.MODELS.items()
            }
            if not whole and (since := self._first_change(snapshot, summary)):
                recent_bars = materialize(
                    select_lookback_bars(
                        summary, since.replace(day=1), gold.MAX_LOOKBACK_BARS
                    ).drop("last_fetched_quote")
                )
                steps |= {
                    name: partial(model.update, folder, recent_bars, since)
                    for name, model in gold.MODELS.items()
                    if model.grain
                }
            snapshot.run.set(None)
            run_concurrently(
                self._spark, *steps.values(), partial(snapshot.note_last_days, summary)
            )
            snapshot.rewrites.set(self.silver.rewrites())
            snapshot.run.set(self.silver.last_run())
        self.repoint_views()

    def read(self, name: str) -> DataFrame:
        """Read one of `MODEL_NAMES`. Bronze returns the current raw rows; other models return their last published data."""
        if name in gold.MODELS:
            return gold.MODELS[name].table(self._gold.folder()).read()
        return self._spark.sql(self._queries([name])[name])

    def register_views(self, database: str | None = None) -> None:
        """Register the models as SQL views. Each publish repoints them to the new data.

        Views are session-scoped by default. If an existing `database` is given, they are visible to
        everyone who shares its catalog and are updated when any process publishes.
        """
        if database:
            (self._databases / database).write_text("")
        else:
            self._spark.conf.set(_VIEW_STORE_KEY, self._root.qualified())
        self.repoint_views()

    def repoint_views(self) -> None:
        """Redefine any registered views to return the same data as `read`."""
        has_session_views = (
            self._spark.conf.get(_VIEW_STORE_KEY, None) == self._root.qualified()
        )
        views = self._queries(MODEL_NAMES).items()
        with default_settings(self._spark, get_listing_settings(self._spark)):
            for database in [None] * has_session_views + self._databases.names():
                run_concurrently(
                    self._spark,
                    *(
                        partial(define_view, self._spark, *view, database)
                        for view in views
                    ),
                )

    def chart_range(self, symbol: str, start_date: date, end_date: date) -> DataFrame:
        """Return a symbol's bars and ATR from `start_date` to `end_date`."""
        return gold.chart_range(self._gold.folder(), symbol, start_date, end_date)

    def sizes(self) -> DataFrame:
        """Return each model's row count and distinct symbol count, computed in one job."""
        # Add a zero-weight placeholder row per model so that empty models appear in the result.
        placeholders = self._spark.range(1).select(
            F.explode(F.lit(list(MODEL_NAMES))).alias("model")
        )
        model_dfs = (
            self.read(name).selectExpr(f"'{name}' AS model", "symbol", "1 AS weight")
            for name in MODEL_NAMES
        )
        combined = reduce(
            DataFrame.unionByName,
            model_dfs,
            placeholders.selectExpr("model", "NULL AS symbol", "0 AS weight"),
        )
        counts = F.sum("weight").alias("row_count"), F.count_distinct("symbol").alias(
            "symbols"
        )
        return combined.groupBy("model").agg(*counts)

    def symbol_totals(self) -> DataFrame:
        """Return the current quote count, trading day count and latest price per symbol, without reading ticks."""
        return materialize(quote_totals(self._summary.table.read()))

    def _first_change(self, snapshot: _GoldSnapshot, summary: DataFrame) -> date | None:
        """Return the earliest date modified since the snapshot was written, or None if it needs a full rebuild."""
        if (
            snapshot.run.get() is None
            or snapshot.rewrites.get() != self.silver.rewrites()
        ):
            return None
        return (
            summary.filter(F.col("run") > snapshot.run.get())
            .agg(F.min("trade_date"))
            .first()[0]
            or date.max
        )

    def _queries(self, names: Collection[str]) -> dict[str, str]:
        snapshot = _GoldSnapshot(self._gold.folder())
        schema_dir = self._root / "views/schemas"

        def build_published_relation(
            table: DatePartitionedTable, days: list[date] | None = None
        ) -> str:
            # Exclude unpublished runs, which may still be writing.
            return f"{table.relation(schema_dir, days)} WHERE run <= {snapshot.run.get() or 0}"

        def build_query(name: str) -> str:
            match name:
                case "bronze_quotes":
                    return _build_bronze_query(self._raw.relation(schema_dir))
                case "silver_quotes":
                    return f"SELECT {', '.join(SILVER_COLUMNS)} FROM {build_published_relation(self.silver.table)}"
                case "gold_kpi_history":
                    return f"SELECT {', '.join(HISTORY_COLUMNS)} FROM {build_published_relation(self._history.table)}"
                case "gold_kpi_latest":
                    return _build_latest_query(
                        build_published_relation(
                            self._history.table, snapshot.last_days()
                        )
                    )
            return f"SELECT * FROM {gold.MODELS[name].table(snapshot.folder).relation(schema_dir)}"

        return {name: build_query(name) for name in names}
