"""End-to-end jobs that run multiple pipeline stages in a new storage location."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.bars import DAILY_KEY, PRICES
from quotelake.operators.joins import prefilter_by_keys
from quotelake.operators.kpis import growth_report
from quotelake.plans.common import (
    MERGE_DATES,
    iter_increments,
    read_loader_inputs,
    read_raw_quotes,
)
from quotelake.session import materialize, run_concurrently
from quotelake.sources.files import Location, fresh_location
from quotelake.sources.inputs import read_table, stream_table, table_path
from quotelake.streaming.consumer import LakeConsumer
from quotelake.streaming.live import serve
from quotelake.warehouse import followers
from quotelake.warehouse.checks import check_models
from quotelake.warehouse.cycle import Warehouse
from quotelake.warehouse.loader import Loader
from quotelake.warehouse.models import Models
from quotelake.warehouse.silver import SilverLayer

# A representative dashboard query against the registered model views.
_DASHBOARD_QUERY = """
SELECT :run AS load_run, symbol, raw_rows, quotes, bars, latest_price, fetched_price, sma_20d
FROM (SELECT symbol, count(*) AS raw_rows FROM bronze_quotes GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS quotes FROM silver_quotes GROUP BY symbol) USING (symbol)
JOIN (SELECT symbol, count(*) AS bars FROM gold_ohlc_daily GROUP BY symbol) USING (symbol)
JOIN (SELECT symbol, current_price AS latest_price FROM gold_kpi_latest) USING (symbol)
JOIN (SELECT symbol, current_price AS fetched_price FROM gold_kpi) USING (symbol)
JOIN (SELECT symbol, max_by(sma_20d, trade_date) AS sma_20d FROM gold_sma_daily GROUP BY symbol) USING (symbol)
"""


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and all gold models from the raw table, and count the rows and symbols of each."""
    return _create_built_models(spark, data_dir).sizes()


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and validate the tables: unique keys, positive prices, ordered ranges, bounded indicators."""
    return check_models(_create_built_models(spark, data_dir))


def scheduled_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the raw table and cursors, run one load cycle, and report the new silver rows per symbol."""
    objects, watchlist, cursors = read_loader_inputs(spark, data_dir)
    warehouse = Warehouse(fresh_location(spark))
    warehouse.adopt(cursors, read_raw_quotes(spark, data_dir))
    baseline_totals = warehouse.models.symbol_totals()
    warehouse.run_cycle(objects, watchlist)
    return growth_report(baseline_totals, warehouse.models.symbol_totals())


def serve_current_models(
    spark: SparkSession, data_dir: str, merge_dates: Sequence[date] = MERGE_DATES
) -> DataFrame:
    """Register the model views once, and return a snapshot of the dashboard query after each incremental run."""
    warehouse = Warehouse(fresh_location(spark))
    snapshots = []
    warehouse.models.register_views()
    for run, new_rows in enumerate(
        iter_increments(read_raw_quotes(spark, data_dir), merge_dates), 1
    ):
        warehouse.take(new_rows)
        snapshots.append(materialize(spark.sql(_DASHBOARD_QUERY, {"run": run})))
    return reduce(DataFrame.union, snapshots)


def apply_quote_corrections(
    spark: SparkSession, data_dir: str, merge_dates: Sequence[date] = MERGE_DATES
) -> DataFrame:
    """Build the models incrementally, apply the corrections that the merges skipped, and report the affected bars."""
    models = _create_empty_models(spark, data_dir)
    for new_rows in iter_increments(read_raw_quotes(spark, data_dir), merge_dates):
        models.silver.merge(new_rows)
    models.publish()
    # This lazy read is safe because the current gold snapshot is retained after the repair.
    before = models.read("gold_ohlc_daily").select(
        *DAILY_KEY, F.col("close").alias("old_close")
    )
    action_counts = (
        F.count_if(F.col("action") == action).alias(action)
        for action in ("replaced", "removed")
    )
    corrections = models.repair().groupBy(*DAILY_KEY).agg(*action_counts)
    after = models.read("gold_ohlc_daily").select(*DAILY_KEY, "close")
    before, after = (
        prefilter_by_keys(bars, corrections.select(*DAILY_KEY))
        for bars in (before, after)
    )
    return corrections.join(before, DAILY_KEY).join(after, DAILY_KEY, "left")


def topic_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process topic messages through the lake, raw table and silver into daily bars, starting from empty storage."""
    root = fresh_location(spark)
    consumer = LakeConsumer(root / "lake", strict=True)
    loader = Loader(root)
    bars = followers.create_daily_bars_table(root)
    watchlist = read_table(spark, data_dir, "watchlist")
    consumer.drain(stream_table(spark, data_dir, "topic_messages"))
    loader.load(consumer.lake.objects(), watchlist)
    SilverLayer(root, [bars], "day").merge(loader.raw.read())
    return bars.table.read().select(*DAILY_KEY, *PRICES, "ticks")


def live_minute_schedule(
    spark: SparkSession, data_dir: str, cycles: int = 1
) -> DataFrame:
    """Run the live service on top of the existing lake and raw table: a consumer, and a load cycle each minute.

    Stops after `cycles` cycles, the first of which ingests the entire backlog, and reports the
    new silver rows per symbol.
    """
    objects, _, cursors = read_loader_inputs(spark, data_dir)
    root = fresh_location(spark)
    consumer = LakeConsumer(root / "lake")
    warehouse = Warehouse(root)
    run_concurrently(
        spark,
        lambda: consumer.lake.adopt(objects),
        lambda: warehouse.adopt(cursors, read_raw_quotes(spark, data_dir)),
    )
    baseline_totals = warehouse.models.symbol_totals()
    messages = stream_table(spark, data_dir, "topic_messages")
    with serve(
        messages, consumer, warehouse, lambda: read_table(spark, data_dir, "watchlist")
    ) as service:
        service.wait(cycles)
    return growth_report(baseline_totals, warehouse.models.symbol_totals())


def _create_empty_models(spark: SparkSession, data_dir: str) -> Models:
    return Models(
        fresh_location(spark), Location(spark, table_path(data_dir, "raw_quotes"))
    )


def _create_built_models(spark: SparkSession, data_dir: str) -> Models:
    models = _create_empty_models(spark, data_dir)
    models.build()
    return models
