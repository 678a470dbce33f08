"""Tests for the warehouse models and the load cycle."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from quotelake.plans import end_to_end, gold_sql, silver_sql
from quotelake.sources.files import Location
from quotelake.sources.inputs import table_path
from quotelake.sources.lake import Lake
from quotelake.warehouse.checks import EXPECTATIONS, Expectation
from quotelake.warehouse.cycle import Progress, Warehouse
from quotelake.warehouse.followers import IncrementalBarsTable, kpi_history
from quotelake.warehouse.gold import GoldModel
from quotelake.warehouse.lease import LeaseHeldError
from quotelake.warehouse.loader import Loader
from quotelake.warehouse.models import (
    Models,
    register_bronze_view,
    register_latest_view,
)
from quotelake.warehouse.silver import SilverLayer
from tests.builders import (
    NOON,
    cursors,
    document,
    make_messages_df,
    objects,
    quote,
    make_raw_df,
    collect_sorted_rows,
    table,
    watchlist,
)
from tests.comparison import assert_same_rows, run_sql
from tests.failures import stopping_at

MODEL_SQL = {
    "bronze_quotes": silver_sql.RENAMED_RAW_ROWS,
    "silver_quotes": silver_sql.REFRESHED_SILVER,
    "gold_kpi": gold_sql.LAST_FETCHED_TILES,
    "gold_kpi_latest": gold_sql.LAST_TRADED_TILES,
    "gold_ohlc_daily": gold_sql.DAILY_BARS,
    "gold_sma_daily": gold_sql.MOVING_AVERAGES,
    "gold_rsi_daily": gold_sql.RELATIVE_STRENGTH,
    "gold_atr_daily": gold_sql.AVERAGE_TRUE_RANGE,
    "gold_candlestick": gold_sql.CANDLES,
    "gold_treechart": gold_sql.TREECHART,
}


@pytest.fixture(scope="module")
def built_twice(spark, data_dir, tmp_path_factory) -> Models:
    models_path = str(tmp_path_factory.mktemp("models"))
    raw_path = table_path(data_dir, "raw_quotes")
    models = Models(Location(spark, models_path), Location(spark, raw_path))
    models.build()
    models.build()
    return models


@pytest.mark.parametrize("name", MODEL_SQL)
def test_model_matches_reference_sql_after_second_build(built_twice, data_dir, name):
    assert_same_rows(built_twice.read(name), run_sql(MODEL_SQL[name], data_dir))


@pytest.mark.parametrize("name", ["gold_rsi_daily", "gold_atr_daily"])
def test_indicator_tables_are_partitioned_by_date_and_clustered_by_symbol(
    built_twice, name
):
    for uri in built_twice.read(name).inputFiles():
        file = Path(uri.removeprefix("file://"))
        symbols = pq.ParquetFile(file).read()["symbol"].to_pylist()
        assert file.parent.name.startswith("trade_date=") and symbols == sorted(symbols)


def test_chart_range_prunes_partitions_outside_date_range(built_twice):
    chart_df = built_twice.chart_range("TIE", date(2024, 4, 2), date(2024, 4, 3))
    assert collect_sorted_rows(chart_df, "trade_date") == [(date(2024, 4, 2),)]
    partitions = {Path(file).parent.name for file in chart_df.inputFiles()}
    assert partitions == {
        "month=2024-04-01",
        "trade_date=2024-04-02",
        "trade_date=2024-04-03",
    }


def test_bronze_view_reflects_later_appends(spark, root):
    make_raw_df(spark, quote()).write.parquet(root.path)
    register_bronze_view(root)
    pq.write_table(
        make_raw_df(spark, quote("BBB")).toArrow(),
        f"{root.path}/from_elsewhere.parquet",
    )
    assert collect_sorted_rows(spark.sql("SELECT symbol FROM bronze_quotes")) == [
        ("AAA",),
        ("BBB",),
    ]


def test_bronze_view_preserves_schema_when_file_is_missing_column(spark, root):
    make_raw_df(spark, quote()).drop("dp").write.parquet(root.path)
    assert collect_sorted_rows(register_bronze_view(root), "change_percent") == [
        (None,)
    ]
    make_raw_df(spark, quote(dp=2.0)).write.parquet(root.path, mode="append")
    assert collect_sorted_rows(spark.table("bronze_quotes"), "change_percent") == [
        (None,),
        (2,),
    ]


def test_latest_view_reflects_later_merges_on_dates_outside_initial_scan(spark, root):
    history = kpi_history(root)
    silver = SilverLayer(root, [history])
    silver.merge(make_raw_df(spark, quote(t=1, c=1.0), quote("BBB")))
    register_latest_view(history.table)
    silver.merge(make_raw_df(spark, quote(t=NOON // 2, c=2.0), first_seq=3))
    assert collect_sorted_rows(
        spark.table("gold_kpi_latest"), "symbol", "current_price"
    ) == [("AAA", 2), ("BBB", 10)]


def test_built_models_pass_all_data_quality_checks(spark, data_dir):
    report = end_to_end.model_checks(spark, data_dir).collect()
    assert {row.model for row in report} == set(EXPECTATIONS)
    assert all(row.rows_checked > 0 and row.failures == 0 for row in report)


def test_expectation_counts_duplicate_or_null_keys_and_false_or_null_conditions(spark):
    df = table(
        spark,
        "symbol string, price double",
        [("A", 1.0), ("A", 1.0), ("A", 0.0), (None, 1.0), ("B", None)],
    )
    expectation = Expectation(["symbol"], {"positive": "price > 0"})
    assert collect_sorted_rows(expectation.check(df)) == [
        ("positive", 5, 2),
        ("unique_key", 5, 3),
    ]
    assert collect_sorted_rows(expectation.check(df.limit(0))) == [
        ("positive", 0, 0),
        ("unique_key", 0, 0),
    ]


def collect_kpi_prices(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.models.read("gold_kpi"), "symbol", "current_price"
    )


def test_interrupted_cycle_leaves_gold_readable_and_next_cycle_recovers(spark, root):
    warehouse = Warehouse(root)
    watchlist_df = watchlist(spark, "AAA")
    warehouse.adopt(cursors(spark, AAA=NOON), make_raw_df(spark, quote(c=1.0)))
    warehouse.run_cycle(objects(spark, {}), watchlist_df)
    objects_df = objects(spark, {f"AAA/{NOON + 1}.json": document(t=NOON + 1, c=2.0)})

    for stage in [(SilverLayer, "merge"), (GoldModel, "build")]:
        with stopping_at(*stage):
            Warehouse(root).run_cycle(objects_df, watchlist_df)
        assert collect_kpi_prices(warehouse) == [("AAA", 1)]
    assert warehouse.progress() == Progress(raw=1, cursors=1, silver=1, gold=0)
    Warehouse(root).run_cycle(objects_df, watchlist_df)

    assert collect_kpi_prices(warehouse) == [("AAA", 2)]
    for name in ("bronze_quotes", "silver_quotes", "gold_kpi_history"):
        assert collect_sorted_rows(warehouse.models.read(name), "current_price") == [
            (1,),
            (2,),
        ]
    with mock.patch.object(SilverLayer, "merge") as mock_merge, mock.patch.object(
        Models, "publish"
    ) as mock_publish:
        warehouse.run_cycle(objects_df, watchlist_df)
    assert not mock_merge.called and not mock_publish.called, "nothing was new"
    with pytest.raises(ValueError, match="in use"):
        warehouse.adopt(cursors(spark), make_raw_df(spark))


def test_cycles_with_only_unreadable_object_skip_models_and_quarantine_it_once(
    spark, root
):
    warehouse = Warehouse(root)
    watchlist_df = watchlist(spark, "AAA")
    warehouse.take(make_raw_df(spark, quote()))
    # The malformed body is synthetic test data.
    malformed_df = objects(spark, {"AAA/5.json": "<html>"})

    with mock.patch.object(SilverLayer, "merge") as mock_merge, mock.patch.object(
        Models, "publish"
    ) as mock_publish:
        for _ in range(3):
            warehouse.run_cycle(malformed_df, watchlist_df)

    assert not mock_merge.called and not mock_publish.called
    assert warehouse.progress() == Progress(raw=1, cursors=1, silver=1, gold=1)
    assert collect_sorted_rows(warehouse.loader.unreadable.read(), "object_key") == [
        ("AAA/5.json",)
    ]


def test_next_cycle_completes_interrupted_rebuild(spark, root):
    warehouse = Warehouse(root)
    watchlist_df = watchlist(spark, "AAA")
    warehouse.adopt(cursors(spark), make_raw_df(spark, quote(c=1.0)))
    revised_df = objects(
        spark, {f"AAA/{NOON + 1}.json": document(c=2.0, fetched_at=NOON + 1)}
    )
    warehouse.run_cycle(revised_df, watchlist_df)
    assert collect_kpi_prices(warehouse) == [("AAA", 1)]

    with stopping_at(IncrementalBarsTable, "rebuild"):
        warehouse.rebuild_models()
    warehouse.run_cycle(revised_df, watchlist_df)

    assert collect_kpi_prices(warehouse) == [("AAA", 2)]


def test_concurrent_cycle_raises_lease_held_error(spark, root):
    def run_cycle(*_, **__):
        Warehouse(root).run_cycle(objects(spark, {}), watchlist(spark))

    with mock.patch.object(
        Loader, "load", side_effect=run_cycle
    ) as mock_load, pytest.raises(LeaseHeldError):
        run_cycle()
    assert mock_load.call_count == 1


def test_landed_batches_are_reprocessed_only_when_watchlist_changes(spark, root):
    lake = Lake(root / "lake")
    warehouse = Warehouse(root)
    lake.land(make_messages_df(spark, {1: document("AAA"), 2: document("BBB")}))

    assert warehouse.run_lake_cycle(lake, watchlist(spark, "AAA")).loaded == 1
    assert warehouse.run_lake_cycle(lake, watchlist(spark, "AAA")) is None
    assert warehouse.run_lake_cycle(lake, watchlist(spark, "AAA", "BBB")).loaded == 1
    assert collect_kpi_prices(warehouse) == [("AAA", 10), ("BBB", 10)]
