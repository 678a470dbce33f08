"""Tests for the warehouse across runs: view freshness, incremental gold updates, repairs and compaction."""

import re
from datetime import date
from unittest import mock

import pytest

from quotelake.sources.files import Location
from quotelake.warehouse import gold
from quotelake.warehouse.cycle import Warehouse
from quotelake.warehouse.followers import IncrementalBarsTable
from quotelake.warehouse.models import MODEL_NAMES, Models
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    get_physical_plan,
    quote,
    make_raw_df,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows
from tests.failures import stopping_at

HISTORY = [
    *(quote("DAILY", NOON - n * SECONDS_PER_DAY, 1.0 + n % 7) for n in range(60)),
    *(quote("THIN", NOON - 90 * n * SECONDS_PER_DAY, 1.0 + n % 5) for n in range(9)),
    quote("GONE", NOON - 400 * SECONDS_PER_DAY),
]
QUOTE_BATCHES = [
    HISTORY,
    [quote("DAILY", NOON - 20 * SECONDS_PER_DAY + 1, 50.0)],
    [quote("NEW", NOON + SECONDS_PER_DAY, 2.0)],
    [quote("DAILY", NOON + SECONDS_PER_DAY, 3.0)],
    [quote("THIN", NOON + 2 * SECONDS_PER_DAY, 4.0)],
]


def read_models(read_table) -> dict:
    return {name: read_table(name).toArrow() for name in MODEL_NAMES}


def assert_same_models(actual: dict, expected: dict) -> None:
    for name in MODEL_NAMES:
        assert_same_rows(actual[name], expected[name])


def rebuild_models(root: Location, quotes: list[dict]) -> dict:
    warehouse = Warehouse(root)
    warehouse.take(make_raw_df(root.spark, *quotes))
    return read_models(warehouse.models.read)


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    """Load all batches, compacting once between runs, and return the root, a reader session and its snapshots."""
    writer = spark.newSession()
    reader = spark.newSession()
    root = Location(writer, str(tmp_path_factory.mktemp("served")))
    writer.sql("CREATE DATABASE served")
    for database in (None, "served"):
        Warehouse(root).models.register_views(database)
    reader.sql("USE served")
    snapshots = {"raw rows": []}
    publish = Models.publish

    def read_and_publish(models: Models) -> None:
        snapshots["during"] = read_models(reader.table)
        publish(models)

    for batch_id, quotes in enumerate(QUOTE_BATCHES):
        if batch_id == 1:
            snapshots["before"], snapshots["first copy"] = read_models(
                reader.table
            ), reader.table("gold_rsi_daily")
        if batch_id == 3:
            Warehouse(root).compact([date(2025, 3, 17)])
        if batch_id == 4:
            snapshots["three runs later"] = snapshots["first copy"].toArrow()
        with mock.patch.object(
            Models, "publish", read_and_publish if batch_id == 1 else publish
        ):
            Warehouse(root).take(
                make_raw_df(writer, *quotes, first_seq=1_000 * batch_id)
            )
        snapshots["raw rows"].append(reader.table("bronze_quotes").count())
    return root, reader, snapshots


def test_views_registered_once_match_full_rebuild_in_every_session(served):
    root, reader, snapshots = served
    expected = rebuild_models(
        root / "rebuilt", [quote for batch in QUOTE_BATCHES for quote in batch]
    )
    for session in (root.spark, reader):
        assert_same_models(read_models(session.table), expected)
    assert snapshots["raw rows"] == [
        len(HISTORY) + added for added in range(len(QUOTE_BATCHES))
    ]


def test_concurrent_read_sees_previous_snapshot_which_stays_readable_for_three_runs(
    served,
):
    *_, snapshots = served
    assert_same_models(
        snapshots["during"],
        snapshots["before"] | {"bronze_quotes": snapshots["during"]["bronze_quotes"]},
    )
    assert_same_rows(
        snapshots["three runs later"], snapshots["before"]["gold_rsi_daily"]
    )


def test_gold_is_rewritten_only_from_earliest_changed_date(served):
    _, reader, snapshots = served
    rewritten_files = set(reader.table("gold_rsi_daily").inputFiles()) - set(
        snapshots["first copy"].inputFiles()
    )
    assert (
        min(re.search(r"trade_date=([\d-]+)", file)[1] for file in rewritten_files)
        == "2025-02-25"
    )


def test_latest_view_prunes_history_to_latest_partition_per_symbol(served):
    view_df = served[1].table("gold_kpi_latest")
    plan = get_physical_plan(view_df, "formatted")
    assert {
        "/gold_kpi_history/" in file
        for file in view_df.inputFiles()
        if file.endswith(".parquet")
    } == {True}
    assert re.search(
        r"PartitionFilters: \[month#\d+ IN \(2024-02-01,2025-03-01\)\]", plan
    )


def test_compaction_merges_raw_batches_and_symbol_totals_read_only_daily_summary(
    served,
):
    warehouse = Warehouse(served[0])
    assert warehouse.loader.raw.numbers() == [3, 4, 5]
    with mock.patch("quotelake.warehouse.models.materialize", lambda df: df):
        assert all(
            "/daily_summary/" in file
            for file in warehouse.models.symbol_totals().inputFiles()
        )


def test_repair_matches_full_rebuild_after_two_failures_and_is_idempotent(spark, root):
    revised_quote = quote("DAILY", NOON - 9 * SECONDS_PER_DAY, 77.0, fetched_at=NOON)
    invalidated_quote = quote(
        "GONE", NOON - 400 * SECONDS_PER_DAY, 0.0, fetched_at=NOON
    )
    warehouse = Warehouse(root)
    history = HISTORY[:12] + HISTORY[-3:]
    warehouse.take(make_raw_df(spark, *history))
    warehouse.take(
        make_raw_df(spark, revised_quote, invalidated_quote, first_seq=1_000)
    )
    unaffected_files = {
        file
        for file in warehouse.models.silver.table.read().inputFiles()
        if "month=2023" in file
    }

    for step in [(IncrementalBarsTable, "redo"), (gold.GoldModel, "build")]:
        with stopping_at(*step):
            warehouse.repair()
    warehouse.repair()

    assert_same_models(
        read_models(warehouse.models.read),
        rebuild_models(root / "rebuilt", [*history, revised_quote, invalidated_quote]),
    )
    assert unaffected_files and unaffected_files <= set(
        warehouse.models.silver.table.read().inputFiles()
    )
    stored_rows = collect_sorted_rows(warehouse.models.silver.table.read())
    with mock.patch.object(Models, "publish") as mock_publish:
        assert warehouse.repair().isEmpty() and not mock_publish.called
    warehouse.models.silver.merge(warehouse.loader.raw.read())
    assert collect_sorted_rows(warehouse.models.silver.table.read()) == stored_rows
