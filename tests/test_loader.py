"""Tests for watermark-based incremental loads: each object is loaded exactly once, wherever a run fails."""

import pytest

from quotelake.operators.loading import summarize_new_objects
from quotelake.sources.tables import BatchTable, VersionedTable
from quotelake.warehouse.loader import Load, Loader
from tests.builders import (
    cursors,
    document,
    objects,
    quote,
    make_raw_df,
    collect_sorted_rows,
    watchlist,
)
from tests.failures import stopping_at

# The non-JSON bodies are synthetic test data.
OBJECT_BODIES = {
    "AAA/9.json": document("AAA", 9),
    "AAA/10.json": document("AAA", 10),
    "AAA/11.json": document("AAA", 11),
    "AAA/12.json": "<html>",
    "BBB/5.json": document("BBB", 5),
    "CCC/5.json": "",
    "UNLISTED/5.json": document("UNLISTED", 5),
}
EXPECTED_LOADED_ROWS = [(1, None), (2, "AAA/11.json"), (3, "BBB/5.json")]
EXPECTED_WATERMARKS = [("AAA", 12), ("BBB", 5), ("GONE", 3)]


@pytest.fixture
def loader(spark, root) -> Loader:
    loader = Loader(root)
    loader.adopt(cursors(spark, AAA=10, GONE=3), make_raw_df(spark, quote("AAA", 10)))
    return loader


@pytest.fixture
def lake_and_watchlist(spark):
    return objects(spark, OBJECT_BODIES), watchlist(spark, "AAA", "BBB", "CCC")


def test_load_ingests_new_watchlist_objects_and_is_idempotent(
    loader, lake_and_watchlist
):
    assert loader.load(*lake_and_watchlist) == Load(run=1, loaded=2, unreadable=2)
    assert loader.load(*lake_and_watchlist).loaded == 0

    assert collect_sorted_rows(loader.unreadable.read(), "object_key", "body") == [
        ("AAA/12.json", "<html>"),
        ("CCC/5.json", ""),
    ]
    assert loader.raw.numbers() == [0, 1]
    assert (
        collect_sorted_rows(loader.raw.read(), "arrival_seq", "object_key")
        == EXPECTED_LOADED_ROWS
    )
    assert collect_sorted_rows(loader.cursors.read()) == EXPECTED_WATERMARKS


@pytest.mark.parametrize(
    "step",
    [(BatchTable, "add"), (VersionedTable, "write")],
    ids=["append", "cursor update"],
)
def test_failed_load_keeps_watermarks_and_retry_loads_exactly_once(
    loader, lake_and_watchlist, step
):
    with stopping_at(*step):
        loader.load(*lake_and_watchlist)
    assert collect_sorted_rows(loader.cursors.read()) == [("AAA", 10), ("GONE", 3)]

    loader.load(*lake_and_watchlist)

    assert collect_sorted_rows(loader.raw.read(), "object_key") == [
        row[1:] for row in EXPECTED_LOADED_ROWS
    ]
    assert collect_sorted_rows(loader.cursors.read()) == EXPECTED_WATERMARKS


def test_backfill_loads_missed_objects_once_without_advancing_watermarks(
    loader, lake_and_watchlist
):
    assert loader.backfill(*lake_and_watchlist).loaded == 1
    assert loader.backfill(*lake_and_watchlist).loaded == 0
    assert collect_sorted_rows(loader.raw.read(), "object_key") == [
        (None,),
        ("AAA/9.json",),
    ]
    assert collect_sorted_rows(loader.cursors.read()) == [("AAA", 10), ("GONE", 3)]


def test_new_object_summary_counts_unreadable_objects_and_skips_models_without_new_data(
    spark, lake_and_watchlist
):
    assert collect_sorted_rows(
        summarize_new_objects(*lake_and_watchlist, cursors(spark, AAA=99, BBB=5))
    ) == [
        ("AAA", 0, 99, 1, True),
        ("BBB", 0, 5, 1, True),
        ("CCC", 1, 5, 1, True),
    ]
    assert (
        collect_sorted_rows(
            summarize_new_objects(
                *lake_and_watchlist, cursors(spark, AAA=99, BBB=5, CCC=5)
            ),
            "run_models",
        )
        == [(False,)] * 3
    )
