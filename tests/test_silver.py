"""Tests for incremental merges into the silver table and its downstream tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelake.operators.bars import daily_bars, daily_summary
from quotelake.plans import silver as silver_jobs
from quotelake.plans import silver_sql
from quotelake.plans.common import read_raw_quotes
from quotelake.sources import tables
from quotelake.warehouse import followers
from quotelake.warehouse.silver import SilverLayer
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    quote,
    make_raw_df,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tests.failures import inject_task_failure, stopping_at, expect_injected_failure


def test_stored_quote_is_not_updated_until_full_refresh(spark, root):
    initial_df = make_raw_df(spark, quote(c=1.0))
    revised_df = make_raw_df(spark, quote(c=2.0, fetched_at=NOON + 1), first_seq=2)
    silver = SilverLayer(root)

    silver.merge(initial_df)
    files = silver.table.read().inputFiles()
    silver.merge(revised_df)
    silver.merge(make_raw_df(spark))
    assert (
        collect_sorted_rows(silver.table.read(), "current_price") == [(1,)]
        and silver.table.read().inputFiles() == files
    )

    silver.refresh(initial_df.union(revised_df))
    assert collect_sorted_rows(silver.table.read(), "current_price") == [(2,)]


def test_rejected_quote_is_inserted_only_by_newer_valid_fetch(spark, root):
    silver = SilverLayer(root)
    silver.merge(make_raw_df(spark, quote(c=0.0)))
    silver.merge(make_raw_df(spark, quote(c=1.0, fetched_at=NOON - 1), first_seq=2))
    assert silver.table.read().isEmpty()
    silver.merge(make_raw_df(spark, quote(c=2.0), first_seq=3))
    assert collect_sorted_rows(silver.table.read(), "current_price") == [(2,)]


@pytest.mark.parametrize(
    "stopped", [followers.PerQuoteTable, followers.IncrementalBarsTable]
)
def test_downstream_tables_recover_after_failure_and_only_affected_bars_change(
    spark, root, stopped
):
    history = followers.kpi_history(root)
    bars = followers.create_daily_bars_table(root)
    silver = SilverLayer(root, [history, bars], "day")
    first_df = make_raw_df(
        spark, quote(c=5.0), quote("BBB"), quote(t=NOON - SECONDS_PER_DAY)
    )
    second_df = make_raw_df(
        spark,
        quote(t=NOON - 60, c=7.0),
        quote(t=NOON + SECONDS_PER_DAY, c=8.0),
        quote("BBB", c=1.0),
        first_seq=4,
    )

    with expect_injected_failure():
        silver.merge(inject_task_failure(first_df))
    with stopping_at(stopped, "rebuild"):
        silver.merge(first_df)
    silver.merge(first_df)
    with stopping_at(stopped, "follow"):
        silver.merge(second_df)
    silver.merge(second_df)

    rebuilt_df = daily_bars(silver.table.read())
    assert silver.table.read().count() == history.table.read().count() == 5
    assert collect_sorted_rows(
        bars.table.read(), *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)
    affected_df = bars.touched_by(2)
    assert collect_sorted_rows(
        affected_df, "open", "close", "new_quotes", "action"
    ) == [(7, 5, 1, "updated"), (8, 8, 1, "inserted")]


def test_summary_merged_from_out_of_order_batches_matches_full_rebuild(
    spark, root, data_dir
):
    summary = followers.daily_summary(root, "month")
    silver = SilverLayer(root, [summary])
    for batch_id in range(3):
        silver.merge(
            read_raw_quotes(spark, data_dir).filter(
                F.pmod(F.hash("arrival_seq"), 3) == batch_id
            )
        )

    rebuilt_df = daily_summary(silver.table.read())
    columns = [*rebuilt_df.drop("last_fetched_quote").columns, "last_fetched_quote.*"]
    assert_same_rows(summary.table.read().select(*columns), rebuilt_df.select(*columns))


def test_merge_matches_reference_sql_when_stored_rows_are_prefiltered(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(tables, "SIFT_ABOVE_BYTES", 0)
    assert_same_rows(
        silver_jobs.silver_incremental_merge(spark, data_dir),
        run_sql(silver_sql.MERGED_SILVER, data_dir),
    )


@pytest.mark.parametrize("follower", [followers.kpi_history, followers.daily_summary])
def test_downstream_table_recovers_partition_lost_during_repair(
    spark, root, tmp_path, follower
):
    downstream = follower(root, "month")
    quotes = [quote(), quote("BBB", NOON - SECONDS_PER_DAY)]
    silver = SilverLayer(root, [downstream])
    raw_df = make_raw_df(spark, *quotes, quote("CCC"))
    silver.merge(make_raw_df(spark, *quotes))
    with stopping_at(tables.DatePartitionedTable, "overwrite_partitions"):
        silver.repair(raw_df)
    # Simulate an interrupted overwrite: the old partition is removed before the new one is in place.
    Path(downstream.table.location.path, "month=2025-03-01").rename(
        tmp_path / "taken_away"
    )

    silver.repair(raw_df)

    assert collect_sorted_rows(downstream.table.read(), "symbol") == [
        ("AAA",),
        ("BBB",),
        ("CCC",),
    ]


def test_merge_raises_after_incomplete_refresh(spark, root):
    silver = SilverLayer(root, [followers.create_daily_bars_table(root)], "day")
    raw_df = make_raw_df(spark, quote())
    silver.merge(raw_df)
    with stopping_at(followers.IncrementalBarsTable, "rebuild"):
        silver.refresh(raw_df)
    with pytest.raises(RuntimeError, match="cut short"):
        silver.merge(raw_df)
