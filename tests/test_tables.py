"""Tests for stored tables, leases and the shared checkpoint directory, focusing on partial failures."""

import os
import time
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quotelake.session import (
    default_settings,
    materialize,
    get_checkpoint_dir,
    run_concurrently,
)
from quotelake.sources.files import NumberFile, Location, UniqueFile, fresh_location
from quotelake.sources.tables import BatchTable, DatePartitionedTable, VersionedTable
from quotelake.warehouse.lease import LeaseHeldError, exclusive
from tests.builders import collect_sorted_rows, table
from tests.failures import (
    FAILURE_MESSAGE,
    inject_task_failure,
    stopping_at,
    expect_injected_failure,
)

SCHEMA = "symbol string, trade_date date, price double"
JANUARY = date(2025, 1, 31)
MARCH = date(2025, 3, 1)
LATE_MARCH = date(2025, 3, 31)


@pytest.fixture
def prices(spark):
    return lambda *rows: table(spark, SCHEMA, rows)


@pytest.fixture(params=["day", "month"])
def dated(request, root, prices) -> DatePartitionedTable:
    partitioned_table = DatePartitionedTable(
        root, SCHEMA, ["symbol", "trade_date"], request.param
    )
    partitioned_table.replace(
        prices(("AAA", JANUARY, 1.0), ("AAA", MARCH, 2.0), ("AAA", LATE_MARCH, 3.0))
    )
    return partitioned_table


def test_read_by_date_prunes_partitions(dated):
    assert collect_sorted_rows(dated.read([MARCH])) == [("AAA", MARCH, 2)]
    assert all("=2025-03-01/" in file for file in dated.read([MARCH]).inputFiles())
    assert dated.read([]).isEmpty()


def test_replace_drops_partitions_absent_from_new_data(dated, prices):
    dated.replace(prices(("BBB", MARCH, 4.0)))
    assert collect_sorted_rows(dated.read()) == [("BBB", MARCH, 4)]


def test_insert_keeps_existing_rows_and_upsert_rewrites_only_affected_partition(
    dated, prices
):
    january_files = dated.read([JANUARY]).inputFiles()
    updates_df = prices(("AAA", MARCH, 5.0), ("BBB", MARCH, 6.0))

    dated.insert_missing(updates_df, [MARCH])
    assert collect_sorted_rows(dated.read(), "price") == [(1,), (2,), (3,), (6,)]
    dated.upsert(updates_df, [MARCH])
    assert collect_sorted_rows(dated.read(), "price") == [(1,), (3,), (5,), (6,)]
    assert dated.read([JANUARY]).inputFiles() == january_files


def test_next_write_restores_partition_lost_during_overwrite(dated, prices, tmp_path):
    with stopping_at(DatePartitionedTable, "_write"):
        dated.upsert(prices(("BBB", MARCH, 6.0)), [MARCH])
    # Simulate an interrupted overwrite: the old partition is removed before the new one is in place.
    next(Path(dated.location.path).glob("*=2025-03-01")).rename(tmp_path / "taken_away")

    dated.insert_missing(prices(), [])

    assert collect_sorted_rows(dated.read(), "price") == [(1,), (2,), (3,), (6,)]


def test_append_does_not_commit_orphaned_files_from_killed_application(dated, prices):
    # Simulate a completed task's output file, staged in _temporary until its job commits.
    committed_file = next(Path(dated.location.path).glob("*=2025-03-01/*.parquet"))
    orphaned_file = Path(
        dated.location.path,
        "_temporary/0/task_202501010000_0001_m_000000",
        committed_file.parent.name,
        "left.parquet",
    )
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_bytes(committed_file.read_bytes())

    dated.insert_missing(prices(("BBB", MARCH, 6.0)), [MARCH])

    assert collect_sorted_rows(dated.read(), "price") == [(1,), (2,), (3,), (6,)]


def test_compaction_preserves_rows_and_writes_single_file(dated, prices):
    dated.insert_missing(prices(("BBB", MARCH, 6.0)), [MARCH])
    rows_before = collect_sorted_rows(dated.read())
    dated.compact([MARCH])
    assert (
        collect_sorted_rows(dated.read()) == rows_before
        and len(dated.read([MARCH]).inputFiles()) == 1
    )


def test_insert_rejects_mismatched_partition_grain(dated, prices):
    mismatched_table = DatePartitionedTable(
        dated.location, SCHEMA, dated.key, "month" if dated.grain == "day" else "day"
    )
    with pytest.raises(ValueError, match="one partition per"):
        mismatched_table.insert_missing(prices(("AAA", MARCH, 2.0)), [MARCH])


def test_batch_append_is_atomic_and_idempotent(root, prices):
    batch_table = BatchTable(root, SCHEMA)
    df = prices(("AAA", MARCH, 1.0))
    assert batch_table.read().isEmpty()
    batch_table.add(batch_table.next_number(), df)
    with expect_injected_failure():
        batch_table.add(2, inject_task_failure(df))
    with stopping_at(Location, "move_to"):
        batch_table.add(2, df)
    assert (
        batch_table.numbers(),
        batch_table.numbers(after=1),
        batch_table.next_number(),
    ) == ([1], [], 2)

    for batch_id in (1, 2, 10**9):
        batch_table.add(batch_id, df)

    assert collect_sorted_rows(batch_table.read(), "batch") == [(1,), (2,), (10**9,)]
    assert batch_table.numbers(after=1) == [2, 10**9] and batch_table.numbers(
        after=10**9 - 5
    ) == [10**9]


def test_failed_write_keeps_previous_version_and_retry_is_idempotent(root, prices):
    state_table = VersionedTable(root, SCHEMA)
    state_table.write(0, prices(("AAA", MARCH, 1.0)))
    with expect_injected_failure():
        state_table.write(1, inject_task_failure(state_table.read()))
    assert (
        state_table.version(),
        collect_sorted_rows(state_table.read(), "price"),
    ) == (0, [(1,)])

    for version in (1, 2, 2):
        state_table.write(
            version,
            state_table.read(before=version).withColumn("price", 2 * F.col("price")),
        )

    assert (
        state_table.version(),
        collect_sorted_rows(state_table.read(), "price"),
    ) == (2, [(4,)])
    with pytest.raises(ValueError, match="beyond version 1"):
        state_table.write(1, prices())


def test_partially_written_number_file_reads_as_none(root):
    number_file = NumberFile(root / "mark")
    number_file.set(123)
    assert number_file.get() == 123
    number_file.file.write_text("12")
    assert number_file.get() is None


def test_lease_is_renewed_while_held_and_released_on_failure(root):
    with expect_injected_failure(), exclusive(root, lease_seconds=1):
        time.sleep(1.2)
        with pytest.raises(LeaseHeldError), exclusive(root, lease_seconds=1):
            pass
        raise RuntimeError(FAILURE_MESSAGE)
    assert root.names() == []


def test_lease_renewal_continues_after_failed_attempt(root):
    with exclusive(root, lease_seconds=0.5), mock.patch.object(
        UniqueFile, "touch", side_effect=OSError
    ) as mock_touch:
        time.sleep(1)
    assert mock_touch.call_count > 1


def test_stale_lease_expires_and_its_file_is_not_deleted(root):
    (root / "dead").write_text("")
    os.utime((root / "dead").path, (0, 0))
    with exclusive(root):
        pass
    assert root.names() == ["dead"]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert fresh_location(spark).path.startswith(checkpoint_dir)


def test_default_settings_preserve_explicit_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "Australia/Adelaide"


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
