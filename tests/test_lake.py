"""Tests for landing messages in the lake, reading object partitions and archiving."""

import json
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import functions as F

from quotelake.plans import lake as lake_jobs
from quotelake.plans import lake_sql
from quotelake.sources.inputs import read_table
from quotelake.sources.lake import Archive, Lake
from quotelake.sources.split_lines import write_partitioned_lines
from quotelake.streaming.consumer import LakeConsumer
from tests.builders import (
    NOON,
    document,
    make_messages_df,
    objects,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql


def test_land_keys_messages_by_symbol_and_fetch_time_and_preserves_body(spark, root):
    expected = {
        "AAA/7.json": document(fetched_at=7, extra={"symbol": "X"}).replace(
            ", ", ",\n"
        ),
        "a b /8.json": document("a b ", fetched_at="8"),
        "AAA/7.0.json": document(fetched_at=7.0),
        "AAA/1700.0.json": document(fetched_at=1700.0),
        "2.5/false.json": document(2.5, fetched_at=False),
        "AAA/None.json": document(fetched_at=None),
        f"AAA/{NOON}.json": document(t=1, without=["fetched_at"]),
        "None/9.json": document(None, 9),
        f"None/{NOON}.json": "{}",
    }
    lake = Lake(root)

    lake.land(
        make_messages_df(spark, dict(enumerate([*expected.values(), "[]", None])))
    )

    assert dict(collect_sorted_rows(lake.objects(), "object_key", "body")) == expected
    assert collect_sorted_rows(lake.unreadable(), "payload") == [(None,), ("[]",)]


def test_keeps_highest_offset_regardless_of_batch_order_and_replay_is_idempotent(
    spark, root
):
    lake = Lake(root)
    lake.adopt(
        objects(spark, {f"AAA/{NOON}.json": "adopted", "AAA/latest.json": "kept"})
    )
    later_df = make_messages_df(spark, {5: document(c=5), 6: document(c=6)})
    earlier_df = make_messages_df(spark, {1: document(c=1)})

    for batch_df in (later_df, earlier_df, earlier_df):
        lake.land(batch_df)
    assert lake.landings() == [0, 1, 2]
    lake.land(later_df.union(earlier_df))

    assert collect_sorted_rows(lake.objects(), "msg_offset", "body") == [
        (None, "kept"),
        (6, document(c=6)),
    ]


def test_strict_mode_quarantines_invalid_keys_without_overwriting_valid_messages(
    spark, root
):
    valid_payloads = [
        document("7203"),
        document("None"),
        document("AAA", without=["fetched_at"]),
    ]
    invalid_payloads = [
        document(7203),
        document(None),
        document(without=["symbol"]),
        document("AAA", fetched_at="007"),
    ]
    lake = Lake(root, strict=True)

    lake.land(
        make_messages_df(spark, dict(enumerate([*valid_payloads, *invalid_payloads])))
    )

    assert collect_sorted_rows(lake.objects(), "body") == sorted(zip(valid_payloads))
    assert collect_sorted_rows(lake.unreadable(), "payload") == sorted(
        zip(invalid_payloads)
    )


def test_consumer_compacts_batches_and_drops_superseded_objects(spark, root):
    consumer = LakeConsumer(root, compact_every=2)
    for n in range(1, 6):
        consumer.process(
            make_messages_df(
                spark, {3 * n: document(c=n), 3 * n + 1: document(t=n), 3 * n + 2: "[]"}
            ),
            n,
        )
    lake = consumer.lake

    assert lake.landings() == [2, 4, 5] and lake.landings(after=3) == [4, 5]
    assert collect_sorted_rows(lake.objects([3]), "msg_offset") == [(10,), (12,), (13,)]
    assert collect_sorted_rows(lake.objects(), "msg_offset") == [
        (4,),
        (7,),
        (10,),
        (13,),
        (15,),
        (16,),
    ]
    assert lake.unreadable().count() == 5


def test_documents_are_partitioned_by_symbol_and_reads_prune_partitions(spark, root):
    lake = Lake(root)
    lake.land(make_messages_df(spark, {i: document(f"S{i}") for i in range(500)}))
    files = list(Path(root.path).glob("documents/batch=1/symbol=*/*.json"))
    assert sorted(file.parent.name for file in files) == sorted(
        f"symbol=S{i}" for i in range(500)
    )

    # Add a sentinel document to every partition to reveal how many partitions the reader scans.
    for i, file in enumerate(files):
        sentinel = {"object_key": f"S1/{i}.json", "folder": "S1", "body": "planted"}
        file.with_name("planted.json").write_text(json.dumps(sentinel))
    assert collect_sorted_rows(lake.objects(symbol="S1"), "body") == [
        ("planted",),
        (document("S1"),),
    ]


def test_land_writes_exactly_one_file_per_symbol(spark, root):
    lake = Lake(root / "a b%20c")
    lake.land(
        make_messages_df(
            spark,
            {1: document("AAA"), 2: document("AAA", NOON + 1), 3: document("é/😀")},
        )
    )

    written_files = [
        file
        for file in Path(root.path).glob("*/documents/batch=1/**/*")
        if file.is_file()
    ]
    assert [file.suffix for file in written_files] == [".json", ".json"]
    landed_rows = collect_sorted_rows(
        lake.objects().selectExpr("folder", "unix_millis(modified_at)")
    )
    assert landed_rows == [
        (symbol, NOON * 1000 + 750) for symbol in ("AAA", "AAA", "é/😀")
    ]


def test_task_retry_after_partial_write_does_not_lose_or_duplicate_lines(spark, root):
    numbers_df = spark.range(0, 40, 1, 2)
    original_map_in_arrow = type(numbers_df).mapInArrow

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the test makes each task fail once")

    def flaky_map_in_arrow(df, write_fn, schema):
        return original_map_in_arrow(
            df, lambda batches: write_fn(fail_first_attempt(batches)), schema
        )

    with mock.patch.object(type(numbers_df), "mapInArrow", flaky_map_in_arrow):
        write_partitioned_lines(
            numbers_df,
            F.expr("concat('rest=', id % 3)"),
            F.expr("string(id)"),
            root.path,
            ".txt",
        )

    assert collect_sorted_rows(spark.read.text(root.path)) == sorted(
        (str(i), i % 3) for i in range(40)
    )


def test_archive_pack_is_idempotent_per_date(spark, root, data_dir):
    objects_df = read_table(spark, data_dir, "lake_objects")
    archive = Archive(root)
    archive.pack(objects_df)
    archive.pack(objects_df.filter("modified_at >= TIMESTAMP '2025-03-10 00:00:00Z'"))
    assert_same_rows(archive.read().select(*objects_df.columns), objects_df)


def test_compaction_writes_one_file_per_small_daily_partition(spark, data_dir):
    daily_stats = lake_jobs.compact_lake(spark, data_dir).toArrow()
    assert_same_rows(
        daily_stats.drop_columns("files"), run_sql(lake_sql.ARCHIVED_DAYS, data_dir)
    )
    assert set(daily_stats["files"].to_pylist()) == {1}
