"""Tests for loading from a bucket that stores one file per quote."""

from pathlib import Path

from quotelake.operators.loading import filter_new_objects
from quotelake.plans.common import read_loader_inputs
from quotelake.sources.objects import Bucket
from quotelake.warehouse.loader import Load, Loader
from tests.builders import cursors, document, objects, collect_sorted_rows, watchlist
from tests.comparison import assert_same_rows


def test_reads_empty_hidden_and_nested_files_under_watchlist_prefixes(spark, root):
    watched_objects = {
        "AAA/1.json": document(),
        "AAA/deep/2.json": "é\n",
        "AAA/_3": "",
        ".SPX/4.gz": "{}",
        "a b%20Ｔ/5": "{}",
    }
    for key, body in (watched_objects | {"AAAB/3.json": "{}", "FILE": ""}).items():
        Path(root.path, key).parent.mkdir(parents=True, exist_ok=True)
        Path(root.path, key).write_text(body, encoding="utf-8")
    bucket = Bucket(root)

    result_df = bucket.with_body(
        bucket.listing(
            watchlist(spark, "AAA", ".SPX", "a b%20Ｔ", "ABSENT", "FILE", "..", "")
        )
    )

    expected = sorted(
        (key, body, len(body.encode())) for key, body in watched_objects.items()
    )
    assert (
        collect_sorted_rows(result_df, "object_key", "body", "body_bytes") == expected
    )


def test_keys_invalid_as_file_paths_round_trip_without_escaping_bucket(spark, root):
    keys = [
        "../1",
        "/2",
        "A//3",
        "A/./4",
        "A/5",
        "A/5/6",
        "A/%%7",
        "A/x%+/8",
        "A/nul\0",
        f"A/{'é' * 300}",
    ]
    bucket = Bucket(root / "bucket")

    bucket.write(objects(spark, {key: key for key in [*keys, "A/only a folder/"]}))

    result_df = bucket.with_body(bucket.listing(watchlist(spark, "A", "..", "")))
    assert collect_sorted_rows(result_df, "object_key", "body") == [
        (key, key) for key in sorted(keys)
    ]
    assert root.names() == ["bucket"]


def test_load_does_not_open_objects_at_or_before_cursor(spark, root):
    bucket = Bucket(root / "bucket")
    loader = Loader(root)
    watchlist_df = watchlist(spark, "AAA")
    bucket.write(objects(spark, {"AAA/2.json": document(t=2), "AAA/3.json": ""}))
    loader.adopt(cursors(spark, AAA=1))
    # Add a nonexistent file to the listing, so the load fails if it tries to open it.
    listing_df = bucket.listing(watchlist_df)
    listing_df = listing_df.union(
        listing_df.replace("AAA/2.json", "AAA/1.json").filter(
            "object_key = 'AAA/1.json'"
        )
    )

    assert loader.load(listing_df, watchlist_df, opener=bucket.with_body) == Load(
        run=1, loaded=1, unreadable=1
    )
    assert loader.load(listing_df, watchlist_df, opener=bucket.with_body) == Load(run=2)
    assert collect_sorted_rows(loader.unreadable.read(), "object_key", "body") == [
        ("AAA/3.json", "")
    ]


def test_bucket_returns_same_new_objects_as_source_table(spark, root, samples):
    lake_df, watchlist_df, cursors_df = read_loader_inputs(spark, samples / "sf0.01")
    bucket = Bucket(root)
    bucket.write(lake_df)
    expected_df = filter_new_objects(lake_df, watchlist_df, cursors_df).drop(
        "modified_at"
    )
    result_df = bucket.with_body(
        filter_new_objects(bucket.listing(watchlist_df), watchlist_df, cursors_df)
    )
    assert_same_rows(result_df.select(expected_df.columns), expected_df)
