"""Tests for time zone conversion, object key parsing and validation rules."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from quotelake.functions import clock
from quotelake.functions.object_keys import (
    safe_directory_name,
    extract_key_folder,
    extract_key_time,
)
from quotelake.functions.validation import first_failed_rule, is_valid
from tests.builders import (
    to_utc_datetime,
    new_york_epoch,
    quote,
    make_raw_df,
    collect_sorted_rows,
    table,
)

EDGE_CASE_EPOCH_SECONDS = [
    0,
    *(new_york_epoch("2024-03-10 03:00") + offset for offset in (-1, 0)),
    *(new_york_epoch("2024-07-01 00:00") + offset for offset in (-1, 0)),
    *(
        new_york_epoch(f"2024-11-03 01:{minute}", fold)
        for fold in (0, 1)
        for minute in (10, 50)
    ),
    new_york_epoch("2099-07-01 23:30"),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_local_times_dates_and_tick_order_respect_time_zone(spark, zone):
    local_seconds = clock.to_local_seconds("t", zone)
    sort_key = clock.tick_sort_key(local_seconds, F.col("t"))
    epoch_df = table(spark, "t bigint", [(t,) for t in EDGE_CASE_EPOCH_SECONDS])
    result_df = epoch_df.select(
        sort_key.alias("order"),
        clock.tick_sort_key_to_timestamp(sort_key),
        "t",
        clock.market_date("t", zone),
    )

    local_times = sorted(
        (datetime.fromtimestamp(t, ZoneInfo(zone)).replace(tzinfo=None), t)
        for t in EDGE_CASE_EPOCH_SECONDS
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (time, t, time.date()) for time, t in local_times
    ]


def test_utc_dates_ignore_session_time_zone(spark):
    timestamps_df = table(
        spark,
        "at timestamp",
        [(to_utc_datetime(86_399.999),), (to_utc_datetime(86_400),), (None,)],
    )
    result_df = timestamps_df.select(
        clock.utc_date("at"), F.col("at") < clock.utc_midnight(date(1970, 1, 2))
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        (date(1970, 1, 1), True),
        (date(1970, 1, 2), False),
    ]


def test_extract_key_time_requires_numeric_file_name(spark):
    expected = {
        "AAA/17.json": ("AAA", 17),
        "AAA/deep/017": ("AAA", 17),
        f"AAA/{'9' * 18}.json": ("AAA", 10**18 - 1),
        "17.json": ("17.json", 17),
        "/17.json": ("", 17),
        **{
            f"AAA/{name}": ("AAA", None)
            for name in (
                "",
                "latest.json",
                "17.json.tmp",
                "17 (1).json",
                "-17.json",
                "17\n",
                "１７.json",
                "1" * 19,
            )
        },
    }
    keys_df = table(spark, "object_key string", [(key,) for key in expected])
    result_df = keys_df.select("object_key", extract_key_folder(), extract_key_time())
    assert {
        key: (folder, time) for key, folder, time in collect_sorted_rows(result_df)
    } == expected


def test_safe_directory_name_preserves_only_path_safe_symbols(spark):
    symbols_df = table(
        spark,
        "symbol string",
        [(symbol,) for symbol in ("BRK.B", "", "..", "A B", "Ｔ", "A" * 300)],
    )
    dir_names = dict(
        collect_sorted_rows(
            symbols_df.select("symbol", safe_directory_name(F.col("symbol")))
        )
    )
    assert dir_names.pop("BRK.B") == "BRK.B"
    assert len(set(dir_names.values())) == len(dir_names)
    assert all(
        name[0] == "~" and name[1:].isalnum() and len(name) < 40
        for name in dir_names.values()
    )


def test_validation_reports_first_failed_rule_and_treats_null_as_failure(spark):
    cases = [
        (quote(h=3.0, l=3.0, d=None, dp=None, fetched_at=None), None, True),
        (quote(symbol=None, c=0.0), "null_key", False),
        (quote(c=None, pc=0.0), "price", False),
        (quote(pc=0.0, o=0.0), "prev_close", False),
        (quote(o=-1.0, h=None), "day_open", False),
        (quote(h=1.0, l=2.0), "day_range", False),
        (quote(l=None), "day_range", False),
    ]
    result_df = make_raw_df(spark, *(case[0] for case in cases)).select(
        "arrival_seq", first_failed_rule(), is_valid()
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        case[1:] for case in cases
    ]
