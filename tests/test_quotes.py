"""Tests for cleaning raw quotes and deriving bars and KPI tiles from them."""

import statistics
from datetime import date, datetime

import pytest

from quotelake.operators import bars, kpis
from quotelake.operators.quotes import (
    to_raw_quotes,
    get_first_valid_quotes,
    get_rejected_quotes,
    silver_quotes,
)
from quotelake.schemas import QUOTE_TYPES
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    make_bars_df,
    day,
    to_utc_datetime,
    new_york_epoch,
    quote,
    make_raw_df,
    collect_sorted_rows,
    make_silver_df,
)


def test_deduplication_keeps_latest_fetch_then_latest_arrival_with_nulls_last(spark):
    raw_df = make_raw_df(
        spark,
        quote(c=1.0, fetched_at=NOON + 9),
        quote(c=2.0, fetched_at=NOON + 9),
        quote(c=3.0, fetched_at=NOON + 5),
        quote(c=4.0, fetched_at=None),
    )
    assert collect_sorted_rows(
        silver_quotes(raw_df.union(raw_df)), "current_price"
    ) == [(2.0,)]


def test_invalid_latest_fetch_drops_quote_in_batch_but_not_in_streaming(spark):
    raw_df = make_raw_df(
        spark,
        quote(c=-1.0),
        quote(c=2.0),
        quote(c=3.0),
        quote(c=4.0, o=0.0),
        quote(None),
        quote(t=None),
    )

    assert silver_quotes(raw_df).isEmpty()
    assert collect_sorted_rows(get_first_valid_quotes(raw_df), "current_price") == [
        (2.0,)
    ]
    assert collect_sorted_rows(
        get_rejected_quotes(raw_df.union(raw_df)),
        "arrival_seq",
        "reason",
        "older_valid",
    ) == [
        (4, "day_open", True),
        (5, "null_key", False),
        (6, "null_key", False),
    ]


def test_numeric_strings_are_cast_in_strict_and_lenient_modes(spark):
    typed_df = make_raw_df(spark, quote(c=1.5), quote("BBB", c=2.5))
    exported_df = typed_df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in QUOTE_TYPES)
    )
    malformed_df = exported_df.replace("2.5", "n/a", "c")

    assert to_raw_quotes(exported_df).dtypes == typed_df.dtypes
    assert collect_sorted_rows(
        to_raw_quotes(exported_df), *QUOTE_TYPES
    ) == collect_sorted_rows(typed_df, *QUOTE_TYPES)
    assert collect_sorted_rows(to_raw_quotes(typed_df)) == collect_sorted_rows(typed_df)
    assert collect_sorted_rows(
        to_raw_quotes(malformed_df, strict=False), "symbol", "c"
    ) == [("AAA", 1.5), ("BBB", None)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        to_raw_quotes(malformed_df).collect()


def test_symbols_are_compared_exactly(spark):
    symbol_variants = ["AAA", "AAA ", "aaa", "ＡＡＡ"]
    assert collect_sorted_rows(
        make_silver_df(spark, *map(quote, symbol_variants)), "symbol"
    ) == [(symbol,) for symbol in symbol_variants]


def test_bars_use_new_york_time_across_midnight_and_dst_fall_back(spark):
    silver_df = make_silver_df(
        spark,
        quote(t=new_york_epoch("2024-11-02 23:59:59"), c=9.0),
        quote(t=new_york_epoch("2024-11-03 01:30"), c=2.0),
        quote(t=new_york_epoch("2024-11-03 01:50"), c=5.0),
        quote(t=new_york_epoch("2024-11-03 01:10", fold=1), c=3.0),
        quote(t=new_york_epoch("2024-11-03 01:50", fold=1), c=4.0),
    )
    assert collect_sorted_rows(
        bars.daily_bars(silver_df), "trade_date", *bars.PRICES, "last_tick_time"
    ) == [
        (date(2024, 11, 2), 9, 9, 9, 9, datetime(2024, 11, 2, 23, 59, 59)),
        (date(2024, 11, 3), 3, 5, 2, 4, datetime(2024, 11, 3, 1, 50)),
    ]


def test_candles_use_vendor_high_low_and_derive_other_prices_from_ticks(spark):
    silver_df = make_silver_df(
        spark, quote(c=10.0, h=12.0, l=8.0), quote(t=NOON + 1, c=50.0, h=13.0, l=9.0)
    )
    assert collect_sorted_rows(bars.candles(bars.daily_summary(silver_df))) == [
        ("AAA", date(2025, 3, 17), 8, 13, 10, 50, 30)
    ]


def test_late_fetch_changes_last_fetched_quote_but_not_last_traded_quote(spark):
    silver_df = make_silver_df(
        spark,
        quote(c=1.0),
        quote(t=NOON - 60, c=2.0, fetched_at=NOON + 1),
        quote("BBB", c=3.0),
    )

    assert collect_sorted_rows(
        kpis.get_last_fetched_quotes(silver_df), "symbol", "current_price"
    ) == [("AAA", 2), ("BBB", 3)]
    assert collect_sorted_rows(
        kpis.get_last_traded_quotes(kpis.history_rows(silver_df)),
        "symbol",
        "current_price",
    ) == [("AAA", 1), ("BBB", 3)]
    assert collect_sorted_rows(kpis.find_latest_quote_mismatches(silver_df)) == [
        ("AAA", 2, 1, 60)
    ]


def test_treechart_reports_all_time_volatility_for_symbols_on_latest_date(spark):
    prices = {
        NOON - SECONDS_PER_DAY: 1e6 + 0.01,
        NOON - SECONDS_PER_DAY + 1: 1e6 + 0.02,
        NOON: 1e6 + 0.03,
        NOON + 1: 1e6 + 0.09,
    }
    varying_quotes = (quote("AAA", t, price) for t, price in prices.items())
    silver_df = make_silver_df(
        spark,
        *varying_quotes,
        *(quote("FLAT", t, 0.1) for t in prices),
        quote("GONE", NOON - SECONDS_PER_DAY),
    )

    varying_row, flat_row = collect_sorted_rows(
        kpis.treechart(bars.daily_summary(silver_df))
    )

    stddev = statistics.pstdev(prices.values())
    mean = statistics.fmean(prices.values())
    assert varying_row[0] == "AAA"
    assert varying_row[1:] == pytest.approx(
        (1e6 + 0.06, stddev, stddev / mean), rel=1e-8, abs=0
    )
    assert flat_row == ("FLAT", 0.1, 0, 0)


def test_month_end_quote_falls_back_when_later_load_invalidates_it(spark):
    def make_load_metadata(month: int) -> dict:
        return {
            "loaded_at": to_utc_datetime(new_york_epoch(f"2025-{month:02}-20 12:00")),
            "fetched_at": NOON + month,
        }

    raw_df = make_raw_df(
        spark,
        quote(t=NOON - 1, c=1.0, **make_load_metadata(3)),
        quote(c=2.0, **make_load_metadata(3)),
        quote(None, **make_load_metadata(4)),
        quote(c=0.0, **make_load_metadata(6)),
        quote(c=3.0, **make_load_metadata(7)),
    )
    tiles = collect_sorted_rows(kpis.month_end_quotes(raw_df), "month", "current_price")
    assert [(month.month, price) for month, price in tiles] == [
        (3, 2),
        (4, 2),
        (6, 1),
        (7, 3),
    ]


def test_closes_are_forward_filled_only_on_trading_days_within_symbol_date_range(spark):
    filled_df = bars.forward_fill_closes(
        make_bars_df(spark, AAA=[None, 1, None, None, 2], BBB=[5, 5, 5, None, 5, 5])
    )
    assert collect_sorted_rows(
        filled_df.filter("symbol = 'AAA'"),
        "trade_date",
        "source_date",
        "close",
        "filled",
    ) == [
        (day(1), day(1), 1, False),
        (day(2), day(1), 1, True),
        (day(4), day(4), 2, False),
    ]


def test_downsampling_keeps_first_last_and_earliest_min_max_per_bucket(spark):
    prices = [5, 9, 9, 1, 1, 6, 4, 4, 4, 4, 4, 4]
    silver_df = make_silver_df(
        spark, *(quote(t=NOON + n, c=float(price)) for n, price in enumerate(prices))
    )
    sampled_rows = collect_sorted_rows(
        bars.downsample(silver_df, width=2), "t", "bucket"
    )
    assert [(t - NOON, bucket) for t, bucket in sampled_rows] == [
        (0, 0),
        (1, 0),
        (3, 0),
        (5, 0),
        (6, 1),
        (11, 1),
    ]
