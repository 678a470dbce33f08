"""Tests for trading gaps, stalled pipeline stages, misspelled symbols and stock splits."""

from quotelake import schemas
from quotelake.operators import coverage
from quotelake.operators.splits import compute_split_adjusted_closes
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    make_bars_df,
    collect_column,
    day,
    document,
    to_utc_datetime,
    make_messages_df,
    objects,
    quote,
    make_raw_df,
    collect_sorted_rows,
    make_silver_df,
    table,
    watchlist,
)


def collect_gaps(
    spark, calendar_entries: list[tuple], **trading_patterns: str
) -> list[tuple]:
    """Return the trading gaps for the given per-symbol patterns.

    Each pattern has one character per day, starting on a Monday, and `x` marks a day with a bar.
    `calendar_entries` holds (venue, day offset, is_open) tuples in announcement order.
    """
    bars_df = make_bars_df(
        spark,
        **{
            symbol: [1 if x == "x" else None for x in pattern]
            for symbol, pattern in trading_patterns.items()
        },
    )
    calendar_rows = [
        (seq, venue, day(offset), is_open)
        for seq, (venue, offset, is_open) in enumerate(calendar_entries)
    ]
    return collect_sorted_rows(
        coverage.find_trading_gaps(
            bars_df, table(spark, schemas.EXCHANGE_CALENDAR, calendar_rows), min_days=2
        )
    )


def test_gaps_count_only_trading_days(spark):
    holidays = [
        ("A", 3, False),
        ("A", 4, True),
        ("A", 4, False),
        ("A", 4, None),
        ("B", 4, False),
        ("C", 4, True),
    ]
    gaps = collect_gaps(
        spark,
        [*holidays, ("A", 5, True), ("A", 6, True)],
        ALWAYS="xxxxxxxx",
        AAA="xxx..xxx",
        BBB="xx...xxx",
        HALTED="xx....xx",
        GONE="xxx.....",
        LATE="......xx",
    )
    assert gaps == [("GONE", day(2), None, 3), ("HALTED", day(1), day(6), 2)]


def test_new_listings_do_not_mask_earlier_halt(spark):
    listings = {f"NEW{i}": ".......x" for i in range(9)}
    assert collect_gaps(spark, [], AAA="xxxxx..x", HALTED="x......x", **listings) == [
        ("HALTED", day(0), day(7), 4)
    ]


def test_reports_feed_outage_once_and_ignores_holidays(spark):
    assert collect_gaps(
        spark, [("A", 8, False)], AAA="x...x..x.x", BBB="x...x..x.x"
    ) == [(None, day(0), day(4), 3)]


def test_stage_progress_reports_stalled_stage_and_lag(spark):
    # Latest polled, published, landed and loaded epoch seconds, then the expected seconds_behind and stuck_at.
    cases = {
        "CURRENT": (50, 50, 50, 50, 0, "nowhere"),
        "EXPIRED": (None, None, None, 50, 0, "nowhere"),
        "NEVER_LOADED": (90, 80, 70, None, 90, "load"),
        "NEVER_POLLED": (None, None, None, None, 0, "poll"),
        "UNLANDED": (90, 89, None, 50, 40, "land"),
        "UNPUBLISHED": (90, 52, 51, 50, 40, "publish"),
    }
    polled, published, landed, loaded = (
        [(s, row[stage]) for s, row in cases.items() if row[stage]]
        for stage in range(4)
    )
    progress_df = coverage.stage_progress(
        table(
            spark,
            schemas.POLL_RESPONSES,
            [(0, symbol, to_utc_datetime(ts), 200, "{}") for symbol, ts in polled],
        ),
        make_messages_df(
            spark, {offset: document(*key) for offset, key in enumerate(published)}
        ),
        objects(spark, {f"{symbol}/{ts}.json": "{}" for symbol, ts in landed}),
        make_raw_df(spark, *(quote(*key) for key in loaded)),
        watchlist(spark, *cases),
    )
    assert collect_sorted_rows(progress_df, "symbol", "seconds_behind", "stuck_at") == [
        (s, *row[4:]) for s, row in cases.items()
    ]


def test_matches_misspelled_symbols_to_watchlist(spark):
    misspelled = ["aa.b", "AA.B ", "ＡＡ．ｂ", "AA.B,AA.B"]
    raw_df = make_raw_df(
        spark, *map(quote, [*misspelled, "AA.B", "OTHER", "OTHER", None])
    )
    unlisted_df = coverage.find_unlisted_symbols(raw_df, watchlist(spark, "AA.B"))
    expected = [*((symbol, 1, "AA.B") for symbol in misspelled), ("OTHER", 2, None)]
    assert collect_sorted_rows(
        unlisted_df, "symbol", "raw_rows", "listed_symbol"
    ) == sorted(expected)


def daily_quotes(
    symbol: str, *close_pairs: tuple[float, float], step_days: int = 1
) -> list[dict]:
    return [
        quote(
            symbol,
            NOON + n * step_days * SECONDS_PER_DAY,
            float(close),
            pc=float(prev_close),
            h=200.0,
        )
        for n, (close, prev_close) in enumerate(close_pairs)
    ]


def test_splits_and_reverse_splits_adjust_all_earlier_closes(spark):
    quotes = daily_quotes("AAA", (120, 118), (30, 30.5), (21, 20), (44, 42), (45, 44))
    adjusted_df = compute_split_adjusted_closes(make_silver_df(spark, *quotes))
    assert collect_column(adjusted_df, "split_ratio") == [None, 4, 1.5, 0.5, None]
    assert collect_column(adjusted_df, "adjusted_close") == [40, 40, 42, 44, 45]


def test_split_detection_ignores_crashes_spikes_and_long_gaps(spark):
    silver_df = make_silver_df(
        spark,
        *daily_quotes("CRASH", (100, 100), (50, 100), (50, 50)),
        *daily_quotes("SPIKE", (2000, 199), (199, 199)),
        *daily_quotes("SILENT", (100, 100), (50, 50), step_days=30),
        quote("NO_RANGE", h=0.0, l=0.0),
        quote("NO_RANGE", NOON + SECONDS_PER_DAY),
    )
    assert (
        compute_split_adjusted_closes(silver_df)
        .filter("split_ratio IS NOT NULL OR adjusted_close != close")
        .isEmpty()
    )
