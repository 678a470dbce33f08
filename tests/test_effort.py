"""Tests that bound the shuffled rows, written rows and task counts of store updates."""

from quotelake.operators.bars import daily_bars
from quotelake.session import get_parallelism
from quotelake.sources.lake import Lake
from quotelake.warehouse import followers, gold
from quotelake.warehouse.loader import Loader
from quotelake.warehouse.silver import SilverLayer
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    document,
    make_messages_df,
    quote,
    make_raw_df,
    collect_sorted_rows,
    watchlist,
)
from tests.effort import effort

# One quote per daily bar, all within the same month.
QUOTES = [
    quote(f"S{n % 100}", NOON - n // 100 * SECONDS_PER_DAY, 1.0 + n)
    for n in range(1_000)
]


def assert_bars_match_silver(
    bars: followers.IncrementalBarsTable, silver: SilverLayer
) -> None:
    expected_df = daily_bars(silver.table.read())
    assert collect_sorted_rows(
        bars.table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_repair_shuffles_unchanged_quotes_only_for_key_comparison(spark, root):
    history = followers.kpi_history(root, "month")
    summary = followers.daily_summary(root, "month")
    silver = SilverLayer(root, [history, summary])
    silver.merge(make_raw_df(spark, *QUOTES))
    revised = quote("S1", c=0.5, fetched_at=NOON + 1)
    invalidated = quote("S2", c=0.0, fetched_at=NOON + 1)

    with effort(spark) as metrics:
        changes_df = silver.repair(
            make_raw_df(spark, *QUOTES, revised, invalidated, quote("NEW"))
        )

    assert collect_sorted_rows(changes_df, "symbol", "action") == [
        ("NEW", "added"),
        ("S1", "replaced"),
        ("S2", "removed"),
    ]
    columns = ["symbol", "market_time_utc", "current_price"]
    assert collect_sorted_rows(history.table.read(), *columns) == collect_sorted_rows(
        silver.table.read(), *columns
    )
    assert_bars_match_silver(summary, silver)
    assert 0 < metrics["shuffled_rows"] < 2.5 * len(QUOTES) and metrics[
        "written_rows"
    ] < 5.5 * len(QUOTES)


def test_load_task_count_scales_with_data_size_not_file_count(spark, root):
    symbols = [f"S{n}" for n in range(100 * max(get_parallelism(spark), 8))]
    lake = Lake(root / "lake")
    for start_offset in (0, len(symbols)):
        lake.land(
            make_messages_df(
                spark, dict(enumerate(map(document, symbols), start_offset))
            )
        )

    with effort(spark) as metrics:
        result = Loader(root).load(lake.objects(), watchlist(spark, *symbols))

    assert (
        result.loaded == len(symbols) and 0 < metrics["most_tasks"] <= len(symbols) / 40
    )


def test_late_quote_does_not_shuffle_unaffected_bars_and_new_month_is_written_once(
    spark, root
):
    summary = followers.daily_summary(root, "month")
    silver = SilverLayer(root)
    silver.merge(make_raw_df(spark, *QUOTES))
    summary.rebuild(silver.table.read())
    next_month_quotes = [
        quote(row["symbol"], row["t"] + 31 * SECONDS_PER_DAY) for row in QUOTES
    ]
    silver.merge(
        make_raw_df(spark, quote("S1", NOON + 1), *next_month_quotes, first_seq=2_000)
    )
    inserted_df = silver.table.read().filter("run = 2")
    trade_dates = [
        trade_date
        for (trade_date,) in collect_sorted_rows(
            inserted_df.select("trade_date").distinct()
        )
    ]

    with effort(spark) as metrics:
        summary.follow(inserted_df, 2, trade_dates)
    summary.follow(inserted_df, 2, trade_dates)

    assert_bars_match_silver(summary, silver)
    assert 0 < metrics["shuffled_rows"] < 1.5 * len(QUOTES) and metrics[
        "written_rows"
    ] == 3 * len(QUOTES)


def test_gold_shuffles_bars_only_for_windows_and_daily_partitioning(spark, root):
    summary = followers.daily_summary(root, "month")
    SilverLayer(root, [summary]).merge(make_raw_df(spark, *QUOTES))
    for model, expected_shuffles in [
        (gold.OHLC, 0),
        (gold.CANDLESTICK, 0),
        (gold.SMA, 1),
        (gold.RSI, 2),
    ]:
        with effort(spark) as metrics:
            model.build(root, summary.table.read())
        assert (metrics["shuffled_rows"], metrics["written_rows"]) == (
            expected_shuffles * len(QUOTES),
            len(QUOTES),
        )


def test_merge_shuffles_new_rows_and_existing_keys_of_affected_dates_once(spark, root):
    silver = SilverLayer(root)
    new_quotes = [quote(row["symbol"], row["t"] + 1) for row in QUOTES]

    with effort(spark) as initial_metrics:
        silver.merge(make_raw_df(spark, *QUOTES))
    with effort(spark) as incremental_metrics:
        silver.merge(
            make_raw_df(
                spark,
                *new_quotes,
                quote("S1", c=0.5, fetched_at=NOON + 9),
                first_seq=2_000,
            )
        )

    stored_rows = collect_sorted_rows(
        silver.table.read(), "symbol", "market_timestamp_raw", "current_price"
    )
    assert stored_rows == sorted(
        (row["symbol"], row["t"], row["c"]) for row in QUOTES + new_quotes
    )
    assert 0 < initial_metrics["shuffled_rows"] < 1.2 * len(
        QUOTES
    ) and incremental_metrics["shuffled_rows"] < 2.2 * len(QUOTES)
