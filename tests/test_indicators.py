"""Tests for indicators and signals on short series, with expected values computed by hand or in plain Python."""

import random
import statistics
from itertools import accumulate

import pytest

from quotelake.operators import indicators, market, signals, smoothing
from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    make_bars_df,
    collect_column,
    day,
    quote,
    collect_sorted_rows,
    make_silver_df,
)


def random_closes(count: int, seed: int) -> list[float]:
    rng = random.Random(seed)
    return list(
        accumulate(
            range(count - 1),
            lambda close, _: close * rng.uniform(0.95, 1.05),
            initial=100.0,
        )
    )


def reference_ema(values: list[float], alpha: float) -> list[float]:
    return list(accumulate(values, lambda ema, value: ema + alpha * (value - ema)))


def test_sma_uses_row_windows_and_keeps_precision_after_spike(spark):
    closes = random_closes(260, seed=1)
    closes[3] = 1e18
    closes_with_gaps = [bar for close in closes for bar in (close, None)]
    lengths = [1, 7, 10, 23, 200]

    sma_df = indicators.with_sma(make_bars_df(spark, AAA=closes_with_gaps), lengths)

    for i, (_, *actual) in enumerate(
        collect_sorted_rows(sma_df, "trade_date", *(f"sma_{n}d" for n in lengths))
    ):
        assert actual == pytest.approx(
            [statistics.fmean(closes[: i + 1][-n:]) for n in lengths], rel=1e-13
        )


def test_rsi_is_100_when_window_has_no_losses(spark):
    rsi_df = indicators.with_rsi(
        make_bars_df(spark, AAA=[10, 13, 12, 11.9, 11.9, 11.9], FLAT=[5, 5]), length=2
    )
    assert collect_column(rsi_df, "rsi_2") == [100, 100, 75, 0, 0, 100, 100, 100]


def test_first_bar_has_null_true_range_and_is_excluded_from_atr(spark):
    atr_df = indicators.with_atr(
        make_bars_df(spark, AAA=[(12, 8, 10), (15, 14, 14), (9, 8, 9), (10, 8, 9)]),
        length=2,
    )
    assert collect_column(atr_df, "true_range") == [None, 5, 6, 2]
    assert collect_column(atr_df, "atr_2") == [None, 5, 5.5, 4]


def test_bollinger_bands_have_zero_width_on_first_bar(spark):
    bands_df = indicators.with_bollinger_bands(make_bars_df(spark, AAA=[1, 5]))
    assert collect_sorted_rows(bands_df, "middle_band", "lower_band", "upper_band") == [
        (1, 1, 1),
        (3, -1, 7),
    ]


@pytest.fixture
def tiny_batches(spark):
    """Return a session that splits a symbol's history across Arrow batches and puts several symbols in each task."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_macd_uses_full_history_across_arrow_batches(tiny_batches):
    series = {"AAA": random_closes(40, 1), "BBB": [3.0], "CCC": random_closes(22, 2)}
    macd_lines = [
        [
            fast - slow
            for fast, slow in zip(
                reference_ema(closes, 2 / 13), reference_ema(closes, 2 / 27)
            )
        ]
        for closes in series.values()
    ]
    macd_df = smoothing.compute_macd(make_bars_df(tiny_batches, **series))

    assert collect_column(macd_df, "macd") == pytest.approx(sum(macd_lines, []))
    assert collect_column(macd_df, "macd_signal") == pytest.approx(
        sum((reference_ema(line, 0.2) for line in macd_lines), [])
    )


def test_wilder_rsi_and_atr_are_seeded_with_simple_mean(tiny_batches):
    bars_df = make_bars_df(
        tiny_batches, AAA=[10, 13, 12, 10], FLAT=[4, 4, 4], SHORT=[1, 2]
    )
    assert collect_sorted_rows(smoothing.compute_wilder_rsi_atr(bars_df, length=2)) == [
        ("AAA", day(2), 75, 2),
        ("AAA", day(3), 37.5, 2),
        ("FLAT", day(2), 100, 0),
    ]


def test_rsi_alert_fires_only_on_zone_entry_after_warmup(spark):
    alerts_df = signals.get_rsi_alerts(
        make_bars_df(spark, AAA=[10, 9, 10, 11, 12, 11, 10, 17, 14]), length=2
    )
    # The last RSI value is exactly 70, which is still neutral.
    assert collect_sorted_rows(alerts_df, "trade_date", "zone") == [
        (day(3), "overbought"),
        (day(6), "oversold"),
        (day(7), "overbought"),
    ]


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    crossovers_df = signals.get_crossovers(
        make_bars_df(spark, AAA=[1, 2, 2, 3, 3, 2, 1, 4]), fast=1, slow=2
    )
    assert collect_sorted_rows(crossovers_df, "trade_date", "signal") == [
        (day(5), "death"),
        (day(7), "golden"),
    ]


def test_breakout_requires_move_above_twice_prior_atr(spark):
    breakouts_df = signals.get_breakouts(
        make_bars_df(spark, EVEN=[10, 11, 12, 14], OVER=[10, 11, 12, 9]), length=2
    )
    assert collect_sorted_rows(breakouts_df) == [("OVER", day(3), 9, -3, 1)]


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    bars_df = make_bars_df(
        spark, BACK=[8, 8, 4, 4, 8, 6], DOWN=[4, 3], RISING=[1, 1, 2]
    )
    assert collect_sorted_rows(signals.compute_max_drawdowns(bars_df)) == [
        ("BACK", 0.5, day(0), day(2), day(4)),
        ("DOWN", 0.25, day(0), day(1), None),
        ("RISING", 0, None, None, None),
    ]


def test_flat_symbol_has_zero_beta_and_null_correlation(spark):
    moving_row, flat_row = collect_sorted_rows(
        market.compute_betas(
            make_bars_df(spark, AAA=random_closes(21, 3), FLAT=[2] * 21, NEW=[1])
        )
    )
    assert moving_row == pytest.approx(("AAA", 20, 2, 1))
    assert flat_row == ("FLAT", 20, 0, None)


def test_backtest_lags_signals_by_one_bar_and_clips_price_spikes(spark):
    closes = [1.0, 2.0, 4.0, 2.0, 2.0, 4.0, 400.0]
    quotes = [
        quote(t=NOON + n * SECONDS_PER_DAY, c=close, pc=closes[max(n - 1, 0)], h=12.0)
        for n, close in enumerate(closes)
    ]
    # The position is held for the first 2 -> 4 move, the 4 -> 2 move, and the last bar (close clipped to its high).
    assert collect_sorted_rows(
        signals.run_trend_backtest(make_silver_df(spark, *quotes), [(1, 2)])
    ) == [("AAA", 1, 2, 3, 2, 3, 12)]
