"""Tests that the approximate jobs stay within their error bounds."""

import pandas as pd

from quotelake.plans import audits, audits_sql, charts, charts_sql
from tests.comparison import run_sql


def assert_percentiles(
    estimates: pd.Series, values: pd.Series, percentiles: list[int], error: float
) -> None:
    for percentile in percentiles:
        estimate = estimates[f"p{percentile:02}"]
        assert (values == estimate).any()
        assert (
            (values < estimate).mean() - error
            <= percentile / 100
            <= (values <= estimate).mean() + error
        )


def test_price_percentile_rank_error_is_within_one_percent(spark, any_data_dir):
    estimates = (
        charts.approx_price_quantiles(spark, any_data_dir)
        .toArrow()
        .to_pandas()
        .set_index("symbol")
    )
    prices = (
        run_sql(charts_sql.CLEAN_PRICES, any_data_dir)
        .to_pandas()
        .groupby("symbol")
        .price
    )

    assert estimates.quotes.to_dict() == prices.size().to_dict()
    for symbol, values in prices:
        assert_percentiles(estimates.loc[symbol], values, [5, 50, 95], error=0.01)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, any_data_dir):
    estimates = (
        audits.approx_load_delay_percentiles(spark, any_data_dir)
        .toArrow()
        .to_pandas()
        .set_index("load_date")
    )
    delays = (
        run_sql(audits_sql.LOAD_DELAYS, any_data_dir)
        .to_pandas()
        .groupby("load_date")
        .delay
    )

    assert estimates.row_count.to_dict() == delays.size().to_dict()
    assert estimates.max_delay.to_dict() == delays.max().to_dict()
    for load_date, values in delays:
        assert_percentiles(estimates.loc[load_date], values, [50, 95, 99], error=0.005)


def test_distinct_count_error_is_within_five_percent(spark, any_data_dir):
    estimates = (
        audits.approx_distinct_quotes(spark, any_data_dir)
        .toArrow()
        .to_pandas()
        .set_index("period")
        .sort_index()
    )
    exact = (
        run_sql(audits_sql.DISTINCT_COUNTS, any_data_dir)
        .to_pandas()
        .set_index("period")
        .sort_index()
    )

    assert estimates.row_count.to_dict() == exact.row_count.to_dict()
    assert ((estimates - exact).abs() <= (exact / 20).clip(lower=3)).all(axis=None)
