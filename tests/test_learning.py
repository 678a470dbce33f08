"""Tests for ML model accuracy on held-out bars and on synthetic series with known ground truth."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from quotelake.learning import bad_ticks, forecasts, regimes, risk
from quotelake.plans import learning, learning_sql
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
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, samples) -> str:
    """Return the path of each sample dataset that is large enough for training."""
    return str(samples / request.param)


def compare_with_sql(query: str, actual, data_dir: str) -> pd.DataFrame:
    """Assert that `actual` matches the SQL result on their shared columns, then return both joined on their keys."""
    actual, expected = actual.toArrow(), run_sql(query, data_dir)
    shared_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert_same_rows(actual.select(shared_columns), expected.select(shared_columns))
    join_keys = [
        name for name in ("symbol", "trade_date", "t") if name in shared_columns
    ]
    return actual.to_pandas().merge(
        expected.to_pandas(), on=join_keys, suffixes=("", "_expected")
    )


def returns_to_prices(log_returns) -> list[float]:
    return list(100 * np.exp(np.cumsum(log_returns)))


def test_range_forecast_beats_atr_baseline_on_held_out_bars(spark, sample):
    predictions = compare_with_sql(
        learning_sql.RANGE_SAMPLES, learning.forecast_true_range(spark, sample), sample
    )

    def compute_error(predicted: pd.Series) -> float:
        return (
            ((predicted - predictions.true_range).abs() / predictions.prev_close)
            .clip(upper=0.1)
            .mean()
        )

    assert np.isfinite(predictions.forecast).all() and (predictions.forecast >= 0).all()
    assert compute_error(predictions.forecast) < compute_error(predictions.baseline)


def test_direction_forecast_is_no_worse_than_base_rate_on_held_out_bars(spark, sample):
    forecast_df = learning.predict_close_direction(spark, sample)
    predictions = compare_with_sql(learning_sql.DIRECTION_SAMPLES, forecast_df, sample)

    assert predictions.p_up.between(0, 1).all() and predictions.p_up.nunique() > 1
    assert ((predictions.p_up - predictions.went_up) ** 2).mean() <= (
        (predictions.earlier_share - predictions.went_up) ** 2
    ).mean() + 0.002


def test_direction_forecast_learns_alternating_pattern(spark):
    alternating_closes = returns_to_prices(
        np.random.default_rng(1).uniform(0.01, 0.02, 120) * (-1) ** np.arange(120)
    )
    forecast_df = forecasts.direction_forecasts(
        make_bars_df(spark, AAA=alternating_closes, SHORT=[1, 2]), test_from=day(100)
    )
    assert collect_sorted_rows(
        forecast_df.groupBy(forecast_df.went_up == (forecast_df.p_up > 0.5)).count()
    ) == [(True, 20)]


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.true_range_forecasts, "forecast"),
        (forecasts.direction_forecasts, "p_up"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, forecast, column):
    closes = returns_to_prices(np.random.default_rng(2).normal(0, 0.02, 90))
    perturbed_closes = [*closes[:85], *(3 * close for close in closes[85:])]

    original, perturbed = (
        collect_column(forecast(make_bars_df(spark, AAA=series), day(80)), column)
        for series in (closes, perturbed_closes)
    )

    assert original[:6] == pytest.approx(perturbed[:6]) and original[
        6
    ] != pytest.approx(perturbed[6])


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    bars_df = make_bars_df(spark, AAA=range(1, 18))
    assert collect_column(
        forecasts.true_range_forecasts(bars_df, test_from=day(0)), "forecast"
    ) == [1, 1]
    assert collect_column(
        forecasts.direction_forecasts(bars_df, test_from=day(0)), "p_up"
    ) == [0.5, 0.5]


def test_four_clusters_explain_at_least_half_of_variance(spark, sample):
    profiles = compare_with_sql(
        learning_sql.RISK_PROFILES,
        learning.cluster_symbols_by_risk(spark, sample),
        sample,
    )

    features = profiles[["mean_return", "volatility"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(profiles.cluster).transform("mean")
    assert set(profiles.cluster) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= (standardized**2).to_numpy().sum() / 2


def test_identical_risk_profiles_share_one_cluster(spark):
    clusters_df = risk.risk_clusters(
        make_bars_df(spark, AAA=[1] * 4, BBB=[2] * 4, SHORT=[1, 2]), min_returns=3
    )
    assert collect_sorted_rows(clusters_df) == [("AAA", 0, 0, 0), ("BBB", 0, 0, 0)]


def test_flags_top_one_percent_of_ticks_by_score_and_catches_gross_spikes(
    spark, any_data_dir
):
    ticks = compare_with_sql(
        learning_sql.GROSS_SPIKES,
        learning.detect_bad_ticks(spark, any_data_dir),
        any_data_dir,
    )

    ranked_ticks = ticks.sort_values(
        ["score", "symbol", "t"], ascending=[False, True, True]
    )
    assert list(np.flatnonzero(ranked_ticks.flagged)) == list(
        range(math.ceil(len(ticks) / 100))
    )
    assert np.isfinite(ticks.score).all() and (ticks.score >= 0).all()
    assert ticks[ticks.gross].flagged.mean() >= 0.9


def test_detects_spike_from_adjacent_ticks_when_vendor_fields_are_consistent(spark):
    prices = returns_to_prices(np.random.default_rng(3).normal(0, 0.001, 100))
    prices[40] *= 1.2
    prices[70:] = [price / 2 for price in prices[70:]]
    silver_df = make_silver_df(
        spark,
        *(
            quote(t=NOON + n, c=c, pc=100.0, o=100.0, d=c - 100)
            for n, c in enumerate(prices)
        ),
    )
    assert collect_sorted_rows(
        bad_ticks.score_ticks(silver_df).where("flagged"), "t"
    ) == [(NOON + 40,)]


def test_tick_scores_use_adjacent_ticks_across_week_boundaries(spark):
    prices = returns_to_prices(np.random.default_rng(3).normal(0, 0.01, 60))

    def compute_scores(interval_seconds: int) -> list[float]:
        quotes = (
            quote(t=NOON + n * interval_seconds, c=price)
            for n, price in enumerate(prices)
        )
        return [
            score
            for _, score in collect_sorted_rows(
                bad_ticks.score_ticks(make_silver_df(spark, *quotes)), "t", "score"
            )
        ]

    assert (
        compute_scores(5 * SECONDS_PER_DAY)
        == pytest.approx(compute_scores(1))
        == compute_scores(20 * SECONDS_PER_DAY)
    )


def test_logs_warning_when_fit_does_not_converge(spark, caplog):
    rng = np.random.default_rng(4)
    bars_df = make_bars_df(
        spark, AAA=returns_to_prices(rng.normal(0, 0.01, 200) * np.repeat([1, 8], 100))
    )
    for max_iterations, expected_warnings in [(100, 0), (1, 2)]:
        regimes.volatility_regimes(bars_df, most_passes=max_iterations)
        forecasts.direction_forecasts(bars_df, day(150), max_iterations)
        assert caplog.text.count("has not converged") == expected_warnings


def test_regime_posteriors_match_brute_force_path_enumeration():
    model = regimes.RegimeModel(
        np.array([0.9, 1.2]), 0.04, np.array([[0.9, 0.1], [0.3, 0.7]])
    )
    observations = np.array([np.nan, 0.8, 1.3, 1.1, 1.4])
    paths = np.array(list(itertools.product([0, 1], repeat=len(observations))))
    likelihoods = np.nanprod(
        np.exp(-((observations - model.means[paths]) ** 2) / (2 * model.variance)),
        axis=1,
    )
    weights = (
        np.array([0.75, 0.25])[paths[:, 0]]
        * model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        * likelihoods
    )

    posteriors, transition_counts = model.posteriors(
        np.array([[*observations, np.nan]])
    )

    assert posteriors[0, :-1, 1] == pytest.approx(
        np.average(paths, axis=0, weights=weights)
    )
    assert transition_counts[0, 1] == pytest.approx(
        np.average((np.diff(paths) == 1).sum(axis=1), weights=weights)
    )


def test_detects_injected_turbulent_period_regardless_of_baseline_volatility(spark):
    rng = np.random.default_rng(4)
    is_turbulent = (np.arange(400) >= 200) & (np.arange(400) < 300)
    series = {
        f"S{n}": returns_to_prices(
            rng.normal(size=400) * np.where(is_turbulent, 4, 1) * 0.002 * n
        )
        for n in range(1, 7)
    }

    regimes_df = regimes.volatility_regimes(
        make_bars_df(spark, **series, FLAT=[5] * 50, NEW=[1])
    )

    labels = np.array(
        collect_column(regimes_df.where("symbol LIKE 'S%'"), "regime")
    ).reshape(6, 400)
    assert ((labels == "turbulent") == is_turbulent).mean() > 0.93
    assert collect_sorted_rows(
        regimes_df.where("symbol IN ('FLAT', 'NEW')").select("regime").distinct()
    ) == [("calm",)]


def test_labels_every_sample_bar_and_turbulent_regime_has_larger_moves(spark, sample):
    regimes_df = learning.detect_volatility_regimes(spark, sample)
    bars = compare_with_sql(learning_sql.NEXT_MOVES, regimes_df, sample)

    assert bars.p_turbulent.between(0, 1).all()
    assert 0.02 < (bars.regime == "turbulent").mean() < 0.5
    median_next_move = bars.groupby("regime").next_move.median()
    assert median_next_move["turbulent"] > 1.2 * median_next_move["calm"]
