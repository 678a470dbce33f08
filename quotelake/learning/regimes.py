"""Detect calm and turbulent volatility regimes with a two-state hidden Markov model shared by all symbols.

The model is fitted by expectation-maximization (EM). In each iteration, tasks run the forward-backward
algorithm over their symbols' histories and return sufficient statistics, which Spark aggregates.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.series import clip, trailing_window
from quotelake.learning.risk import MAX_ABS_RETURN
from quotelake.operators.indicators import with_log_return, with_true_range
from quotelake.session import materialize_with_metrics
from quotelake.sources.files import ship_package

log = logging.getLogger(__name__)

_TOLERANCE = 0.005
# Cap each bar's contribution to the log odds so a single bad tick cannot trigger a regime change.
_MAX_EVIDENCE = 4.0
_SYMBOLS_PER_MATRIX = 512


@dataclass(frozen=True)
class RegimeModel:
    """Gaussian HMM of stress with two state `means` (calm first), a shared `variance` and a `transitions` matrix."""

    means: np.ndarray
    variance: float
    transitions: np.ndarray

    def posteriors(self, stress: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-bar state probabilities and total expected transition counts, given one row per symbol."""
        is_observed = np.isfinite(stress)
        log_odds = np.where(
            is_observed,
            (stress - self.means.mean()) * np.diff(self.means) / self.variance,
            0,
        )
        state_probs = np.exp(
            log_odds.clip(-_MAX_EVIDENCE, _MAX_EVIDENCE)[..., None] * [0, 1]
        )
        prior = self.transitions[[1, 0], [0, 1]]
        for t in range(stress.shape[1]):
            state_probs[:, t] *= prior
            state_probs[:, t] /= state_probs[:, t].sum(axis=1, keepdims=True)
            prior = state_probs[:, t] @ self.transitions
        transition_counts = np.zeros((2, 2))
        for t in reversed(range(stress.shape[1] - 1)):
            smoothing_ratio = state_probs[:, t + 1] / (
                state_probs[:, t] @ self.transitions
            )
            joint_probs = (
                state_probs[:, t, :, None]
                * self.transitions
                * smoothing_ratio[:, None, :]
            )
            state_probs[:, t] = joint_probs.sum(axis=2)
            transition_counts += joint_probs[is_observed[:, t + 1]].sum(axis=0)
        return state_probs, transition_counts


def volatility_regimes(
    bars: DataFrame, atr_length: int = 5, most_passes: int = 50
) -> DataFrame:
    """Label each bar's `regime` as `calm` or `turbulent`, with its probability `p_turbulent` and `stress` feature.

    Stress combines the absolute daily return with a short ATR and is normalized per symbol, so 1 is an
    average day. Labels use the full history, so they are retrospective and not forecasts. Stress is
    null on each symbol's first bar and for constant-price symbols; those symbols are labeled calm.
    If the model has not converged after `most_passes` iterations, a warning is logged and it is used as is.
    """
    ship_package(bars.sparkSession)
    # One element per day, so the array size is bounded by the date range.
    sorted_bars = F.sort_array(F.collect_list(F.struct("trade_date", "stress"))).alias(
        "bars"
    )
    histories_df = (
        _with_stress(bars, atr_length)
        .groupBy("symbol")
        .agg(sorted_bars, F.var_pop("stress").alias("variance"))
    )
    histories_df, metrics = materialize_with_metrics(
        histories_df, variance=F.avg("variance")
    )
    model = _fit_regime_model(
        histories_df.where("variance > 0"), metrics["variance"] or 1.0, most_passes
    )

    @F.pandas_udf("array<double>")
    def predict_turbulent_probs(stress: pd.Series) -> pd.Series:
        rows = (
            row
            for matrix in _iter_padded_matrices(stress)
            for row in model.posteriors(matrix)[0][..., 1].clip(0, 1)
        )
        return pd.Series([row[:length] for row, length in zip(rows, stress.map(len))])

    return (
        histories_df.withColumn("chance", predict_turbulent_probs("bars.stress"))
        .select("symbol", "variance", F.inline(F.arrays_zip("bars", "chance")))
        .selectExpr("symbol", "bars.*", "IF(variance > 0, chance, 0) AS p_turbulent")
        .withColumn("regime", F.expr("IF(p_turbulent > 0.5, 'turbulent', 'calm')"))
    )


def _with_stress(bars: DataFrame, atr_length: int) -> DataFrame:
    relative_atr = F.avg(
        clip(F.col("true_range") / F.col("prev_close"), MAX_ABS_RETURN)
    ).over(trailing_window(atr_length))
    # The cube root transform makes the distribution approximately normal.
    activity = F.cbrt(clip(F.abs("log_return"), MAX_ABS_RETURN) + relative_atr)
    activity_df = with_log_return(with_true_range(bars)).withColumn(
        "activity", activity
    )
    return activity_df.withColumn(
        "stress",
        F.try_divide("activity", F.avg("activity").over(Window.partitionBy("symbol"))),
    )


def _fit_regime_model(
    histories_df: DataFrame, variance: float, most_passes: int
) -> RegimeModel:
    """Initialize two persistent states below and above average stress, then run EM until their means converge."""
    model = RegimeModel(
        1 + np.sqrt(variance) * np.array([-0.5, 1]),
        variance,
        np.array([[0.97, 0.03], [0.05, 0.95]]),
    )
    for _ in range(most_passes):
        prev_model = model
        model = _refit_model(model, histories_df)
        if np.abs(model.means - prev_model.means).max() < _TOLERANCE:
            return model
    log.warning("the regime model has not converged after %d passes", most_passes)
    return model


def _refit_model(model: RegimeModel, histories_df: DataFrame) -> RegimeModel:
    def compute_sufficient_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for stress in (
            matrix
            for batch in batches
            for matrix in _iter_padded_matrices(batch["stress"])
        ):
            state_probs, transition_counts = model.posteriors(stress)
            is_observed = np.isfinite(stress)
            moments = [
                stress[is_observed] ** power @ state_probs[is_observed]
                for power in range(3)
            ]
            yield pd.DataFrame([np.concatenate([*moments, *transition_counts])])

    schema = ", ".join(f"sum_{index} double" for index in range(10))
    stats = (
        histories_df.select("bars.stress")
        .mapInPandas(compute_sufficient_stats, schema)
        .groupBy()
        .sum()
        .first()
    )
    if stats[0] is None:
        return model
    state_counts, sums, sums_of_squares, *transition_counts = np.reshape(stats, (5, 2))
    variance = (sums_of_squares - sums**2 / state_counts).sum() / state_counts.sum()
    # Laplace smoothing keeps every transition probability above zero.
    smoothed_counts = np.array(transition_counts) + 1
    return RegimeModel(
        sums / state_counts,
        max(variance, 1e-12),
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True),
    )


def _iter_padded_matrices(histories: pd.Series) -> Iterator[np.ndarray]:
    """Yield NaN-padded matrices with one history per row and at most `_SYMBOLS_PER_MATRIX` rows."""
    for start in range(0, len(histories), _SYMBOLS_PER_MATRIX):
        rows = histories.iloc[start : start + _SYMBOLS_PER_MATRIX]
        lengths = rows.map(len).to_numpy()
        matrix = np.full((len(rows), lengths.max()), np.nan)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
            rows.to_numpy()
        )
        yield matrix
