"""Next-bar forecasts per symbol. Features use only earlier bars, and training data ends before `test_from`."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.series import bar_number, clip, moving_sum, previous_value
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.indicators import (
    ATR_LENGTH,
    with_atr,
    with_log_return,
    with_rsi,
    with_sma,
    with_true_range,
)
from quotelake.session import materialize

log = logging.getLogger(__name__)

# Minimum number of prior bars of the same symbol for a training or test sample.
WARM_UP_BARS = 15
# Moves larger than this fraction of the price are usually stock splits or bad ticks.
MAX_ABS_RETURN = 0.1


def true_range_forecasts(bars: DataFrame, test_from: date) -> DataFrame:
    """Return the `true_range`, prior-ATR `baseline` and model `forecast` for each bar on or after `test_from`.

    Fits a linear regression on the square root of the price-relative range, averaged over a day,
    a week, three weeks and a quarter. The transformed range is nearly symmetric, so least squares
    approximates its median, which has a lower absolute error than a mean such as the ATR.
    """
    sqrt_range = F.sqrt(clip(F.col("true_range") / F.col("prev_close"), MAX_ABS_RETURN))
    labeled_df = with_true_range(bars).withColumn("label", sqrt_range)
    features = [_prior_mean("label", length) for length in (1, 5, ATR_LENGTH, 60)]
    baseline = _prior_mean("true_range", ATR_LENGTH).alias("baseline")
    train_df, test_df = _build_train_test_sets(
        labeled_df, features, test_from, "true_range", baseline, "prev_close"
    )
    if train_df.isEmpty():
        log.warning(
            "no cases before %s to learn from; the forecast is the baseline", test_from
        )
        return test_df.selectExpr(
            *DAILY_KEY, "true_range", "baseline", "baseline AS forecast"
        )
    model = LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
    forecast = F.pow(F.greatest(_linear_predictor(model), F.lit(0.0)), 2) * F.col(
        "prev_close"
    )
    return test_df.select(
        *DAILY_KEY, "true_range", "baseline", forecast.alias("forecast")
    )


def direction_forecasts(
    bars: DataFrame, test_from: date, most_passes: int = 100
) -> DataFrame:
    """Return the outcome `went_up` and its predicted probability `p_up` for each close on or after `test_from`.

    Daily direction is mostly noise, so the logistic regression is regularized towards the base rate.
    If it has not converged after `most_passes` iterations, a warning is logged and the model is used as is.
    """
    indicators_df = with_log_return(with_atr(with_rsi(with_sma(bars, [20]))))
    labeled_df = indicators_df.withColumn("label", (F.col("delta") > 0).cast("double"))
    features = [
        previous_value(clip(F.col("log_return"), MAX_ABS_RETURN)),
        previous_value(clip(F.col("close") / F.col("sma_20d") - 1, 2 * MAX_ABS_RETURN)),
        previous_value(clip(F.col("atr_14") / F.col("close"), MAX_ABS_RETURN)),
        previous_value("rsi_14") / 100,
        # Fraction of unchanged closes: a price that rarely moves is unlikely to rise.
        _prior_mean("CAST(delta = 0 AS DOUBLE)", 60),
    ]
    train_df, test_df = _build_train_test_sets(
        labeled_df, features, test_from, (F.col("delta") > 0).alias("went_up")
    )
    if train_df.isEmpty():
        log.warning(
            "no cases before %s to learn from; every chance is one half", test_from
        )
        return test_df.select(*DAILY_KEY, "went_up", F.lit(0.5).alias("p_up"))
    model = LogisticRegression(
        family="binomial", regParam=0.05, maxIter=most_passes, tol=1e-4
    ).fit(train_df)
    if model.summary.totalIterations >= most_passes:
        log.warning(
            "the direction model has not converged after %d passes", most_passes
        )
    probability = 1 / (1 + F.exp(-_linear_predictor(model)))
    return test_df.select(*DAILY_KEY, "went_up", probability.alias("p_up"))


def _prior_mean(sql_expr: str, length: int) -> Column:
    """Average a SQL expression over up to `length` preceding bars, assuming it is null on each symbol's first bar."""
    total = moving_sum(f"coalesce({sql_expr}, 0)", length, bars_back=1)
    return F.try_divide(total, F.least(bar_number() - 2, F.lit(length)))


def _build_train_test_sets(
    bars: DataFrame, features: list[Column], split_date: date, *extra_cols: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets with `label` and `features`, excluding warm-up bars. Test starts at `split_date`."""
    features_df = bars.select(
        *DAILY_KEY,
        "label",
        *extra_cols,
        F.array(*features).alias("features"),
        bar_number().alias("bar"),
    )
    samples_df = materialize(features_df.filter(F.col("bar") > WARM_UP_BARS))
    is_train = F.col("trade_date") < split_date
    return samples_df.filter(is_train).withColumn(
        "features", array_to_vector(F.col("features"))
    ), samples_df.filter(~is_train)


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a column expression, so executors need neither vectors nor the model to score."""
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
