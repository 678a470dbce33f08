"""Machine learning jobs on quote data. They have no exact expected output, so they are tested for accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.learning import bad_ticks, forecasts, regimes, risk
from quotelake.plans.common import read_daily_bars, read_clean_quotes

# Train/test split: models train on bars before this date and forecast bars on or after it.
TEST_START_DATE = date(2025, 1, 1)


def forecast_true_range(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Forecast each bar's true range from earlier bars, with the 14-bar ATR as the baseline."""
    return forecasts.true_range_forecasts(read_daily_bars(spark, data_dir), test_from)


def predict_close_direction(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the probability that a symbol's next close is higher, using daily indicators as features."""
    return forecasts.direction_forecasts(read_daily_bars(spark, data_dir), test_from)


def cluster_symbols_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols into four groups of similar drift and volatility."""
    return risk.risk_clusters(read_daily_bars(spark, data_dir))


def detect_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean quote and flag the top 1%."""
    return bad_ticks.score_ticks(read_clean_quotes(spark, data_dir))


def detect_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low- and high-volatility regimes to daily returns and ATR, and label every bar."""
    return regimes.volatility_regimes(read_daily_bars(spark, data_dir))
