"""Data quality checks for the stored models: key uniqueness and row-level rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.kpis import HISTORY_KEY
from quotelake.operators.quotes import SILVER_KEY
from quotelake.warehouse.models import Models

UNIQUE_KEY = "unique_key"


@dataclass(frozen=True)
class Expectation:
    """A table's unique key and its rules as named SQL predicates. A predicate that evaluates to null fails."""

    key: Sequence[str]
    rules: Mapping[str, str]

    def check(self, df: DataFrame) -> DataFrame:
        """Return the `rows_checked` and `failures` counts for each `rule`, computed in a single pass.

        The `unique_key` rule counts every row with a null key column and every duplicate after the first.
        """
        failure_counts = (
            F.count_if(F.expr(f"({rule}) IS NOT TRUE")).alias(name)
            for name, rule in self.rules.items()
        )
        has_key = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in self.key))
        rule_names = [UNIQUE_KEY, *self.rules]
        return (
            df.groupBy(*self.key)
            .agg(F.count("*").alias("rows_checked"), *failure_counts)
            .withColumn(UNIQUE_KEY, F.col("rows_checked") - has_key.cast("int"))
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in ["rows_checked", *rule_names]
                )
            )
            .unpivot("rows_checked", rule_names, "rule", "failures")
            .select("rule", "rows_checked", "failures")
        )


_CLEAN_QUOTE_RULES = {
    "positive_prices": "current_price > 0 AND prev_close > 0 AND day_open > 0",
    "ordered_day_range": "day_high >= day_low",
}

# Bronze is excluded because it exposes raw rows as received, including invalid ones.
EXPECTATIONS = {
    "silver_quotes": Expectation(SILVER_KEY, _CLEAN_QUOTE_RULES),
    "gold_kpi_history": Expectation(HISTORY_KEY, _CLEAN_QUOTE_RULES),
    "gold_kpi_latest": Expectation(["symbol"], _CLEAN_QUOTE_RULES),
    "gold_kpi": Expectation(["symbol"], _CLEAN_QUOTE_RULES),
    "gold_ohlc_daily": Expectation(
        DAILY_KEY,
        {
            "prices_within_range": "low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high",
            "last_tick_on_its_date": "to_date(last_tick_time) = trade_date",
        },
    ),
    "gold_sma_daily": Expectation(
        DAILY_KEY, {"positive_averages": "sma_20d > 0 AND sma_50d > 0 AND sma_200d > 0"}
    ),
    "gold_rsi_daily": Expectation(
        DAILY_KEY, {"rsi_is_a_percentage": "rsi_14 BETWEEN 0 AND 100"}
    ),
    "gold_atr_daily": Expectation(
        DAILY_KEY, {"atr_not_negative": "atr_14 IS NULL OR atr_14 >= 0"}
    ),
    "gold_candlestick": Expectation(
        ["symbol", "candle_time"], {"ordered_day_range": "candle_high >= candle_low"}
    ),
    "gold_treechart": Expectation(
        ["symbol"], {"volatility_not_negative": "volatility >= 0"}
    ),
}


def check_models(models: Models) -> DataFrame:
    """Run all checks and return one row per `model` and `rule` with its `failures` count."""
    reports = (
        expectation.check(models.read(name)).select(F.lit(name).alias("model"), "*")
        for name, expectation in EXPECTATIONS.items()
    )
    return reduce(DataFrame.unionByName, reports)
