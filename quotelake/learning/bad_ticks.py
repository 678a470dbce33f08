"""Unsupervised anomaly detection for price spikes that pass validation."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import SECONDS_PER_DAY
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import flag_top_fraction
from quotelake.session import materialize

# Anomaly signals and the fraction of flags allocated to each.
SIGNAL_WEIGHTS = {"outside_range": 0.6, "jump": 0.3, "change_mismatch": 0.1}

# Log distances below _MIN_GAP are price rounding. Steps are capped at _MAX_NORMAL_STEP so outliers don't skew the mean.
_MIN_GAP = 1e-4
_MAX_NORMAL_STEP = 0.1
_ACCURACY = 10_000


def score_ticks(
    silver_df: DataFrame, flag_rate: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Compute an anomaly `score` per quote and mark exactly the top `flag_rate` fraction as `flagged`.

    Estimates each symbol's mean price step and, for each signal, a threshold exceeded only by its
    weighted share of `flag_rate`. The score is the largest signal-to-threshold ratio, so a tick
    that is an outlier on any one signal scores above 1.
    """
    ticks_df = materialize(_compute_anomaly_signals(silver_df))
    mean_steps_df = ticks_df.groupBy("symbol").agg(F.avg("step").alias("usual_step"))
    normalized_df = lookup(
        ticks_df, mean_steps_df, ["symbol"], spread_by="t"
    ).withColumn("jump", F.col("jump") / F.col("usual_step"))
    quantile_exprs = (
        F.percentile_approx(name, 1 - weight * flag_rate, _ACCURACY)
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    thresholds = normalized_df.agg(*quantile_exprs).first()
    score = F.greatest(
        *(
            F.col(name) / max(threshold or 0, _MIN_GAP)
            for name, threshold in zip(SIGNAL_WEIGHTS, thresholds)
        )
    )
    scored_df = normalized_df.select("symbol", "t", "price", score.alias("score"))
    return flag_top_fraction(scored_df, "score", ["symbol", "t"], flag_rate, "flagged")


def _with_adjacent_prices(ticks_df: DataFrame) -> DataFrame:
    """Add each symbol's lag and lead prices as `before` and `after`, defaulting to `prev_close` and `day_open`.

    A symbol has at most one quote per second, so a symbol-week partition always fits in one task.
    Boundary prices are joined in: the previous week's last price and the next week's first.
    """
    week_keys = ["symbol", "week"]
    ticks_df = materialize(
        ticks_df.withColumn("week", F.floor(F.col("t") / (7 * SECONDS_PER_DAY)))
    )
    tick_window = Window.partitionBy(*week_keys).orderBy("t")
    week_window = Window.partitionBy("symbol").orderBy("week")
    boundaries_df = ticks_df.groupBy(*week_keys).agg(
        F.min_by("price", "t").alias("first"), F.max_by("price", "t").alias("last")
    )
    prev_price = F.lag("last").over(week_window).alias("before")
    next_price = F.lead("first").over(week_window).alias("after")
    return ticks_df.join(
        boundaries_df.select(*week_keys, prev_price, next_price), week_keys
    ).withColumns(
        {
            "before": F.coalesce(
                F.lag("price").over(tick_window), "before", "prev_close"
            ),
            "after": F.coalesce(F.lead("price").over(tick_window), "after", "day_open"),
        }
    )


def _compute_anomaly_signals(silver_df: DataFrame) -> DataFrame:
    """Compute log distances between each quote's price and the prices implied by its fields and adjacent ticks."""

    def log_distance(reference_price: Column | str) -> Column:
        return F.abs(F.log("price") - F.log(reference_price))

    columns = (
        "symbol",
        "day_high",
        "day_low",
        "day_open",
        "prev_close",
        "change_amount",
    )
    ticks_df = _with_adjacent_prices(
        silver_df.selectExpr(
            *columns, "market_timestamp_raw AS t", "current_price AS price"
        )
    )
    price_floor = F.col("price") * _MIN_GAP
    clipped_price = F.greatest(F.least("price", "day_high"), "day_low", price_floor)
    implied_price = F.greatest(
        F.coalesce(F.col("prev_close") + F.col("change_amount"), "price"), price_floor
    )
    return ticks_df.select(
        "symbol",
        "t",
        "price",
        log_distance(clipped_price).alias("outside_range"),
        # A spike is far from both adjacent prices; a stock split or a real move is far from only one.
        F.least(log_distance("before"), log_distance("after")).alias("jump"),
        log_distance(implied_price).alias("change_mismatch"),
        (F.least(log_distance("before"), F.lit(_MAX_NORMAL_STEP)) + _MIN_GAP).alias(
            "step"
        ),
    )
