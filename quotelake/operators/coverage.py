"""Data completeness checks: missing bars, misspelled symbols and pipeline stage lag."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.series import symbol_date_window
from quotelake.operators.bars import DAILY_KEY
from quotelake.operators.documents import with_quote
from quotelake.operators.loading import add_key_metadata
from quotelake.operators.polls import SUCCEEDED, add_outcome
from quotelake.session import materialize

# Unicode full-width forms are at a fixed code point offset from the printable ASCII characters.
ASCII_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH_CHARACTERS = "".join(
    chr(ord(character) + 0xFEE0) for character in ASCII_CHARACTERS
)


def find_trading_gaps(
    bars: DataFrame, calendar: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find per-symbol gaps of at least `min_days` market days without a bar, and feed outages.

    An outage is any run of market days with no bars at all. It has a null `symbol`, and its days do
    not count toward per-symbol gaps. A gap still open at the end of the data has a null `resumed_on`.
    """
    symbol_dates = materialize(bars.select(*DAILY_KEY))
    feed_dates = symbol_dates.select("trade_date").distinct()
    # One row per date, so the unpartitioned windows and the broadcast stay small.
    date_window = Window.orderBy("trade_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = materialize(
        _market_days(feed_dates, calendar).join(
            feed_dates.withColumn("is_fed", F.lit(True)), "trade_date", "left"
        )
    )

    def find_gaps(
        observed_dates: DataFrame, day_condition: str, min_gap_days: int
    ) -> DataFrame:
        day_counts = days.select(
            "trade_date", F.expr(f"int(({day_condition}) IS TRUE) AS counts")
        ).withColumns(
            {
                "so_far": F.sum("counts").over(date_window),
                "in_all": F.sum("counts").over(unbounded_window),
            }
        )
        days_before_next_bar = F.lead(F.col("so_far") - F.col("counts")).over(
            symbol_date_window()
        )
        gaps = observed_dates.join(F.broadcast(day_counts), "trade_date").select(
            "symbol",
            F.col("trade_date").alias("last_seen_on"),
            F.lead("trade_date").over(symbol_date_window()).alias("resumed_on"),
            (F.coalesce(days_before_next_bar, "in_all") - F.col("so_far")).alias(
                "missed_days"
            ),
        )
        return gaps.filter(F.col("missed_days") >= min_gap_days)

    null_symbol_dates = feed_dates.withColumn("symbol", F.lit(None).cast("string"))
    return find_gaps(symbol_dates, "is_open AND is_fed", min_days).union(
        find_gaps(null_symbol_dates, "is_open", 1)
    )


def _market_days(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every date in the range spanned by `dates`, with an `is_open` flag.

    The market is open if a majority of the venues reporting for that date are open, using each
    venue's latest entry. Dates with no reports default to open on weekdays.
    """
    date_range = dates.agg(
        F.sequence(F.min("trade_date"), F.max("trade_date")).alias("days")
    )
    majority_status = (
        calendar.filter("is_open IS NOT NULL")
        .groupBy(F.col("calendar_date").alias("trade_date"), "venue")
        .agg(F.max_by("is_open", "entry_id").alias("opens"))
        .groupBy("trade_date")
        .agg((2 * F.count_if("opens") > F.count("*")).alias("most_open"))
    )
    days = date_range.select(F.explode("days").alias("trade_date")).join(
        majority_status, "trade_date", "left"
    )
    return days.select(
        "trade_date",
        F.coalesce("most_open", F.weekday("trade_date") < 5).alias("is_open"),
    )


def find_unlisted_symbols(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return raw symbols missing from the watchlist, with row counts and the matching `listed_symbol`, if any.

    Symbols are matched exactly elsewhere, so each misspelling creates a separate series. Normalization
    covers the known variants: lowercase, padding, full-width characters and comma-separated lists
    (matched on the first item).
    """
    first_item = F.substring_index(
        F.translate("symbol", FULL_WIDTH_CHARACTERS, ASCII_CHARACTERS), ",", 1
    )
    listed_symbols = watchlist.withColumnRenamed("symbol", "listed_symbol")
    return (
        raw.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.count("*").alias("raw_rows"), F.max("loaded_at").alias("last_loaded_at"))
        .join(watchlist, "symbol", "left_anti")
        .join(
            listed_symbols,
            F.upper(F.trim(first_item)) == F.col("listed_symbol"),
            "left",
        )
    )


def stage_progress(
    polls: DataFrame,
    messages: DataFrame,
    objects: DataFrame,
    raw: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Return each stage's latest fetch time and the raw table's lag, in seconds, per watchlist symbol.

    `stuck_at` is the step with the largest lag: `publish`, `land` or `load`, with ties going to the first.
    It is `poll` if no stage has the symbol, and `nowhere` if the raw table is caught up. A stage that never
    received the symbol defaults to epoch 0, like a missing cursor, and therefore has the largest lag.
    """
    successful_polls = add_outcome(polls).filter(F.col("outcome") == SUCCEEDED)
    stages = {
        "last_polled": successful_polls.select("symbol", F.unix_seconds("polled_at")),
        "last_published": with_quote(messages, "payload", ["fetched_at"]).select(
            "symbol", "fetched_at"
        ),
        "last_landed": add_key_metadata(objects).select("folder", "object_time"),
        "last_loaded": raw.select("symbol", "fetched_at"),
    }
    latest_per_stage = (
        fetches.toDF("symbol", "second")
        .groupBy("symbol")
        .agg(F.max("second").alias(stage))
        for stage, fetches in stages.items()
    )
    progress = reduce(
        lambda acc, stage_df: acc.join(stage_df, "symbol", "left"),
        latest_per_stage,
        watchlist,
    )
    # Upstream stages have limited retention, so each high-water mark also includes the downstream stages.
    stage_columns = list(stages)
    high_water_marks = [
        F.greatest(F.lit(0), *stage_columns[index:])
        for index in range(len(stage_columns))
    ]
    lags = [
        upstream - downstream for upstream, downstream in pairwise(high_water_marks)
    ]
    stuck_at = F.when(F.coalesce(*stage_columns).isNull(), "poll").when(
        high_water_marks[0] == high_water_marks[-1], "nowhere"
    )
    for step, lag in zip(("publish", "land", "load"), lags):
        stuck_at = stuck_at.when(lag == F.greatest(*lags), step)
    return progress.withColumns(
        {
            "seconds_behind": high_water_marks[0] - high_water_marks[-1],
            "stuck_at": stuck_at,
        }
    )
