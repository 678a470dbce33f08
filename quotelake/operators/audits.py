"""Audits of the raw table: row counts, load latency and data quality.

All audits use partial aggregation before the shuffle, so high-volume symbols and repeatedly
fetched quotes do not cause task skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_date, utc_midnight
from quotelake.functions.validation import has_quote_key, is_valid
from quotelake.operators.joins import lookup
from quotelake.operators.quotes import RAW_KEY, fetch_order_struct, get_latest_fetches

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_quality(raw: DataFrame) -> DataFrame:
    """Count duplicate, null-key, superseded, accepted and invalid raw rows per UTC load date."""
    with_load_date = raw.withColumn("load_date", utc_date("loaded_at"))
    arrival_counts = (
        with_load_date.groupBy(
            "arrival_seq", "load_date", has_quote_key().alias("keyed")
        )
        .count()
        .groupBy("load_date")
        .agg(
            F.expr("sum(count) AS raw_rows"),
            F.expr("count(*) AS distinct_rows"),
            F.expr("count_if(keyed) AS keyed"),
        )
    )
    validation_counts = (
        get_latest_fetches(with_load_date)
        .groupBy("load_date")
        .agg(
            F.expr("count_if(valid) AS accepted"),
            F.expr("count_if(NOT valid) AS invalid"),
        )
    )
    return (
        arrival_counts.join(validation_counts, "load_date", "left")
        .fillna(0)
        .selectExpr(
            "load_date",
            "raw_rows",
            "raw_rows - distinct_rows AS repeated",
            "distinct_rows - keyed AS null_key",
            "keyed - accepted - invalid AS superseded",
            "accepted",
            "invalid",
        )
    )


def find_revised_quotes(raw: DataFrame) -> DataFrame:
    """Return quotes with more than one distinct positive price, along with their first and last prices.

    Revisions are rare, so a cheap aggregation finds them before the expensive distinct counts run.
    """
    fetches = raw.filter(has_quote_key() & (F.col("c") > 0)).select(
        *RAW_KEY, "c", "fetched_at", "arrival_seq"
    )
    revised_keys = (
        fetches.groupBy(*RAW_KEY)
        .agg((F.min("c") < F.max("c")).alias("revised"))
        .filter("revised")
    )
    return (
        lookup(fetches, revised_keys.drop("revised"), RAW_KEY, spread_by="arrival_seq")
        .distinct()
        .groupBy(*RAW_KEY)
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("c").alias("prices"),
            F.min(fetch_order_struct("c"))["c"].alias("first_price"),
            F.max(fetch_order_struct("c"))["c"].alias("last_price"),
            (F.max("fetched_at") - F.min("fetched_at")).alias("span_seconds"),
        )
        .select(
            "symbol",
            "t",
            "fetches",
            "prices",
            "first_price",
            "last_price",
            "span_seconds",
        )
    )


def cursor_status(
    raw: DataFrame, watchlist: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Compare cursors with raw fetch times for every symbol that is on the watchlist or has a cursor."""
    symbols = watchlist.withColumn("listed", F.lit(True)).join(
        cursors, "symbol", "full"
    )
    seq_after_cursor = F.expr(
        "CASE WHEN fetched_at > coalesce(last_ts, 0) THEN arrival_seq END"
    )
    load_stats = (
        lookup(raw, symbols, ["symbol"], spread_by="arrival_seq")
        .groupBy("symbol")
        .agg(
            F.max("fetched_at").alias("max_fetched_at"),
            F.count_distinct(seq_after_cursor).alias("rows_beyond"),
        )
    )
    cursor = F.col("last_ts")
    max_fetched_at = F.col("max_fetched_at")
    status = (
        F.when(cursor.isNull(), "no_cursor")
        .when(max_fetched_at.isNull(), "no_rows")
        .when(cursor < max_fetched_at, "behind")
        .when(cursor > max_fetched_at, "ahead")
        .otherwise("equal")
    )
    joined = symbols.join(load_stats, "symbol", "left").fillna(
        {"listed": False, "rows_beyond": 0}
    )
    return joined.select(
        "symbol",
        "listed",
        cursor,
        max_fetched_at,
        status.alias("status"),
        "rows_beyond",
    )


def merge_drift(raw: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return quotes that differ between an incremental merge into silver and a full refresh.

    Simulates a merge at each cutoff and a final one over all rows, without replaying any runs. A
    single aggregation finds the latest fetch visible to each run. The incremental merge keeps the
    first valid one, while a full refresh keeps the last one if it is valid.
    """
    run_filters = [
        *(F.col("loaded_at") < utc_midnight(cutoff) for cutoff in sorted(cutoffs)),
        F.lit(True),
    ]
    latest_per_run = [
        F.max(F.when(is_visible, fetch_order_struct("c", "valid")))
        for is_visible in run_filters
    ]
    valid_per_run = [F.when(fetch["valid"], fetch) for fetch in latest_per_run]
    drift_kind = (
        F.when(F.col("refreshed").isNull(), "only_incremental")
        .when(F.col("merged.c") != F.col("refreshed.c"), "price_differs")
        .otherwise("same_price")
    )
    return (
        raw.filter(has_quote_key())
        .withColumn("valid", is_valid())
        .groupBy(*RAW_KEY)
        .agg(
            F.coalesce(*valid_per_run).alias("merged"),
            valid_per_run[-1].alias("refreshed"),
        )
        .filter("merged.arrival_seq IS DISTINCT FROM refreshed.arrival_seq")
        .withColumn("kind", drift_kind)
        .selectExpr(
            "symbol",
            "t",
            "kind",
            "merged.c AS incremental_price",
            "refreshed.c AS full_price",
            "merged.arrival_seq AS incremental_seq",
            "refreshed.arrival_seq AS full_seq",
        )
    )


def load_delays(raw: DataFrame, percentiles: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """Return approximate percentiles and the maximum of fetch-to-load latency in seconds, per UTC load date."""
    delay = F.unix_seconds("loaded_at") - F.col("fetched_at")
    delay_percentiles = F.percentile_approx(
        delay, [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    return (
        raw.filter("fetched_at IS NOT NULL")
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                delay_percentiles[index].alias(f"p{percent:02}")
                for index, percent in enumerate(percentiles)
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct quote and symbol counts per UTC load day, per month and overall (`all`).

    HyperLogLog sketches are built once per day and merged for longer periods.
    """
    daily_sketches = (
        raw.filter(has_quote_key())
        .groupBy(utc_date("loaded_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("symbol", "t"), _SKETCH_BITS).alias("quotes"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
        )
    )
    day = F.col("day").cast("string")
    return (
        daily_sketches.withColumn(
            "period",
            F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("distinct_quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("distinct_symbols"),
        )
    )
