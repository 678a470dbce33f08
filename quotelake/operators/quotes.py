"""From raw rows to silver quotes: typed, one per symbol and market time, and valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import (
    MARKET_ZONE,
    to_local_seconds,
    local_seconds_to_timestamp,
    market_date,
    tick_sort_key,
)
from quotelake.functions.validation import (
    NULL_KEY,
    first_failed_rule,
    has_quote_key,
    is_valid,
)
from quotelake.operators.joins import find_hot_keys
from quotelake.operators.ranking import get_first_per_key
from quotelake.schemas import PRICE_COLUMN_MAP, QUOTE_TYPES

# Raw column and its name in the bronze layer.
BRONZE_COLUMN_MAP = {
    **PRICE_COLUMN_MAP,
    "t": "market_timestamp",
    "symbol": "symbol",
    "fetched_at": "fetched_at",
}

# Market time leads, because it tells rows apart sooner than the symbol when they are sorted.
RAW_KEY = ["t", "symbol"]
SILVER_KEY = ["symbol", "market_timestamp_raw"]

# What silver shows to its readers. It also carries `trade_date`, `tick_order` and `arrival_seq`.
SILVER_COLUMNS = [
    "symbol",
    *PRICE_COLUMN_MAP.values(),
    "market_timestamp_raw",
    "market_time_utc",
    "market_time_us",
    "fetched_at",
]


def latest_fetch_order() -> list[Column]:
    """The order in which fetches of one quote supersede each other."""
    return [F.desc_nulls_last("fetched_at"), F.desc("arrival_seq")]


def fetch_order_struct(*columns: Column | str) -> Column:
    """A struct of `columns` whose `max` is the newest fetch and whose `min` is the oldest."""
    return F.struct("fetched_at", "arrival_seq", *columns)


def to_raw_quotes(exported: DataFrame, strict: bool = True) -> DataFrame:
    """Quote fields from another system as raw rows, even if they were kept as text there.

    A value that is no number is an error or, unless `strict`, a null. Rows without an arrival
    number and load time get them now, so the result must be stored before it is used.
    """
    cast = "CAST" if strict else "TRY_CAST"
    defaults = {
        "arrival_seq": F.monotonically_increasing_id(),
        "loaded_at": F.current_timestamp(),
    }
    stamped = exported.select(
        "*",
        *(
            now.alias(name)
            for name, now in defaults.items()
            if name not in exported.columns
        ),
    )
    types = {"arrival_seq": "bigint", **QUOTE_TYPES, "loaded_at": "timestamp"}
    return stamped.selectExpr(
        *(f"{cast}({name} AS {kind}) AS {name}" for name, kind in types.items())
    )


def bronze_quotes(raw: DataFrame) -> DataFrame:
    """The raw rows under readable names, values unchanged."""
    return raw.select(
        *(F.col(field).alias(name) for field, name in BRONZE_COLUMN_MAP.items())
    )


def to_typed_quotes(raw: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Every raw row in the shape of silver, with its epoch seconds as instants, clock time and date."""
    return _to_silver_schema(raw.withColumn("trade_date", market_date("t", zone)), zone)


def _to_silver_schema(dated: DataFrame, zone: str) -> DataFrame:
    clock = to_local_seconds("t", zone)
    local = {
        "market_time_us": local_seconds_to_timestamp(clock),
        "tick_order": tick_sort_key(clock, F.col("t")),
    }
    return dated.withColumns(local).selectExpr(
        "symbol",
        *(f"{field} AS {name}" for field, name in PRICE_COLUMN_MAP.items()),
        "t AS market_timestamp_raw",
        "timestamp_seconds(t) AS market_time_utc",
        "market_time_us",
        "timestamp_seconds(fetched_at) AS fetched_at",
        "trade_date",
        "tick_order",
        "arrival_seq",
    )


def get_latest_fetches(raw: DataFrame) -> DataFrame:
    """The newest raw row of each symbol and market time, with whether it is `valid`.

    Validity is decided before the shuffle, so that prices which a job does not use are left behind.
    """
    return get_first_per_key(
        raw.filter(has_quote_key()).withColumn("valid", is_valid()),
        RAW_KEY,
        latest_fetch_order(),
    )


def silver_quotes(raw: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """The clean quotes. Deduplication comes first: an invalid newest fetch withdraws its quote."""
    return to_typed_quotes(get_latest_fetches(raw).filter("valid"), zone)


def to_silver_quotes_by_day(
    raw: DataFrame, zone: str = MARKET_ZONE, in_ranges: bool = False
) -> DataFrame:
    """The same quotes, with each symbol's trading day in one task, so that daily bars need no second shuffle.

    A day has at most one quote a second, but any number of repeats. The rows of a crowded day are
    therefore first reduced to its quotes, spread over all tasks. Finding those days takes a scan
    of the two key columns. `in_ranges`, each task gets a range of dates and symbols, as a dated
    table stores them.
    """
    day = ["symbol", "trade_date"]
    dated = raw.filter(has_quote_key()).withColumns(
        {"valid": is_valid(), "trade_date": market_date("t", zone)}
    )
    if (crowded := find_hot_keys(dated, day)) is not None:
        reduced = get_first_per_key(
            dated.join(crowded, day, "left_semi"), RAW_KEY, latest_fetch_order()
        )
        dated = dated.join(crowded, day, "left_anti").unionByName(reduced)
    gathered = (
        dated.repartitionByRange("trade_date", "symbol")
        if in_ranges
        else dated.repartition(*day)
    )
    return _to_silver_schema(
        get_first_per_key(gathered, ["t", *day], latest_fetch_order()).filter("valid"),
        zone,
    )


def build_tombstones(quotes: DataFrame) -> DataFrame:
    """Raw rows without prices that outrank every fetch of these `quotes`, so that deduplication leaves them out."""
    last = F.lit((1 << 63) - 1)
    key = F.col("market_timestamp_raw").alias("t"), "symbol"
    return quotes.select(*key, last.alias("fetched_at"), last.alias("arrival_seq"))


def find_stale_keys(
    stored: DataFrame, raw: DataFrame, zone: str = MARKET_ZONE
) -> DataFrame:
    """The raw keys at which the `stored` quotes are not those that `raw` gives. No price is shuffled to find them."""
    before = stored.selectExpr(
        "market_timestamp_raw AS t", "symbol", "trade_date", "arrival_seq AS old_seq"
    )
    both = get_latest_fetches(raw).filter("valid").join(before, RAW_KEY, "full")
    differs = F.expr("arrival_seq IS DISTINCT FROM old_seq") | (
        F.col("trade_date") != market_date("t", zone)
    )
    return both.filter(differs).select(*RAW_KEY)


def compute_corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """What turns the `stored` quotes into the `right` ones: rows whose `action` is `replaced`, `added` or `removed`.

    A quote is replaced if another arrival speaks for it now. It keeps the `run` that first stored it.
    """
    key = [*SILVER_KEY, "trade_date"]
    before = stored.selectExpr(*key, "arrival_seq AS old_seq", "run AS old_run")
    action = F.when(F.col("arrival_seq").isNull(), "removed").when(
        F.col("old_seq").isNull(), "added"
    )
    differing = right.join(before, key, "full").filter(
        "arrival_seq IS DISTINCT FROM old_seq"
    )
    marked = differing.withColumns(
        {"run": F.coalesce("old_run", "run"), "action": action.otherwise("replaced")}
    )
    return marked.drop("old_seq", "old_run")


def get_valid_quotes(raw: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Every valid raw row in the shape of silver, repeats included."""
    return to_typed_quotes(raw.filter(has_quote_key() & is_valid()), zone)


def get_first_valid_quotes(raw: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """The clean quotes as a stream sees them: the first valid arrival stays, whatever comes later."""
    return to_typed_quotes(
        get_first_per_key(
            raw.filter(has_quote_key() & is_valid()), RAW_KEY, ["arrival_seq"]
        ),
        zone,
    )


def get_rejected_quotes(raw: DataFrame) -> DataFrame:
    """The rows that keep a quote out of silver, with the `reason` and whether an older fetch was valid."""
    keyless = (
        raw.filter(~has_quote_key())
        .distinct()
        .withColumns({"reason": F.lit(NULL_KEY), "older_valid": F.lit(False)})
    )
    others = [
        name
        for name in raw.columns
        if name not in (*RAW_KEY, "fetched_at", "arrival_seq")
    ]
    # Only an invalid row can be rejected; of a valid one, its rank is enough.
    per_key = (
        raw.filter(has_quote_key())
        .groupBy(*RAW_KEY)
        .agg(
            F.max(F.when(~is_valid(), fetch_order_struct(*others))).alias("invalid"),
            F.max(F.when(is_valid(), fetch_order_struct())).alias("valid"),
        )
        .filter(F.col("invalid").isNotNull())
        .select(*RAW_KEY, "invalid.*", "valid")
    )
    withdrawn = per_key.filter(
        F.col("valid").isNull() | (fetch_order_struct() > F.col("valid"))
    )
    return withdrawn.select(
        *raw.columns,
        first_failed_rule().alias("reason"),
        F.col("valid").isNotNull().alias("older_valid"),
    ).unionByName(keyless)
