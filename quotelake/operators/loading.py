"""Select lake objects for incremental loading, using the watchlist and per-symbol cursors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.object_keys import extract_key_folder, extract_key_time
from quotelake.operators.documents import with_quote
from quotelake.operators.joins import lookup
from quotelake.session import materialize_with_metrics


def _cursor_or_default() -> Column:
    """Return the cursor timestamp, defaulting to 0 for symbols that have never been loaded."""
    return F.coalesce("last_ts", F.lit(0))


def add_key_metadata(objects: DataFrame) -> DataFrame:
    """Parse `object_time` from each object key, and `folder` too unless that column already exists.

    Objects landed by the lake itself already have the correct folder, even for symbols with a slash, such as `BTC/USD`.
    """
    with_folder = (
        objects
        if "folder" in objects.columns
        else objects.withColumn("folder", extract_key_folder())
    )
    return with_folder.withColumn("object_time", extract_key_time())


def _join_watchlist_cursors(
    objects: DataFrame, watchlist_cursors: DataFrame
) -> DataFrame:
    timestamped_objects = add_key_metadata(objects).filter(
        F.col("object_time").isNotNull()
    )
    return lookup(
        timestamped_objects,
        watchlist_cursors.withColumnRenamed("symbol", "folder"),
        ["folder"],
        spread_by="object_key",
    )


def filter_new_objects(
    objects: DataFrame, watchlist: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return each watchlist symbol's objects that are newer than its cursor, without parsing their bodies."""
    watchlist_objects = _join_watchlist_cursors(
        objects, watchlist.join(cursors, "symbol", "left")
    )
    return watchlist_objects.filter(F.col("object_time") > _cursor_or_default()).drop(
        "last_ts"
    )


def summarize_new_objects(
    objects: DataFrame, watchlist: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return each watchlist symbol's new object count and high-water mark, plus a global flag for any new data."""
    new_object_stats = (
        filter_new_objects(objects, watchlist, cursors)
        .groupBy(F.col("folder").alias("symbol"))
        .agg(F.count("*").alias("objects"), F.max("object_time").alias("newest"))
    )
    per_symbol = (
        watchlist.join(cursors, "symbol", "left")
        .join(new_object_stats, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("objects", F.lit(0)).alias("new_objects"),
            F.coalesce("newest", _cursor_or_default()).alias("high_water"),
        )
    )
    per_symbol, metrics = materialize_with_metrics(
        per_symbol, objects=F.sum("new_objects")
    )
    with_total = per_symbol.withColumn(
        "total_new_objects", F.lit(metrics["objects"]).cast("bigint")
    )
    return with_total.withColumn("run_models", F.col("total_new_objects") > 0)


def compute_next_cursors(
    cursors: DataFrame, loaded: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Compute all cursors after a load from the keys and folders of the loaded and unreadable objects.

    A cursor advances only if a newer object was loaded for its symbol. It then also moves past
    that symbol's unreadable objects, so they are not retried.
    """
    attempts = loaded.selectExpr("object_key", "folder", "true AS loaded").unionByName(
        unreadable.selectExpr("object_key", "folder", "false AS loaded")
    )
    high_water_marks = (
        add_key_metadata(attempts)
        .groupBy(F.col("folder").alias("symbol"))
        .agg(
            F.max(F.when(F.col("loaded"), F.col("object_time"))).alias("newest_loaded"),
            F.max("object_time").alias("newest"),
        )
    )
    last_ts = F.when(
        F.col("newest_loaded") > _cursor_or_default(), F.col("newest")
    ).otherwise(F.col("last_ts"))
    return (
        cursors.join(high_water_marks, "symbol", "full")
        .select("symbol", last_ts.alias("last_ts"))
        .dropna()
    )


def classify_cursor_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each cursor with its previous value, labeled `inserted`, `updated` or `unchanged`."""
    old_last_ts = F.col("old_last_ts")
    action = (
        F.when(old_last_ts.isNull(), "inserted")
        .when(F.col("last_ts") > old_last_ts, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.withColumnRenamed("last_ts", "old_last_ts"), "symbol", "left"
    )
    return joined.select("symbol", old_last_ts, "last_ts", action.alias("action"))


def get_missed_objects(
    objects: DataFrame, watchlist: DataFrame, cursors: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return parsed objects at or before their cursor that match no raw row on symbol, fetch time and market time."""
    behind_cursor = _join_watchlist_cursors(
        objects, watchlist.join(cursors, "symbol")
    ).filter("object_time <= last_ts")
    documents = (
        with_quote(behind_cursor, "body").filter("readable").drop("body", "last_ts")
    )
    # A struct makes the join null-safe, since null fields compare as equal.
    join_key = F.struct("symbol", "fetched_at", "t").alias("_identity")
    documents, fetch_range = materialize_with_metrics(
        documents.select("*", join_key),
        first=F.min("fetched_at"),
        last=F.max("fetched_at"),
    )
    # The lake retains only recent objects, so most of the raw table can be skipped.
    raw_in_range = raw.filter(
        F.col("fetched_at").isNull()
        | F.col("fetched_at").between(fetch_range["first"], fetch_range["last"])
    )
    # Either side may have many rows per join key, so anti join the distinct keys, then look up their documents.
    loaded_keys = raw_in_range.select(join_key).distinct()
    missing_keys = (
        documents.select("_identity")
        .distinct()
        .join(loaded_keys, "_identity", "left_anti")
    )
    return lookup(documents, missing_keys, ["_identity"], spread_by="object_key").drop(
        "_identity"
    )
