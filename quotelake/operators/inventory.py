"""Lake inventory: folder and archive statistics, invalid objects, and document field profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.object_keys import extract_key_folder
from quotelake.operators.documents import (
    GENERIC_OBJECT_TYPE,
    NUMBER_PATTERN,
    full_match_sql,
    with_json_object,
    with_readable,
)
from quotelake.operators.joins import lookup
from quotelake.operators.loading import add_key_metadata
from quotelake.session import materialize_with_metrics

VALUE_CLASSES = ("nulls", "numbers", "quoted_numbers", "uncastable")


def folder_listing(objects: DataFrame) -> DataFrame:
    """Return the object count, total bytes and key timestamp range for each top-level folder."""
    return (
        add_key_metadata(objects)
        .groupBy("folder")
        .agg(
            F.count("*").alias("objects"),
            F.sum(F.octet_length("body")).alias("body_bytes"),
            F.count_if(F.col("object_time").isNull()).alias("untimed"),
            F.min("object_time").alias("first_time"),
            F.max("object_time").alias("last_time"),
        )
    )


def archive_listing(archived_objects: DataFrame) -> DataFrame:
    """Return the object, folder, byte and file counts for each landing date in an archive."""
    # Files are sorted by key, so pre-aggregating leaves few rows for the two distinct counts.
    partial_counts = archived_objects.groupBy(
        "landed_date", "file", extract_key_folder().alias("folder")
    ).agg(
        F.count("*").alias("objects"), F.sum(F.octet_length("body")).alias("body_bytes")
    )
    return partial_counts.groupBy("landed_date").agg(
        F.sum("objects").alias("objects"),
        F.count_distinct("folder").alias("folders"),
        F.sum("body_bytes").alias("body_bytes"),
        F.count_distinct("file").alias("files"),
    )


def find_invalid_objects(objects: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return objects that cannot be loaded, with a `reason` of `unlisted`, `bad_name` or `unreadable`."""
    watchlist_folders = watchlist.selectExpr("symbol AS folder", "true AS listed")
    reason = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("object_time").isNull(), "bad_name")
        .when(~F.col("readable"), "unreadable")
    )
    checked = with_readable(
        lookup(
            add_key_metadata(objects),
            watchlist_folders,
            ["folder"],
            spread_by="object_key",
            how="left",
        ),
        "body",
    )
    return checked.select(*objects.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def profile_fields(objects: DataFrame) -> DataFrame:
    """Profile each top-level field of the readable documents, with present, missing and per-value-class counts."""
    value, value_type = F.col("value"), F.col("kind")
    value_class = (
        F.when(value.isNull() | (value_type == "VOID"), "nulls")
        .when(
            value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL"),
            "numbers",
        )
        .when(
            (value_type == "STRING")
            & F.expr(full_match_sql("CAST(value AS STRING)", NUMBER_PATTERN)),
            "quoted_numbers",
        )
        .otherwise("uncastable")
    )
    field_values = (
        with_json_object(objects.select("body"), "body", GENERIC_OBJECT_TYPE)
        .filter("document IS NOT NULL")
        .select(F.posexplode_outer("document").alias("position", "field", "value"))
        .withColumn("kind", F.schema_of_variant(value))
        .withColumn("class", value_class)
    )
    # `leads` counts each document once, under its first field (or null if it is empty), so the
    # same pass also yields the total document count.
    per_field = field_values.groupBy("field").agg(
        F.count("*").alias("documents"),
        *(F.count_if(F.col("class") == name).alias(name) for name in VALUE_CLASSES),
        F.expr("count_if(coalesce(position, 0) = 0) AS leads"),
    )
    field_stats, metrics = materialize_with_metrics(per_field, documents=F.sum("leads"))
    missing_count = (metrics["documents"] or 0) - F.col("documents")
    return field_stats.filter("field IS NOT NULL").select(
        "field", "documents", *VALUE_CLASSES, missing_count.alias("missing")
    )
