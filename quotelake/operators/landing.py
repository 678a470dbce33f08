"""Convert topic messages to lake objects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.object_keys import object_key
from quotelake.operators.documents import (
    INTEGER_PATTERN,
    FETCH_METADATA_TYPE,
    with_json_object,
)
from quotelake.operators.ranking import get_first_per_key

# Placeholder for an object key component that is missing from the message.
ABSENT = "None"


def _key_part(field: Column) -> Column:
    """Format a JSON value as an unquoted string."""
    text = field.cast("string")
    # The cast turns 17.0 into 17, which the loader would mistake for a valid timestamp.
    needs_decimal_suffix = F.schema_of_variant(field).rlike(
        r"\ADECIMAL\(([1-9]|1[0-8]),0"
    )
    return F.when(needs_decimal_suffix, F.concat(text, F.lit(".0"))).otherwise(
        F.coalesce(text, F.lit(ABSENT))
    )


def add_object_key(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add each message's target `folder` and `object_key`, or nulls if the payload is not a single JSON object.

    A missing `fetched_at` falls back to the send time in epoch seconds, so replays produce the
    same key. The payload is never modified. The number 7 and the string "7" map to the same folder,
    as do null and "None". With `strict`, a key requires a string symbol and an integer timestamp,
    so a message with the wrong types cannot overwrite a valid one.
    """
    document = F.col("document")
    sent_seconds = F.unix_seconds("sent_at").cast("string")
    key_time = F.when(document["fetched_at"].isNull(), sent_seconds).otherwise(
        _key_part(document["fetched_at"])
    )
    has_valid_types = (
        F.schema_of_variant(document["symbol"]) == "STRING"
    ) & key_time.rlike(rf"\A{INTEGER_PATTERN}\z")
    return (
        with_json_object(messages, "payload", FETCH_METADATA_TYPE)
        .withColumn(
            "folder",
            F.when(
                has_valid_types if strict else document.isNotNull(),
                _key_part(document["symbol"]),
            ),
        )
        .withColumn("object_key", object_key(F.col("folder"), key_time))
        .drop("document")
    )


def to_lake_objects(keyed_messages: DataFrame) -> DataFrame:
    """Convert messages with a non-null object key to lake object writes."""
    return keyed_messages.filter("object_key IS NOT NULL").selectExpr(
        "object_key",
        "sent_at AS modified_at",
        "payload AS body",
        "folder",
        "msg_offset",
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the write with the highest offset for each object key, treating null offsets as oldest."""
    return get_first_per_key(writes, ["object_key"], [F.desc_nulls_last("msg_offset")])


def drop_superseded_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate stored writes like `get_latest_writes`, in one file scan. Keys must be unique within a `batch`."""
    latest_first_window = Window.partitionBy("object_key").orderBy(
        F.desc_nulls_last("msg_offset"), F.desc("batch")
    )
    return (
        writes.withColumn("_place", F.rank().over(latest_first_window))
        .filter("_place = 1")
        .drop("_place")
    )


def classify_landing_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each lake object `after` a replay as `kept`, `replaced` or `inserted`."""
    existing_keys = before.select("object_key", F.lit(True).alias("existed"))
    action = (
        F.when(F.col("msg_offset").isNull(), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    return (
        after.join(existing_keys, "object_key", "left")
        .withColumn("action", action)
        .drop("existed")
    )
