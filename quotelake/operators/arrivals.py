"""Sessionize each symbol's feed and detect late messages using high-water marks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_date
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import add_preceding_max

SLOT_KEY = ["symbol", "sent_date", "slot"]

# SQL expressions that merge a slot's existing (`old`) and incoming (`new`) aggregates.
SLOT_MERGE_EXPRS = {
    "first_sent": "least(old.first_sent, new.first_sent)",
    "last_sent": "greatest(old.last_sent, new.last_sent)",
    "messages": "old.messages + new.messages",
}

_MICROS_PER_SECOND = 1_000_000


def with_slot(messages_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the UTC `sent_date` and a `slot` index that buckets `sent_at` into intervals of `gap_seconds`.

    A slot is too short to contain a session gap, so sessions can be derived from slot aggregates alone.
    """
    slot = F.floor(F.unix_seconds("sent_at") / gap_seconds)
    return messages_df.withColumns({"sent_date": utc_date("sent_at"), "slot": slot})


def aggregate_activity_slots(messages_df: DataFrame) -> DataFrame:
    """Compute the first and last `sent_at` and the message count per symbol and slot."""
    return messages_df.groupBy(*SLOT_KEY).agg(
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count("*").alias("messages"),
    )


def sessionize(slots_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Split activity into sessions at gaps longer than `gap_seconds`, and report the gap before each session.

    The window runs over slots, so each symbol's partition is bounded by the time range, not message volume.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("first_sent")
    gap_micros = F.unix_micros("first_sent") - F.unix_micros(
        F.lag("last_sent").over(symbol_window)
    )
    return (
        slots_df.withColumn("silence", gap_micros)
        .withColumn(
            "session",
            F.count_if(F.col("silence") > gap_seconds * _MICROS_PER_SECOND).over(
                symbol_window
            ),
        )
        .groupBy("symbol", "session")
        .agg(
            F.min("first_sent").alias("session_start"),
            F.max("last_sent").alias("session_end"),
            F.sum("messages").alias("messages"),
            (F.min_by("silence", "first_sent") / _MICROS_PER_SECOND).alias(
                "silence_seconds"
            ),
        )
        .drop("session")
    )


def with_high_water_marks(
    messages_df: DataFrame, high_water_df: DataFrame
) -> DataFrame:
    """Add each symbol's current `high_water`, and flag messages at or below its last offset as `overtaken`."""
    joined_df = lookup(
        messages_df, high_water_df, ["symbol"], spread_by="msg_offset", how="left"
    )
    return joined_df.withColumn(
        "overtaken", F.expr("(msg_offset <= last_offset) IS TRUE")
    )


def find_late_messages(messages_df: DataFrame) -> DataFrame:
    """Return messages fetched no later than a preceding message for the same symbol.

    Expects the output of `with_high_water_marks`. Rows flagged as `overtaken` are excluded.
    """
    return (
        add_preceding_max(
            messages_df.filter("NOT overtaken"),
            "symbol",
            "msg_offset",
            "fetched_at",
            "in_batch",
        )
        .withColumn("high_water", F.greatest("high_water", "in_batch"))
        .filter("fetched_at <= high_water")
        .selectExpr(
            "msg_offset",
            "symbol",
            "fetched_at",
            "high_water",
            "high_water - fetched_at AS seconds_late",
        )
    )


def advance_high_water_marks(
    messages_df: DataFrame, high_water_df: DataFrame
) -> DataFrame:
    """Return each symbol's maximum fetch time and offset across the existing high-water marks and new messages."""
    updates_df = messages_df.selectExpr(
        "symbol", "fetched_at AS high_water", "msg_offset AS last_offset"
    )
    return (
        high_water_df.unionByName(updates_df)
        .groupBy("symbol")
        .agg(
            F.max("high_water").alias("high_water"),
            F.max("last_offset").alias("last_offset"),
        )
    )
