"""Ingestion jobs that publish vendor responses to the topic and consume the topic into the lake."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.documents import decode, encode, with_quote
from quotelake.operators.landing import classify_landing_actions
from quotelake.operators.polls import compute_failure_rates
from quotelake.plans.common import read_raw_quotes
from quotelake.schemas import QUOTE_TYPES, TOPIC_MESSAGES
from quotelake.session import materialize, repartition_if_small
from quotelake.sources.files import fresh_location
from quotelake.sources.inputs import read_table, stream_table
from quotelake.sources.tables import Table
from quotelake.sources.topics import FolderTopic, publish
from quotelake.streaming.consumer import LakeConsumer


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the symbol and fetch time (epoch seconds) to each successful vendor response and publish it to a topic.

    Returns the messages as read back from the topic. Failed polls are counted and skipped.
    """
    topic = FolderTopic(fresh_location(spark) / "topic")
    publish(repartition_if_small(read_table(spark, data_dir, "poll_responses")), topic)
    messages = with_quote(topic.read(), "payload", ["fetched_at", "c", "t"])
    return messages.selectExpr(
        "msg_offset AS poll_id", "symbol", "fetched_at", "c", "t", "payload"
    )


def poll_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor request failure rates and counts by cause, per symbol and UTC day."""
    return compute_failure_rates(
        repartition_if_small(read_table(spark, data_dir, "poll_responses"))
    )


def encode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table into a topic as JSON messages to backfill a new consumer.

    Returns the decoded messages, which match the deduplicated raw rows.
    """
    topic = FolderTopic(fresh_location(spark) / "topic")
    raw_quotes = (
        read_raw_quotes(spark, data_dir)
        .distinct()
        .withColumnsRenamed({"arrival_seq": "msg_offset", "loaded_at": "sent_at"})
    )
    topic.send(raw_quotes.withColumn("payload", encode()))
    return with_quote(topic.read(), "payload").select("msg_offset", *QUOTE_TYPES)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into typed quote fields. Malformed messages are flagged and copied to a dead-letter table."""
    messages = materialize(
        decode(
            repartition_if_small(read_table(spark, data_dir, "topic_messages")),
            "payload",
        ).distinct()
    )
    Table(fresh_location(spark) / "unreadable_messages", TOPIC_MESSAGES).replace(
        messages.filter("NOT readable")
    )
    return messages.select("msg_offset", "readable", *QUOTE_TYPES)


def land_quotes_in_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an empty lake, keeping the latest message per symbol and fetch second."""
    consumer = LakeConsumer(fresh_location(spark))
    consumer.drain(stream_table(spark, data_dir, "topic_messages"))
    return with_quote(consumer.lake.objects(), "body", ["c"]).select(
        "object_key", "msg_offset", "c", "body"
    )


def reland_topic_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a copy of the existing lake and classify each object as kept, replaced or inserted."""
    existing_objects = read_table(spark, data_dir, "lake_objects")
    consumer = LakeConsumer(fresh_location(spark))
    consumer.lake.adopt(existing_objects)
    consumer.drain(stream_table(spark, data_dir, "topic_messages"))
    objects_with_price = with_quote(consumer.lake.objects(), "body", ["c"])
    return classify_landing_actions(existing_objects, objects_with_price).select(
        "object_key", "action", "msg_offset", "c"
    )
