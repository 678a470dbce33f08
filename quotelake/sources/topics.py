"""The quote topic, backed by either Kafka or a directory.

Both backends provide `msg_offset`, `sent_at` and `payload`, and preserve message order per symbol.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.polls import SUCCEEDED, outcome_count_exprs, enrich_responses
from quotelake.schemas import TOPIC_MESSAGES
from quotelake.session import get_parallelism
from quotelake.sources.files import Location
from quotelake.sources.inputs import stream_files
from quotelake.sources.tables import BatchTable

log = logging.getLogger(__name__)

# Kafka offsets are per partition, so the partition ID is encoded in this many low bits of `msg_offset`.
_PARTITION_BITS = 16
_MESSAGES_PER_TASK = 1_000_000


class FolderTopic:
    """A directory-backed topic with one segment per send. The producer assigns increasing offsets."""

    def __init__(self, location: Location):
        self._segments = BatchTable(location, TOPIC_MESSAGES)

    def send(self, messages: DataFrame) -> None:
        self._segments.add(self._segments.next_number(), messages)

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self._segments.read().drop("batch")

    def stream(self) -> DataFrame:
        """Stream messages from the start of the topic in bounded micro-batches."""
        location = self._segments.location
        return stream_files(location.spark, TOPIC_MESSAGES, (location / "batch=*").path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; pass credentials in `options`."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def source_options(self) -> dict[str, str]:
        """Return source options that read a backlog in bounded batches and split hot partitions across tasks."""
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(_MESSAGES_PER_TASK * get_parallelism(self.spark)),
            minPartitions=str(get_parallelism(self.spark)),
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def publish(polls: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish each successful poll with its ID as the message offset. Return poll counts by outcome."""
    outcome_counts = Observation()
    successful_df = (
        enrich_responses(polls)
        .observe(outcome_counts, *outcome_count_exprs())
        .filter(F.col("outcome") == SUCCEEDED)
    )
    topic.send(
        successful_df.withColumnsRenamed(
            {"poll_id": "msg_offset", "polled_at": "sent_at"}
        )
    )
    log.info("polls by outcome: %s", outcome_counts.get)
    return outcome_counts.get


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Encode messages as UTF-8 records keyed by symbol, so each symbol stays ordered within one partition."""
    return messages.select(
        F.encode("symbol", "UTF-8").alias("key"),
        F.encode("payload", "UTF-8").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose `msg_offset` is unique per topic and increasing per partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
