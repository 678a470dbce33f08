"""Tests for publishing vendor responses and for the folder and Kafka topics."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.plans import ingest, ingest_sql
from quotelake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    publish,
    to_kafka_records,
)
from tests.builders import NOON, to_utc_datetime, collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql


def test_payload_contains_full_response_with_symbol_and_fetched_at(spark, data_dir):
    published = ingest.publish_quotes(spark, data_dir).toArrow()
    assert_same_rows(
        published.drop_columns("payload"),
        run_sql(ingest_sql.PUBLISHED_FIELDS, data_dir),
    )

    polls_by_id = {
        poll["poll_id"]: poll
        for poll in pq.read_table(f"{data_dir}/poll_responses.parquet").to_pylist()
    }
    for message in published.to_pylist():
        poll = polls_by_id[message["poll_id"]]
        metadata = {
            "symbol": poll["symbol"],
            "fetched_at": int(poll["polled_at"].timestamp()),
        }
        expected = json.loads(poll["body"]) | metadata
        assert json.loads(message["payload"]) == expected
        assert len(json.loads(message["payload"], object_pairs_hook=list)) == len(
            expected
        ), "a field occurs twice"


def test_failed_polls_are_counted_and_skipped(spark, root):
    responses = [
        (200, "{}"),
        (399, '{"c": 1}'),
        (None, None),
        (429, "{}"),
        (400, "{}"),
        (200, "[]"),
        (200, None),
    ]
    polls_df = table(
        spark,
        schemas.POLL_RESPONSES,
        [
            (i, "AAA", to_utc_datetime(NOON), *response)
            for i, response in enumerate(responses)
        ],
    )
    topic = FolderTopic(root)

    outcome_counts = publish(polls_df, topic)

    assert outcome_counts == {
        "timeouts": 1,
        "rate_limited": 1,
        "http_errors": 1,
        "unreadable": 2,
        "succeeded": 2,
    }
    assert collect_sorted_rows(topic.read(), "msg_offset") == [(0,), (1,)]


def test_kafka_round_trip_preserves_text_and_assigns_unique_offsets_across_partitions(
    spark,
):
    records_df = to_kafka_records(
        table(spark, "symbol string, payload string", [("Ｔ", '{"note": "é📈"}')])
    )
    assert collect_sorted_rows(records_df, "key") == [("Ｔ".encode(),)]

    partition_offsets = F.expr("stack(3, 0, 5L, 1, 5L, 0, 6L) AS (partition, offset)")
    messages = from_kafka_records(
        records_df.select("value", partition_offsets).withColumn(
            "timestamp", F.current_timestamp()
        )
    ).collect()
    first_offset, other_partition_offset, second_offset = (
        message.msg_offset for message in messages
    )
    assert first_offset < second_offset and other_partition_offset not in (
        first_offset,
        second_offset,
    )
    assert {message.payload for message in messages} == {'{"note": "é📈"}'}


def test_kafka_topic_defaults_to_earliest_offsets_and_bounded_batches(spark):
    # Placeholder broker address; no connection is made.
    options = KafkaTopic(
        spark, "broker.invalid:9092", "quotes", {"minPartitions": "3"}
    ).source_options()
    assert int(options.pop("maxOffsetsPerTrigger")) > 0
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "quotes",
        "startingOffsets": "earliest",
        "minPartitions": "3",
    }
