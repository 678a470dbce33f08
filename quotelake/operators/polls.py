"""Classify vendor responses and build message payloads from the successful ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_date
from quotelake.operators.documents import (
    GENERIC_OBJECT_TYPE,
    FETCH_METADATA_TYPE,
    merge_json_objects,
    with_json_object,
    with_readable,
)

SUCCEEDED = "succeeded"
OUTCOMES = ("timeouts", "rate_limited", "http_errors", "unreadable", SUCCEEDED)


def _classify_outcome(is_readable: Column) -> Column:
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timeouts")
        .when(status == 429, "rate_limited")
        .when(status >= 400, "http_errors")
        .when(~is_readable, "unreadable")
        .otherwise(SUCCEEDED)
    )


def add_outcome(polls: DataFrame) -> DataFrame:
    """Add each poll's `outcome`: the first of `OUTCOMES` that applies."""
    return with_readable(polls, "body").withColumn(
        "outcome", _classify_outcome(F.col("readable"))
    )


def outcome_count_exprs() -> list[Column]:
    """Return aggregate expressions that count polls by outcome."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]


def enrich_responses(polls: DataFrame) -> DataFrame:
    """Return each poll's `outcome` and, if it succeeded, its `payload`.

    The payload is the vendor's full JSON object, enriched with the requested symbol and the poll
    time in epoch seconds. These metadata fields are prepended to the original response text. A
    response is only re-serialized when it has conflicting field names, in order to drop those fields.
    """
    conflicting_body_sql = (
        "CASE WHEN coalesce(answer.symbol, answer.fetched_at) IS NOT NULL THEN body END"
    )
    parsed = with_json_object(
        with_json_object(polls, "body", FETCH_METADATA_TYPE, "answer"),
        conflicting_body_sql,
        GENERIC_OBJECT_TYPE,
        "fields",
    )
    non_metadata_fields = F.map_filter(
        "fields", lambda name, _: ~name.isin("symbol", "fetched_at")
    )
    response_json = F.coalesce(F.to_json(non_metadata_fields), "body")
    metadata_json = F.to_json(
        F.struct("symbol", F.unix_seconds("polled_at").alias("fetched_at"))
    )
    return (
        parsed.withColumn("outcome", _classify_outcome(F.col("answer").isNotNull()))
        .withColumn(
            "payload",
            F.when(
                F.col("outcome") == SUCCEEDED,
                merge_json_objects(metadata_json, response_json),
            ),
        )
        .select("poll_id", "symbol", "polled_at", "outcome", "payload")
    )


def compute_failure_rates(polls: DataFrame) -> DataFrame:
    """Compute the poll count, outcome counts and failure rate per symbol and UTC day."""
    return (
        add_outcome(polls)
        .groupBy("symbol", utc_date("polled_at").alias("poll_date"))
        .agg(F.count("*").alias("polls"), *outcome_count_exprs())
        .withColumn(
            "failure_rate", (F.col("polls") - F.col(SUCCEEDED)) / F.col("polls")
        )
    )
