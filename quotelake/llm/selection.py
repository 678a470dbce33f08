"""Helpers for applying deduplication results to the source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup, prefilter_by_keys
from quotelake.operators.ranking import get_first_per_key
from quotelake.session import materialize_with_metrics


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Wrap each row in a `doc` struct and add its integer `id`, `text` (empty if null) and `text_hash`.

    The hash distinguishes rows that share an id.
    """
    full_text = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.struct("*").alias("doc"),
        F.col(key).cast("bigint").alias("id"),
        full_text.alias("text"),
        F.xxhash64(full_text).alias("text_hash"),
    )


def join_texts(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto the materialized, distinct `selected` rows. If there are few, no other texts are shuffled."""
    prefiltered = prefilter_by_keys(
        texts.select("id", "text_hash", "text"), selected.select("id")
    )
    return get_first_per_key(prefiltered, ["id", "text_hash"], ["text"]).join(
        selected, ["id", "text_hash"]
    )


def select_kept_rows(texts: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the original rows marked as `kept`, deduplicated by id and text."""
    join_keys = ["id", "text_hash"]
    key_stats = (
        dedup_results.filter("id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter("NOT kept OR rows > 1").drop("rows"),
        repeated=F.count_if("kept"),
    )
    rows = texts.select(
        "doc", *join_keys, F.xxhash64(F.to_json("doc")).alias("row_hash")
    )
    flagged = lookup(rows, duplicate_keys, join_keys, spread_by="row_hash", how="left")
    deduplicated = flagged.filter("kept IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            get_first_per_key(flagged.filter("kept"), join_keys, ["row_hash"])
        )
    return deduplicated.select("doc.*")
