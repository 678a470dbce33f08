"""The data lake of JSON documents, keyed by symbol and fetch time in seconds, and its compacted archive."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_date
from quotelake.functions.object_keys import safe_directory_name, extract_key_folder
from quotelake.operators.landing import (
    to_lake_objects,
    get_latest_writes,
    add_object_key,
    drop_superseded_writes,
)
from quotelake.schemas import LAKE_OBJECTS, TOPIC_MESSAGES
from quotelake.session import cached, run_concurrently
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.tables import BatchTable, CompactingBatchTable, scan

# `folder` is the exact symbol from the object key; `symbol` is its path-safe partition directory name.
DOCUMENTS_SCHEMA = f"{LAKE_OBJECTS}, folder string, msg_offset bigint, symbol string"


class Lake:
    """Ingested documents, stored as JSON Lines under `documents/batch=<batch_id>/symbol=<symbol>`.

    Keys are unique within a batch. Ingestion is append-only, so its cost does not grow with the
    lake; if a key appears in several batches, readers get the latest write. A `strict` lake
    accepts only messages whose key consists of a string symbol and an integer epoch second.
    """

    def __init__(self, root: Location, strict: bool = False):
        self._documents = CompactingBatchTable(
            BatchTable(
                root / "documents", DOCUMENTS_SCHEMA, "json", split_by=["symbol"]
            )
        )
        self._unreadable = CompactingBatchTable(
            BatchTable(root / "unreadable", TOPIC_MESSAGES)
        )
        self._last_landed = NumberFile(root / "last_landed")
        self._strict = strict

    def adopt(self, objects_df: DataFrame) -> None:
        """Bootstrap the lake from another store's objects. Any message with the same key supersedes such an object."""
        seed_df = objects_df.withColumns(
            {"folder": extract_key_folder(), "msg_offset": F.lit(None).cast("bigint")}
        )
        self._documents.add(0, _rebalance_by_symbol(seed_df))

    def land(self, messages_df: DataFrame) -> None:
        """Ingest the messages that are JSON objects and quarantine the rest. Replays are idempotent."""
        with cached(add_object_key(messages_df, self._strict)) as keyed_df:
            batch_stats = keyed_df.agg(
                F.sum(F.xxhash64("msg_offset", "sent_at").cast("decimal(20)")).alias(
                    "fingerprint"
                ),
                F.count("object_key").alias("readable"),
                F.count_if(F.col("object_key").isNull()).alias("unreadable"),
            ).first()
            # Skip an empty batch, or the last batch replayed by a restarted stream.
            if batch_stats.fingerprint in (None, self._last_landed.get()):
                return
            writes = []
            if batch_stats.readable:
                objects_df = _rebalance_by_symbol(
                    get_latest_writes(to_lake_objects(keyed_df))
                )
                writes.append(
                    lambda: self._documents.add(
                        self._documents.next_number(), objects_df
                    )
                )
            if batch_stats.unreadable:
                invalid_df = keyed_df.filter("object_key IS NULL").distinct()
                writes.append(
                    lambda: self._unreadable.add(
                        self._unreadable.next_number(), invalid_df
                    )
                )
            run_concurrently(messages_df.sparkSession, *writes)
        self._last_landed.set(int(batch_stats.fingerprint))

    def compact(self, min_batches: int = 0) -> None:
        """Merge the batches added since the last compaction into one, dropping superseded objects.

        Does nothing if there are fewer than `min_batches` of them. Only the lake's single writer may call this.
        """
        if self._documents.unpacked() >= min_batches:
            self._unreadable.pack(DataFrame.distinct)
            self._documents.pack(lambda df: _rebalance_by_symbol(get_latest_writes(df)))

    def landings(self, after: int | None = None) -> list[int]:
        """Return all batch IDs, or only those `after` the given ID. Batch 0 holds the bootstrapped objects."""
        return self._documents.numbers(after)

    def objects(
        self, batch_ids: Collection[int] | None = None, symbol: str | None = None
    ) -> DataFrame:
        """Return the latest row per key in the given batches (default: all). A `symbol` reads only its partitions."""
        batch_ids = self.landings() if batch_ids is None else batch_ids
        documents_df = self._documents.read(batch_ids)
        if symbol is not None:
            partition_filter = F.col("symbol") == safe_directory_name(F.lit(symbol))
            documents_df = documents_df.filter(
                partition_filter & (F.col("folder") == symbol)
            )
        return (
            drop_superseded_writes(documents_df) if len(batch_ids) > 1 else documents_df
        ).drop("symbol", "batch")

    def unreadable(self) -> DataFrame:
        """Return the quarantined messages with their original payloads."""
        return self._unreadable.read().drop("batch").distinct()


def _rebalance_by_symbol(objects_df: DataFrame) -> DataFrame:
    """Rebalance by symbol, so small partitions get one file and skewed ones are split across tasks."""
    return objects_df.withColumn("symbol", safe_directory_name(F.col("folder"))).hint(
        "rebalance", "symbol"
    )


class Archive:
    """Lake objects compacted into a few large Parquet files per UTC ingestion date."""

    def __init__(self, root: Location):
        self._location = root / "lake_archive"

    def pack(self, objects_df: DataFrame) -> None:
        """Overwrite the date partitions present in `objects_df`, which must contain all objects for those dates."""
        dated_df = objects_df.select(
            "object_key",
            "modified_at",
            "body",
            utc_date("modified_at").alias("landed_date"),
        )
        sorted_df = dated_df.hint("rebalance", "landed_date").sortWithinPartitions(
            "landed_date", "object_key"
        )
        writer = sorted_df.write.partitionBy("landed_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._location.path, mode="overwrite", compression="zstd")

    def read(self) -> DataFrame:
        """Read the archived objects with their `landed_date` and source `file` name."""
        objects_df = scan(
            self._location.spark,
            f"{LAKE_OBJECTS}, landed_date date",
            [self._location.path],
        )
        return objects_df.withColumn("file", F.col("_metadata.file_name"))
