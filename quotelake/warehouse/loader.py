"""Exactly-once loading of lake objects into the raw table, tracked by a cursor per symbol."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import local_seconds_to_date
from quotelake.operators.documents import decode
from quotelake.operators.loading import (
    compute_next_cursors,
    get_missed_objects,
    filter_new_objects,
)
from quotelake.operators.ranking import add_increasing_ids
from quotelake.schemas import LAKE_OBJECTS, LOAD_CURSORS, RAW_QUOTES
from quotelake.session import (
    SMALL_FILE_SETTINGS,
    cached,
    default_settings,
    run_concurrently,
    get_parallelism,
)
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.tables import (
    BatchTable,
    DatePartitionedTable,
    CompactingBatchTable,
    Table,
    VersionedTable,
)

log = logging.getLogger(__name__)

# Each raw row records its source object. These columns are null for imported rows.
LOADED_QUOTES_SCHEMA = f"{RAW_QUOTES}, object_key string, folder string"
UNREADABLE_OBJECTS_SCHEMA = f"{LAKE_OBJECTS}, folder string, object_date date"
PROCESSED_KEYS_SCHEMA = "object_key string, folder string"

# Object names can contain any number, so timestamps from the year 2100 onward are clamped to one date.
_MAX_EPOCH_SECONDS = 4_102_444_800

# Adds the `body` column to objects selected from a metadata-only listing.
ObjectReader = Callable[[DataFrame], DataFrame]

# Writes use all cores, provided the number of rows per file stays within these bounds.
_MIN_ROWS_PER_FILE = 50_000
_MAX_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Load:
    """The number of new objects loaded into raw batch `run`, and the number that were unreadable."""

    run: int
    loaded: int = 0
    unreadable: int = 0


class Loader:
    """Manages the raw table and load cursors under `root`.

    Each run commits its rows as one raw batch. The cursors are then computed from the stored rows
    and versioned with that batch number. They therefore never get ahead of the data, and after a
    failure between the two steps they catch up before anything else is loaded.

    An unreadable object counts as new until another object is loaded for its symbol. It is
    quarantined only once, and a run that finds only unreadable objects adds no batch.
    """

    def __init__(self, root: Location):
        self.raw = CompactingBatchTable(
            BatchTable(root / "raw_quotes", LOADED_QUOTES_SCHEMA)
        )
        self.cursors = VersionedTable(root / "load_cursors", LOAD_CURSORS)
        self.unreadable = DatePartitionedTable(
            root / "set_aside_objects",
            UNREADABLE_OBJECTS_SCHEMA,
            ["folder", "object_key"],
            "month",
            "object_date",
        )
        self._passed = BatchTable(root / "unreadable_objects", PROCESSED_KEYS_SCHEMA)
        self._last_arrival = NumberFile(root / "last_arrival_seq")

    def adopt(self, cursors: DataFrame, raw: DataFrame | None = None) -> None:
        """Bootstrap from another warehouse's cursors and, optionally, its raw rows."""
        if raw is not None:
            self.take(raw, run=0)
        self.cursors.write(0, cursors)

    def take(self, raw: DataFrame, run: int | None = None) -> None:
        """Append rows that have no source object, preserving their arrival sequence numbers."""
        self._last_arrival.set(None)
        imported = raw.withColumns(
            dict.fromkeys(["object_key", "folder"], F.lit(None).cast("string"))
        )
        self.raw.add(self.raw.next_number() if run is None else run, imported)

    def load(
        self,
        objects: DataFrame,
        watchlist: DataFrame,
        run: int | None = None,
        opener: ObjectReader | None = None,
    ) -> Load:
        """Append the new objects, then advance the cursors. `opener` receives only the new objects."""
        result = self.append(objects, watchlist, run, opener)
        self.advance_cursors()
        return result

    def append(
        self,
        objects: DataFrame,
        watchlist: DataFrame,
        run: int | None = None,
        opener: ObjectReader | None = None,
    ) -> Load:
        """Append new objects (first step of `load`). A scheduler-assigned `run` is skipped if already appended."""
        self.advance_cursors()
        if run is not None and run < self.raw.next_number():
            return Load(run)
        new_objects = filter_new_objects(objects, watchlist, self.cursors.read())
        return self._append(
            decode(opener(new_objects) if opener else new_objects, "body"), run
        )

    def advance_cursors(self) -> None:
        """Advance the cursors past all pending batches (second step of `load`)."""
        if pending_batches := self.raw.numbers(after=self.cursors.version() or 0):
            next_cursors = compute_next_cursors(
                self.cursors.read(),
                self.raw.read(pending_batches),
                self._passed.read(pending_batches),
            )
            self.cursors.write(pending_batches[-1], next_cursors)

    def backfill(self, objects: DataFrame, watchlist: DataFrame) -> Load:
        """Append objects that are behind a cursor but missing from the raw table. These do not advance the cursors."""
        self.advance_cursors()
        return self._append(
            get_missed_objects(objects, watchlist, self.cursors.read(), self.raw.read())
        )

    def compact(self) -> None:
        """Compact the raw batches added since the last compaction into a few large files."""
        self.advance_cursors()
        self.raw.pack(
            lambda df: df.repartitionByRange("arrival_seq").sortWithinPartitions(
                "arrival_seq"
            )
        )

    def _append(self, documents: DataFrame, run: int | None = None) -> Load:
        dated = documents.withColumn(
            "object_date",
            local_seconds_to_date(F.least("object_time", F.lit(_MAX_EPOCH_SECONDS))),
        )
        with default_settings(dated.sparkSession, SMALL_FILE_SETTINGS), cached(dated):
            # Safe to collect: the set is bounded by the number of distinct dates.
            unreadable_days_expr = "collect_set(IF(readable, NULL, object_date))"
            *counts, days = dated.selectExpr(
                "count_if(readable)", "count_if(NOT readable)", unreadable_days_expr
            ).first()
            result = Load(run or self.raw.next_number(), *counts)
            unreadable = dated.filter("NOT readable")
            if result.unreadable:
                writes = [lambda: self.unreadable.insert_missing(unreadable, days)]
                if result.loaded:
                    writes.append(
                        lambda: Table(
                            self._passed.folder(result.run), PROCESSED_KEYS_SCHEMA
                        ).replace(unreadable)
                    )
                run_concurrently(dated.sparkSession, *writes)
            if result.loaded:
                self.raw.add(
                    result.run, self._stamped(dated.filter("readable"), result.loaded)
                )
        log.info(
            "run %d loaded %d objects and could not read %d",
            result.run,
            result.loaded,
            result.unreadable,
        )
        return result

    def _stamped(self, documents: DataFrame, row_count: int) -> DataFrame:
        """Add the load timestamp and assign arrival sequence numbers higher than all existing ones.

        Objects are ordered by message offset where available, otherwise by object key.
        """
        last_seq = self._last_arrival.get()
        if last_seq is None:
            last_seq = self.raw.read().agg(F.max("arrival_seq")).first()[0] or 0
        num_cores = get_parallelism(documents.sparkSession)
        num_files = max(
            min(num_cores, row_count // _MIN_ROWS_PER_FILE),
            row_count // _MAX_ROWS_PER_FILE + 1,
        )
        self._last_arrival.set(last_seq + num_files * row_count)
        sort_columns = [
            name for name in ("msg_offset", "object_key") if name in documents.columns
        ]
        numbered = add_increasing_ids(
            documents,
            sort_columns,
            "arrival_seq",
            last_seq + 1,
            tasks=num_files,
            stride=row_count,
        )
        return numbered.withColumn("loaded_at", F.current_timestamp())
