"""Directory-based tables with explicit schemas and writes that are safe to retry.

There is one class per write pattern:

* `Table` is fully overwritten.
* `DatePartitionedTable` is partitioned by date, and merges only touch the affected partitions.
* `BatchTable` is append-only, and each batch is committed atomically.
  `CompactingBatchTable` can also compact many small batches into one.
* `VersionedTable` is rebuilt from its previous version, which stays readable during the write.

Each table assumes a single writer at a time and a file system with atomic directory renames.
"""

import re
import secrets
import string
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cache
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.operators.dates import to_sql_date_list, distinct_days
from quotelake.operators.joins import split_by_keys, prefilter_by_keys
from quotelake.operators.merging import upsert_rows
from quotelake.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    default_settings,
    get_listing_settings,
    get_parallelism,
    get_task_size_settings,
)
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.split_lines import write_partitioned_lines
from quotelake.sources.views import build_live_relation

# Partition granularity. Daily suits a large feed; monthly keeps the file count low for a small one.
Grain = Literal["day", "month"]

# Below this data size, shuffling all stored keys is faster than prefiltering them.
SIFT_ABOVE_BYTES = 256 << 20

# Above this many batches, individual existence checks are slower than a full directory listing.
_MAX_PROBES = 1_000

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FORMAT_OPTIONS = {
    # The default format would truncate timestamps to milliseconds.
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    # Prices and timestamps have high cardinality. Dictionary-encoding them takes half the write time.
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#symbol": "true",
    },
}


def scan(
    spark: SparkSession,
    schema: str,
    paths: Sequence[str],
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read `paths` with an explicit schema. With no paths, return a DataFrame the optimizer knows is empty."""
    reader = spark.read.format(file_format).schema(schema)
    if not paths:
        return reader.load([]).limit(0)
    with default_settings(spark, get_listing_settings(spark)):
        return reader.options(**_FORMAT_OPTIONS.get(file_format, {}), **options).load(
            list(paths)
        )


@cache
def _get_column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()


def _select_schema_columns(rows: DataFrame, schema: str) -> DataFrame:
    return rows.selectExpr(*_get_column_names(schema))


def _save(
    rows: DataFrame, target: Location, file_format: str = "parquet", **options
) -> None:
    with default_settings(
        rows.sparkSession,
        get_task_size_settings(rows.sparkSession) | PARQUET_TIMESTAMP_SETTINGS,
    ):
        rows.write.save(
            target.path, file_format, **_FORMAT_OPTIONS[file_format], **options
        )


def _save_partitioned(
    rows: DataFrame, target: Location, file_format: str, split_by: Sequence[str]
) -> None:
    """Write a new directory partitioned by the `split_by` columns, whose values must be valid in directory names."""
    if split_by and file_format == "json" and (path := target.mounted_path()):
        partition_exprs = (
            f"concat('{name}=', coalesce(string({name}), '{_NULL_PARTITION}'))"
            for name in split_by
        )
        json_line = F.to_json(
            F.struct(*rows.drop(*split_by).columns), _FORMAT_OPTIONS["json"]
        )
        write_partitioned_lines(
            rows,
            F.concat_ws("/", *map(F.expr, partition_exprs)),
            json_line,
            path,
            ".json",
        )
    else:
        _save(rows, target, file_format, partitionBy=list(split_by))


@dataclass(frozen=True)
class Table:
    """A Parquet table that is fully overwritten on each write."""

    location: Location
    schema: str

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has not been written yet."""
        return scan(
            self.location.spark,
            self.schema,
            [self.location.path] if self.location.exists() else [],
        )

    def relation(self, schema_dir: Location) -> str:
        """Return a SQL relation over all rows, resolved at query time. See `build_live_relation`."""
        return build_live_relation(
            schema_dir,
            self.schema,
            self.location.qualified() if self.location.exists() else None,
        )

    def replace(self, rows: DataFrame) -> None:
        _save(
            _select_schema_columns(rows, self.schema), self.location, mode="overwrite"
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by the day or month of column `day` and clustered by `day` and `key`.

    A key's date never changes, so a merge only needs to read the dates of its incoming rows.
    Callers pass those as `days`; other partitions are neither read nor listed. Rows read from
    another such table are already `clustered` and can be written without a shuffle. If the table
    `is_coarse`, the same applies to any input with enough rows per task.
    """

    location: Location
    schema: str
    key: Sequence[str]
    grain: Grain = "day"
    day: str = "trade_date"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return all rows, or only those for `days`."""
        if days is None:
            return self._scan([self.location] if self.location.exists() else [])
        return self._scan(self._partitions_holding(days)).filter(
            f"{self.day} IN ({to_sql_date_list(days)})"
        )

    def read_sifted(self, days: Collection[date], sieve: DataFrame | None) -> DataFrame:
        """Return the rows for `days`. Large reads are prefiltered and may omit rows with no match in `sieve`."""
        stored_df = self.read(days)
        if (
            sieve is not None
            and sum(partition.size() for partition in self._partitions_holding(days))
            > SIFT_ABOVE_BYTES
        ):
            return prefilter_by_keys(stored_df, sieve)
        return stored_df

    def relation(
        self, schema_dir: Location, days: Collection[date] | None = None
    ) -> str:
        """Return a SQL relation over all rows, or only those for `days`, resolved at query time."""
        source_sql = Table(
            self.location, self.schema + ", month date" * (self.grain == "month")
        ).relation(schema_dir)
        if days is not None:
            partitions = to_sql_date_list(sorted(set(map(self.partition_of, days))))
            source_sql += f" WHERE {self._partition} IN ({partitions}) AND {self.day} IN ({to_sql_date_list(days)})"
        return f"(SELECT {', '.join(_get_column_names(self.schema))} FROM {source_sql})"

    def partition_of(self, day: date) -> date:
        """Return the start date of the partition containing `day`."""
        return day if self.grain == "day" else day.replace(day=1)

    def partition_days(self, days: Collection[date]) -> list[date]:
        """Return every date covered by the partitions containing `days`."""
        start_dates = set(map(self.partition_of, days))
        candidates = {
            start + timedelta(offset)
            for start in start_dates
            for offset in range(31 if self.is_coarse else 1)
        }
        return sorted(
            day for day in candidates if self.partition_of(day) in start_dates
        )

    def begun_days(self, days: Collection[date]) -> list[date]:
        """Return the dates in `days` whose partition exists."""
        existing_names = set(self.location.names())
        return [
            day
            for day in days
            if f"{self._partition}={self.partition_of(day)}" in existing_names
        ]

    @property
    def is_coarse(self) -> bool:
        """Whether there are so few partitions that one file per task per partition is cheaper than a shuffle."""
        return self.grain == "month"

    def replace(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table, dropping partitions that are absent from `rows`."""
        # With daily partitions, opening files dominates the cost, no matter how little data is written.
        tasks = get_parallelism(rows.sparkSession) if self.grain == "day" else None
        clustered_df = rows if clustered else self._in_ranges(rows, tasks)
        self._write(clustered_df, mode="overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in `rows`. If interrupted, some may be missing until this is retried."""
        self._write(
            rows if clustered else self._in_ranges(rows),
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def overwrite_partitions(
        self, rows: DataFrame, days: Collection[date], clustered: bool = False
    ) -> None:
        """Replace the full contents of the partitions containing `days` with `rows`.

        Nothing is staged, so an interrupted write must be retried with rows from another table.
        """
        self.recover()
        populated_days = distinct_days(rows, self.day)
        self.replace_partitions(rows, clustered)
        self._empty_unfilled(self._partitions_holding(days), populated_days)

    def replace_days(self, rows: DataFrame, days: Collection[date]) -> None:
        """Replace all data for `days` with `rows`, which may be read from this table."""
        self.recover()
        partitions = self._partitions_holding(days)
        other_days_df = self._scan(partitions).filter(
            f"{self.day} NOT IN ({to_sql_date_list(days)})"
        )
        self._rewrite_partitions(
            other_days_df.unionByName(_select_schema_columns(rows, self.schema))
        )
        self._empty_unfilled(partitions, distinct_days(self._staged.read(), self.day))

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append `rows`, whose keys must not already exist in the table."""
        self.recover()
        # Writes with the same attempt ID share a directory for uncommitted files. Use a unique ID so that
        # this write does not also commit files left behind by a killed application.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
        }
        self._write(
            rows if clustered else self._in_ranges(rows),
            mode="append",
            **attempt_options,
        )

    def insert_missing(
        self, rows: DataFrame, days: Collection[date], sieve: DataFrame | None = None
    ) -> None:
        """Append rows with new keys, leaving existing rows unchanged. `rows` must be unique by key.

        `sieve` must contain every value that `rows` has in some column determined by the key. It
        prefilters the stored rows, so a small batch avoids shuffling all stored keys for `days`.
        """
        self.recover()
        self.append(
            rows.join(self.read_sifted(days, sieve), list(self.key), "left_anti")
        )

    def upsert(
        self,
        rows: DataFrame,
        days: Collection[date],
        only_if: str = "true",
        updates: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key. See `upsert_rows` for `only_if` and `updates`."""
        self.recover()
        if partitions := self._partitions_holding(days):
            affected_df, unaffected_df = split_by_keys(
                self._scan(partitions), rows.select(*self.key)
            )
            self._rewrite_partitions(
                unaffected_df.unionByName(
                    upsert_rows(affected_df, rows, self.key, only_if, updates or {})
                )
            )
        else:
            self.append(rows)

    def compact(self, days: Collection[date]) -> None:
        """Compact the small files left by frequent appends in the partitions containing `days`."""
        self.recover()
        if partitions := self._partitions_holding(days):
            rows = self._scan(partitions)
            self._rewrite_partitions(self._in_ranges(rows) if self.is_coarse else rows)

    def recover(self) -> None:
        """Complete any pending swap of staged partitions. Called before every modification."""
        if self._swap_due.get():
            self.replace_partitions(self._staged.read(), clustered=self.is_coarse)
            self._swap_due.set(None)

    @property
    def _partition(self) -> str:
        return self.day if self.grain == "day" else "month"

    @property
    def _order(self) -> list[str]:
        return list(dict.fromkeys([self.day, *self.key]))

    @property
    def _staged(self) -> Table:
        return Table(self.location / "_rewrite/rows", self.schema)

    @property
    def _swap_due(self) -> NumberFile:
        return NumberFile(self.location / "_rewrite/due")

    def _rewrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows` via a staging table.

        Spark swaps partitions one at a time, so a crash could lose one. Staging the rows first
        lets an interrupted swap be completed from the staged copy.
        """
        self._staged.replace(rows)
        self._swap_due.set(1)
        self.recover()

    def _empty_unfilled(
        self, partitions: Sequence[Location], populated_days: Collection[date]
    ) -> None:
        populated_partitions = self._partitions_holding(populated_days)
        for stale_partition in (
            partition
            for partition in partitions
            if partition not in populated_partitions
        ):
            _save(
                self._scan([]).drop(self._partition), stale_partition, mode="overwrite"
            )

    def _partitions_holding(self, days: Collection[date]) -> list[Location]:
        existing_names = {name for name in self.location.names() if "=" in name}
        if any(not name.startswith(f"{self._partition}=") for name in existing_names):
            raise ValueError(
                f"{self.location.path} was not written with one partition per {self.grain}"
            )
        requested_names = {
            f"{self._partition}={self.partition_of(day)}" for day in days
        }
        return [
            self.location / name for name in sorted(requested_names & existing_names)
        ]

    def _scan(self, directories: Sequence[Location]) -> DataFrame:
        rows = scan(
            self.location.spark,
            self.schema,
            [directory.path for directory in directories],
            basePath=self.location.path,
        )
        return _select_schema_columns(rows, self.schema)

    def _in_ranges(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Range-partition by day and key to balance tasks, even when data is skewed toward one day or symbol."""
        return (
            rows.repartitionByRange(tasks, *self._order)
            if tasks
            else rows.repartitionByRange(*self._order)
        )

    def _write(self, rows: DataFrame, **options: str) -> None:
        rows = _select_schema_columns(rows, self.schema)
        sort_columns = self._order
        if self.grain == "month":
            rows = rows.withColumn("month", F.trunc(self.day, "month"))
            sort_columns = ["month", *sort_columns]
        _save(
            rows.sortWithinPartitions(*sort_columns),
            self.location,
            partitionBy=self._partition,
            **options,
        )


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of atomically committed batches with increasing IDs.

    A job that runs every minute creates a large number of directories. The highest batch ID is
    therefore persisted, so recent batches can be found without a full listing.
    """

    location: Location
    schema: str
    file_format: str = "parquet"
    split_by: Sequence[str] = ()

    def numbers(self, after: int | None = None) -> list[int]:
        """Return the sorted IDs of the stored batches, optionally only those greater than `after`."""
        max_id = self._highest.get()
        if after is not None and max_id is not None and max_id - after <= _MAX_PROBES:
            return self._stored(range(after + 1, max_id + 1))
        listed_ids = (
            int(name.removeprefix("batch="))
            for name in self.location.names()
            if name.startswith("batch=")
        )
        return sorted(
            batch_id for batch_id in listed_ids if after is None or batch_id > after
        )

    def next_number(self) -> int:
        """Return the latest batch ID plus one. ID 0 is reserved for imported rows."""
        max_id = self._highest.get()
        if max_id is None or not self.folder(max_id).exists():
            max_id = max(self.numbers(), default=0)
        return max_id + 1

    def folder(self, batch_id: int) -> Location:
        return self.location / f"batch={batch_id}"

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` as batch `batch_id`, unless that batch already exists."""
        if self.folder(batch_id).exists():
            return
        # Readers skip directories that start with an underscore.
        staging_dir = self.location / f"_incoming-{uuid.uuid4().hex}"
        _save_partitioned(
            _select_schema_columns(rows, self.schema),
            staging_dir,
            self.file_format,
            self.split_by,
        )
        self._highest.set(max(batch_id, self._highest.get() or 0))
        staging_dir.move_to(self.folder(batch_id))

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read all batches, or only `batch_ids`, with the batch ID in the `batch` column."""
        paths = [
            self.folder(batch_id).path
            for batch_id in (
                self.numbers() if batch_ids is None else self._stored(batch_ids)
            )
        ]
        schema = f"{self.schema}, batch bigint"
        return scan(
            self.location.spark,
            schema,
            paths,
            self.file_format,
            basePath=self.location.path,
        )

    @property
    def _highest(self) -> NumberFile:
        return NumberFile(self.location / "_highest")

    def _stored(self, batch_ids: Collection[int]) -> list[int]:
        return [batch_id for batch_id in batch_ids if self.folder(batch_id).exists()]


@dataclass(frozen=True)
class CompactingBatchTable:
    """A batch table whose writer can compact batches into a pack, which takes the ID of its last batch.

    Packs are stored in `<table>.packs`, and batches written after pack N in `<table>.after-N`. The
    original batches are therefore never listed again, but remain available to readers that have
    already listed them. Their directory can be expired later.
    """

    first: BatchTable

    def numbers(self, after: int | None = None) -> list[int]:
        """Return the sorted IDs of packs and uncompacted batches, optionally only those greater than `after`."""
        # List the uncompacted batches first, so that a concurrent compaction cannot hide them.
        return sorted({*self._loose.numbers(after), *self._packs.numbers(after)})

    def next_number(self) -> int:
        return max(self._loose.next_number(), self._packs.next_number())

    def unpacked(self) -> int:
        """Return the number of batch IDs used since the last compaction."""
        return self.next_number() - self._packs.next_number()

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` as batch `batch_id`, unless that batch already exists or has been compacted."""
        if not self._packs.numbers(after=batch_id - 1):
            self._loose.add(batch_id, rows)

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read all batches, or only `batch_ids`. Requesting a compacted batch returns its entire pack."""
        last_pack_id = self._packs.next_number() - 1
        pack_ids = [
            pack_id
            for pack_id in self._packs.numbers(
                min(batch_ids) - 1 if batch_ids else None
            )
            if pack_id <= last_pack_id
        ]
        if batch_ids is not None:
            pack_ids = sorted(
                {
                    pack_ids[bisect_left(pack_ids, batch_id)]
                    for batch_id in batch_ids
                    if pack_ids and batch_id <= last_pack_id
                }
            )
        uncompacted_df = self._after(last_pack_id).read(batch_ids)
        return (
            uncompacted_df.unionByName(self._packs.read(pack_ids))
            if pack_ids
            else uncompacted_df
        )

    def relation(self, schema_dir: Location) -> str:
        """Return a SQL relation over all rows that also picks up new batches until the next compaction."""
        pack_ids = self._packs.numbers()
        uncompacted_dir = self._loose.location
        directories = [
            *map(self._packs.folder, pack_ids),
            *[uncompacted_dir] * uncompacted_dir.exists(),
        ]
        base_path = self.first.location.qualified()
        suffixes = ",".join(
            directory.qualified().removeprefix(base_path) for directory in directories
        )
        path_glob = re.sub(
            r"[][{}*?\\]", r"\\\g<0>", base_path
        ) + f"{{{suffixes}}}" * bool(pack_ids)
        return build_live_relation(
            schema_dir,
            self.first.schema,
            path_glob if directories else None,
            recursiveFileLookup="true",
        )

    def pack(self, apply_layout: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the batches since the last pack into a new one, using `apply_layout` to lay out the rows."""
        uncompacted_table = self._loose
        if len(batch_ids := uncompacted_table.numbers()) > 1:
            # Create the next directory up front, since views can only reference one that exists.
            (self._after(batch_ids[-1]).location / "_begun").write_text("")
            self._packs.add(
                batch_ids[-1],
                apply_layout(uncompacted_table.read(batch_ids).drop("batch")),
            )

    @property
    def _packs(self) -> BatchTable:
        return self._beside(".packs")

    @property
    def _loose(self) -> BatchTable:
        return self._after(self._packs.next_number() - 1)

    def _after(self, pack_id: int) -> BatchTable:
        return self._beside(f".after-{pack_id}") if pack_id else self.first

    def _beside(self, suffix: str) -> BatchTable:
        base_dir = self.first.location
        return replace(
            self.first,
            location=Location(base_dir.spark, base_dir.path.rstrip("/") + suffix),
        )


@dataclass(frozen=True)
class VersionStore:
    """Rotates the versions of a set of tables across two or more directories, or slots.

    The current version stays readable while the next one is written, even if that write fails.
    """

    location: Location
    copies: int = 2

    def latest(self) -> int | None:
        """Return the current version number."""
        return max(self._numbers().values(), default=None)

    def folder(self, before: int | None = None) -> Location:
        """Return the directory of the current version, or of the latest version older than `before`.

        The directory is valid until its slot is reused. It does not exist before the first write.
        """
        return self.location / (self._copy_holding(before) or "unwritten")

    @contextmanager
    def writing(self, version: int) -> Iterator[Location]:
        """Yield the directory for writing the next version or rewriting the current one. Commit on successful exit."""
        if version < (self.latest() or 0):
            raise ValueError(
                f"{self.location.path} is already beyond version {version}"
            )
        versions = self._numbers()
        target_slot = min(
            self._names,
            key=lambda slot: (versions.get(slot) != version, versions.get(slot, -1)),
        )
        self._label(target_slot).set(None)
        yield self.location / target_slot
        self._label(target_slot).set(version)

    @property
    def _names(self) -> str:
        return string.ascii_lowercase[: self.copies]

    def _label(self, slot: str) -> NumberFile:
        return NumberFile(self.location / f"{slot}.version")

    def _numbers(self) -> dict[str, int]:
        return {
            slot: version
            for slot in self._names
            if (version := self._label(slot).get()) is not None
        }

    def _copy_holding(self, before: int | None) -> str | None:
        versions = {
            slot: version
            for slot, version in self._numbers().items()
            if before is None or version < before
        }
        return max(versions, key=versions.get, default=None)


class VersionedTable:
    """A table that is rebuilt from its previous version, such as a per-symbol state table."""

    def __init__(self, location: Location, schema: str):
        self._versions = VersionStore(location)
        self._schema = schema

    def version(self) -> int | None:
        return self._versions.latest()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the latest version older than `before`."""
        return Table(self._versions.folder(before), self._schema).read()

    def write(self, version: int, rows: DataFrame) -> None:
        """Write the next version, or rewrite the current one."""
        with self._versions.writing(version) as version_dir:
            Table(version_dir, self._schema).replace(rows)
