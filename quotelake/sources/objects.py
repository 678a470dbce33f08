"""A bucket with one file per quote. Listing and file I/O run on the executors through PyArrow.

Spark's built-in file sources would collect the full listing on the driver, skip empty files and
dotfiles, and open files before a cursor can filter them out.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from posixpath import dirname
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.session import materialize, materialize_with_metrics, get_parallelism
from quotelake.sources.files import Location, ship_package, task_file_system

_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LISTING_SCHEMA = pa.schema(
    {
        "folder": "string",
        "object_key": "string",
        "modified_at": _UTC_TIMESTAMP_TYPE,
        "body_bytes": "int64",
    }
)
_SYMBOLS_PER_TASK = 100
_FILES_PER_TASK = 10_000
_ROWS_PER_BATCH = 1_000

# Some key segments cannot be file names: empty, `.` or `..`, too long, or colliding with a sibling
# directory. These are percent-encoded, given an escape prefix, and split into nested directories if too long.
_ESCAPED, _CONTINUED = "%%", "%+/"
_MAX_NAME_LENGTH = 200


class Bucket:
    """An object store rooted at `location` that maps each key to a file path."""

    def __init__(self, location: Location):
        ship_package(location.spark)
        self._files = _BucketTaskIO(location.qualified())

    def write(self, objects_df: DataFrame) -> None:
        """Write each object's `body` unchanged. A key with a trailing slash only creates a directory."""
        repartitioned_df = _repartition_for_io(
            objects_df.select("object_key", "body"), _FILES_PER_TASK
        )
        for step in (self._files.make_folders, self._files.write):
            repartitioned_df.mapInArrow(step, "objects bigint").write.format(
                "noop"
            ).mode("append").save()

    def listing(self, watchlist_df: DataFrame) -> DataFrame:
        """List the objects under the `<symbol>/` prefix of each watchlist symbol, with that symbol as `folder`.

        No other prefix is listed, and no file is opened.
        """
        symbols_df = _repartition_for_io(
            watchlist_df.select("symbol"), _SYMBOLS_PER_TASK
        )
        return materialize(
            symbols_df.mapInArrow(self._files.list, from_arrow_schema(_LISTING_SCHEMA))
        )

    def with_body(self, df: DataFrame) -> DataFrame:
        """Read each object into a `body` column, repartitioning first to spread skewed symbols across tasks."""
        return _repartition_for_io(df, _FILES_PER_TASK).mapInArrow(
            self._files.read, f"{df.schema.toDDL()}, body string"
        )


def _repartition_for_io(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition by row count. Storage requests dominate the cost, which Spark cannot estimate from data size."""
    materialized_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    return materialized_df.repartition(
        max(get_parallelism(df.sparkSession), metrics["count"] // rows_per_task)
    )


def _encode_key_segment(segment: str, escape: bool = False) -> str:
    is_invalid_name = (
        segment in ("", ".", "..")
        or "\0" in segment
        or len(segment.encode()) > _MAX_NAME_LENGTH
    )
    if not (
        escape
        or is_invalid_name
        or segment.startswith(_ESCAPED)
        or f"{segment}/".endswith(_CONTINUED)
    ):
        return segment
    return _CONTINUED.join(
        re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", _ESCAPED + quote(segment))
    )


def _decode_object_key(relative_path: str) -> str:
    names = relative_path.replace(_CONTINUED, "").split("/")
    return "/".join(
        unquote(name.removeprefix(_ESCAPED)) if name.startswith(_ESCAPED) else name
        for name in names
    )


def _values(batches: Iterable[pa.RecordBatch], column: str) -> Iterator:
    return (value for batch in batches for value in batch[column].to_pylist())


@dataclass(frozen=True)
class _BucketTaskIO:
    """Executor-side bucket I/O. Every operation is idempotent."""

    root: str

    def _path(self, key: str, beside_folder: bool = False) -> str:
        *parents, name = key.split("/")
        return "/".join(
            [
                task_file_system(self.root)[1],
                *map(_encode_key_segment, parents),
                _encode_key_segment(name, beside_folder),
            ]
        )

    def _open(self, key: str, opener):
        try:
            return opener(self._path(key), compression=None)
        except OSError:
            if (
                task_file_system(self.root)[0].get_file_info(self._path(key)).type
                != FileType.Directory
            ):
                raise
            return opener(self._path(key, beside_folder=True), compression=None)

    def make_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for directory in {
            dirname(self._path(key)) for key in _values(batches, "object_key")
        }:
            task_file_system(self.root)[0].create_dir(directory)
        return iter(())

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = task_file_system(self.root)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["object_key"].endswith("/"):
                with self._open(row["object_key"], fs.open_output_stream) as file:
                    file.write(row["body"].encode())
        return iter(())

    def list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for symbol in _values(batches, "symbol")
            for entry in self._under(symbol)
        )
        while rows := [*islice(entries, _ROWS_PER_BATCH)]:
            yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)

    def _under(self, symbol: str) -> Iterator[dict]:
        fs, root = task_file_system(self.root)
        if fs.get_file_info(self._path(symbol)).type != FileType.Directory:
            return
        for file_info in fs.get_file_info(
            FileSelector(self._path(symbol), recursive=True)
        ):
            if file_info.is_file:
                key = _decode_object_key(file_info.path[len(root) + 1 :])
                yield {
                    "folder": symbol,
                    "object_key": key,
                    "modified_at": file_info.mtime,
                    "body_bytes": file_info.size,
                }

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_body(key: str) -> str:
            with self._open(
                key, task_file_system(self.root)[0].open_input_stream
            ) as file:
                return file.read().decode(errors="replace")

        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(offset, _ROWS_PER_BATCH)
                yield chunk.append_column(
                    "body",
                    pa.array(
                        map(read_body, _values([chunk], "object_key")), pa.string()
                    ),
                )
