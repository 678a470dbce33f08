"""Path and file utilities for any file system that Spark supports."""

import io
import re
import threading
import uuid
import zipfile
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from quotelake.session import get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A file or directory path, used for listings and small marker files. Spark reads and writes the data itself."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in listings."""
        return self._file_system.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the location is in a remote store."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def modification_times(self) -> dict[str, float]:
        """Return each directory entry's modification time in epoch seconds, according to the file system's clock."""
        statuses = self._file_system.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


class UniqueFile:
    """A new, empty file with a unique name. This is the only file type that supports deletion."""

    def __init__(self, folder: Location):
        self.name = uuid.uuid4().hex
        self._file = folder / self.name
        self.touch()

    def touch(self) -> None:
        self._file.write_text("")

    def remove(self) -> None:
        self._file._file_system.delete(self._file._path, False)


@dataclass(frozen=True)
class NumberFile:
    """An integer persisted in a small file. A missing or partially written file reads as None."""

    file: Location

    def get(self) -> int | None:
        text = self.file.read_text() if self.file.exists() else ""
        return int(text) if re.fullmatch(r"-?[0-9]+\n", text) else None

    def set(self, number: int | None) -> None:
        self.file.write_text("" if number is None else f"{number}\n")


def fresh_location(spark: SparkSession) -> Location:
    """Return a unique, unused path under the shared checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)) / f"quotelake-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so tasks can import it even where it is not installed.

    A package imported from an archive is skipped, as it was already distributed with `--py-files`.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        archive = fresh_location(spark) / f"{_PACKAGE_DIR.name}-tasks.zip"
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        archive.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(quote(archive.qualified(), "/:@"))
        _shipped_contexts.add(spark.sparkContext)


@lru_cache(maxsize=64)
def task_file_system(qualified: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path, for use in tasks, which have no JVM access."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", qualified), "/:@"))
