"""A text writer for output with many partition directories on a mounted file system.

Without its native library, Hadoop spawns a process for every local directory, file and checksum file
it creates, then commits the directories sequentially. With one directory per symbol, this takes far
longer than writing the data.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from quotelake.session import default_settings, get_task_size_settings


def write_partitioned_lines(
    df: DataFrame, directory: Column, line: Column, output_path: str, suffix: str
) -> None:
    """Write each row's `line` to its `directory` under `output_path`, a new path that all executors must share.

    Each file is committed atomically and named after its partition ID, so a retried task overwrites only
    its own output. `output_path` must not be read until this function returns.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for dir_name, lines in groupby(rows, itemgetter(0)):
            # Readers skip files that start with an underscore.
            temp_path = Path(
                output_path, dir_name, f"_attempt-{task_context.taskAttemptId()}"
            )
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines(text + b"\n" for _, text in lines)
            temp_path.replace(
                temp_path.with_name(f"part-{task_context.partitionId():05}{suffix}")
            )
        return iter(())

    Path(output_path).mkdir(parents=True)
    sorted_df = df.select(
        directory.alias("folder"), line.cast("binary").alias("line")
    ).sortWithinPartitions("folder")
    with default_settings(df.sparkSession, get_task_size_settings(df.sparkSession)):
        sorted_df.mapInArrow(write_partition, "lines bigint").write.format("noop").mode(
            "append"
        ).save()
