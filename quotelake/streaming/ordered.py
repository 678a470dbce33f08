"""Base class for streaming jobs that depend on offset order when source files can arrive in any order."""

import json
import math
from abc import abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import TOPIC_MESSAGES
from quotelake.session import get_parallelism
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.tables import BatchTable
from quotelake.streaming.job import StreamJob

# Session config key for the approximate number of messages per offset range, and its per-core default.
RANGE_MESSAGES_KEY = "spark.quotelake.stream.rangeMessages"
_MESSAGES_PER_CORE = 1_000_000


class OrderedJob(StreamJob):
    """A job that processes messages in bounded, ascending offset ranges.

    Micro-batches are first buffered in an inbox table. Pending messages are then split into ranges,
    each committed separately. A backlog is fully buffered before it is split, so file order does
    not matter. A lower offset that arrives in a later delivery can no longer be processed in
    order; the job quarantines it if it would have changed a result.
    """

    def __init__(self, root: Location, name: str):
        super().__init__(root / f"checkpoints/{name}")
        self._inbox = BatchTable(root / f"inbox/{name}", TOPIC_MESSAGES)
        self._taken = NumberFile(self._inbox.location / "_taken")
        self._done = NumberFile(self._inbox.location / "_last_range")

    @abstractmethod
    def process_range(self, messages: DataFrame, range_id: int) -> None:
        """Process one offset range. Must be idempotent, since an interrupted range is replayed with the same ID."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._receive(batch_df, batch_id)
        self._catch_up()

    def drain(self, stream_df: DataFrame) -> None:
        self._start(stream_df, self._receive).awaitTermination()
        self._catch_up()

    def ranges_done(self) -> int:
        last_range_id = self._done.get()
        return 0 if last_range_id is None else last_range_id + 1

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort by offset so that reading one range can skip the Parquet pages of other ranges.
        self._inbox.add(batch_id, batch_df.sortWithinPartitions("msg_offset"))

    def _catch_up(self) -> None:
        while pending_ids := self._inbox.numbers(after=self._taken.get()):
            batch_ids, first_range_id, bounds = self._plan(pending_ids)
            messages = self._inbox.read(batch_ids).drop("batch")
            for range_id, (lower_bound, upper_bound) in enumerate(
                pairwise(bounds), first_range_id
            ):
                if range_id >= self.ranges_done():
                    self.process_range(
                        messages.filter(
                            F.col("msg_offset").between(lower_bound + 1, upper_bound)
                        ),
                        range_id,
                    )
                    self._done.set(range_id)
            self._taken.set(batch_ids[-1])

    def _plan(self, pending_ids: list[int]) -> list:
        """Return the batch IDs, first range ID and offset bounds, persisted so that a restart uses the same ranges."""
        plan_file = self._inbox.folder(pending_ids[0]) / "_ranges"
        if not plan_file.exists() or not plan_file.read_text().endswith("\n"):
            plan_file.write_text(
                json.dumps(
                    [
                        pending_ids,
                        self.ranges_done(),
                        _compute_offset_bounds(self._inbox.read(pending_ids)),
                    ]
                )
                + "\n"
            )
        return json.loads(plan_file.read_text())


def _compute_offset_bounds(messages: DataFrame) -> list[int]:
    """Return the exclusive lower bound of the first range, followed by the inclusive upper bound of each range."""
    spark = messages.sparkSession
    count, min_offset, max_offset = messages.agg(
        F.count("*"), F.min("msg_offset"), F.max("msg_offset")
    ).first()
    num_ranges = math.ceil(
        count
        / int(
            spark.conf.get(
                RANGE_MESSAGES_KEY, str(_MESSAGES_PER_CORE * get_parallelism(spark))
            )
        )
    )
    if num_ranges <= 1:
        return [min_offset - 1, max_offset] if count else []
    split_points = F.percentile_approx(
        "msg_offset", [i / num_ranges for i in range(1, num_ranges)], 100 * num_ranges
    )
    return sorted({min_offset - 1, *messages.agg(split_points).first()[0], max_offset})
