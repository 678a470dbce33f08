"""Base class for streaming jobs, with checkpointing and a processing-time or available-now trigger."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources.files import Location


class StreamJob(ABC):
    """A job that writes each micro-batch to tables and tracks its progress in `checkpoint`."""

    def __init__(self, checkpoint: Location):
        self._checkpoint = checkpoint

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since an interrupted batch is replayed with the same ID."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run a micro-batch every `trigger_interval` (e.g. `1 minute`). If omitted, process available data and stop."""
        return self._start(stream_df, self.process, trigger_interval)

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def _start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(batch_handler).option(
            "checkpointLocation", self._checkpoint.path
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
