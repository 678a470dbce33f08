"""Streaming ingestion of the quote topic into the lake."""

from pyspark.sql import DataFrame

from quotelake.session import repartition_if_small
from quotelake.sources.files import Location
from quotelake.sources.lake import Lake
from quotelake.streaming.job import StreamJob


class LakeConsumer(StreamJob):
    """Ingests each message into the lake at `root`. A new consumer `group` replays the topic from the beginning.

    Compaction runs every `compact_every` batches, which is hourly with the default settings.
    """

    def __init__(
        self,
        root: Location,
        group: str = "lake",
        strict: bool = False,
        compact_every: int = 360,
    ):
        super().__init__(root / f"checkpoints/{group}")
        self.lake = Lake(root, strict)
        self._compact_every = compact_every

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lake.compact(self._compact_every)
        self.lake.land(repartition_if_small(batch_df))
