"""The load cycle: append new lake objects, advance the cursors and refresh the models if there is new data."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import MARKET_ZONE
from quotelake.sources.files import NumberFile, Location
from quotelake.sources.lake import Lake
from quotelake.sources.tables import Grain
from quotelake.warehouse.lease import exclusive
from quotelake.warehouse.loader import Load, Loader, ObjectReader
from quotelake.warehouse.models import Models

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """The last raw batch processed by each stage. All four are equal between cycles, unless a cycle failed."""

    raw: int | None
    cursors: int | None
    silver: int | None
    gold: int | None


class Warehouse:
    """Manages the raw table, load cursors and models under `root`.

    Each stage checkpoints the last raw batch it processed, so after a failure the next cycle does
    only the remaining work. Every write holds the warehouse lease to prevent concurrent changes.
    """

    def __init__(self, root: Location, grain: Grain = "month", zone: str = MARKET_ZONE):
        self.loader = Loader(root)
        self.models = Models(root, self.loader.raw, grain, zone)
        self._root = root
        self._lease = root / "lease"
        self._merged = NumberFile(root / "merged_batch")
        self._published = NumberFile(root / "published_batch")

    def adopt(self, cursors: DataFrame, raw: DataFrame) -> None:
        """Bootstrap from another warehouse's cursors and raw rows. The first cycle writes the gold tables."""
        with exclusive(self._lease):
            if self._merged.get() is not None or self.loader.raw.numbers(after=0):
                raise ValueError(f"{self._root.path} is in use already")
            self.loader.adopt(cursors, raw)
            self._merge_new_batches()

    def take(self, raw: DataFrame) -> None:
        """Append raw rows produced by another loader and refresh the models."""
        with exclusive(self._lease):
            self.loader.take(raw)
            self.loader.advance_cursors()
            self._refresh_models()

    def run_cycle(
        self,
        objects: DataFrame,
        watchlist: DataFrame,
        opener: ObjectReader | None = None,
    ) -> Load:
        """Run one cycle for all symbols. If `objects` is only a listing, `opener` reads the new objects."""
        with exclusive(self._lease):
            result = self.loader.load(objects, watchlist, opener=opener)
            self._refresh_models()
        return result

    def run_lake_cycle(self, lake: Lake, watchlist: DataFrame) -> Load | None:
        """Run one cycle over unprocessed landing batches, or over all of them if the watchlist has changed."""
        with exclusive(self._lease):
            watchlist_hash = watchlist.agg(
                F.hex(F.bit_xor(F.xxhash64("symbol")))
            ).first()[0]
            checkpoint = NumberFile(self._root / f"seen_landings/{watchlist_hash}")
            result = None
            if new_landings := lake.landings(after=checkpoint.get()):
                result = self.loader.load(lake.objects(new_landings), watchlist)
                checkpoint.set(new_landings[-1])
            self._refresh_models()
        return result

    def backfill(self, objects: DataFrame, watchlist: DataFrame) -> Load:
        """Load the objects that earlier cycles skipped and refresh the models."""
        with exclusive(self._lease):
            result = self.loader.backfill(objects, watchlist)
            # Cursor positions stay the same, but their version advances to the new batch.
            self.loader.advance_cursors()
            self._refresh_models()
        return result

    def rebuild_models(self) -> None:
        """Fully refresh all models from the raw table. If interrupted, the next cycle completes the refresh."""
        with exclusive(self._lease):
            self._rebuild_silver()
            self._refresh_models()

    def repair(self) -> DataFrame:
        """Apply and return vendor corrections, rewriting only the affected dates."""
        with exclusive(self._lease):
            self._refresh_models()
            return self.models.repair()

    def compact(self, days: Collection[date]) -> None:
        """Compact small files in the raw table and in the model partitions for `days`."""
        with exclusive(self._lease):
            self.loader.compact()
            self.models.repoint_views()
            self.models.silver.compact(days)

    def progress(self) -> Progress:
        """Return the progress of each stage. Read-only, so it is safe to call while a cycle is running."""
        last_raw_batch = max(self.loader.raw.numbers(), default=None)
        return Progress(
            last_raw_batch,
            self.loader.cursors.version(),
            self._merged.get(),
            self._published.get(),
        )

    def _refresh_models(self) -> None:
        """Bring the models up to date. Starts no Spark job if there is nothing new."""
        if self.models.silver.needs_refresh():
            self._rebuild_silver()
        self.models.silver.recover()
        self._merge_new_batches()
        if unpublished := self.loader.raw.numbers(after=self._published.get()):
            self.models.publish()
            self._published.set(unpublished[-1])
            log.info("gold covers the raw table up to batch %d", unpublished[-1])
        elif not self.models.is_published():
            self.models.publish()

    def _rebuild_silver(self) -> None:
        self._published.set(None)
        self.models.silver.refresh(self.loader.raw.read())
        self._merged.set(max(self.loader.raw.numbers(), default=None))

    def _merge_new_batches(self) -> None:
        if unmerged := self.loader.raw.numbers(after=self._merged.get()):
            self.models.silver.merge(self.loader.raw.read(unmerged))
            self._merged.set(unmerged[-1])
            log.info("silver covers the raw table up to batch %d", unmerged[-1])
