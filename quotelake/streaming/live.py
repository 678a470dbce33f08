"""The live service, which runs the lake consumer and the warehouse load cycle concurrently."""

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources.files import fresh_location
from quotelake.streaming.consumer import LakeConsumer
from quotelake.warehouse.cycle import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    land_every: str = "10 seconds"
    load_every: str = "1 minute"
    retries: int = 1
    retry_after_seconds: float = 120
    failed_cycles_in_a_row: int = 5


class CycleRunner:
    """Runs a load cycle on each trigger and tracks the outcomes.

    A cycle that exhausts its retries is logged and skipped; the next cycle picks up its work. After
    too many consecutive failed cycles, `is_broken` returns True.
    """

    def __init__(self, run_cycle: Callable[[], object], schedule: Schedule):
        self.ended = self._failed_in_a_row = 0
        self.last_error: Exception | None = None
        self.stopping = threading.Event()
        self._cycle = run_cycle
        self._schedule = schedule

    def run_once(self) -> None:
        for attempt in range(self._schedule.retries + 1):
            if attempt and self.stopping.wait(self._schedule.retry_after_seconds):
                break
            try:
                self._cycle()
            except Exception as error:
                log.exception("attempt %d of the load cycle failed", attempt + 1)
                self.last_error = error
            else:
                self.last_error = None
                break
        self._failed_in_a_row = self._failed_in_a_row + 1 if self.last_error else 0
        self.ended += 1

    def is_broken(self) -> bool:
        return self._failed_in_a_row >= self._schedule.failed_cycles_in_a_row


@dataclass(frozen=True)
class Service:
    consuming: StreamingQuery
    loading: StreamingQuery
    cycles: CycleRunner

    def wait(self, num_cycles: float = float("inf")) -> None:
        """Block until `num_cycles` cycles finish. Raise if the last one failed, a query fails, or cycles keep failing."""
        while self.cycles.ended < num_cycles and not self.cycles.is_broken():
            if any(
                query.awaitTermination(0.1) for query in (self.consuming, self.loading)
            ):
                break
        if self.cycles.last_error:
            raise self.cycles.last_error


@contextmanager
def serve(
    messages: DataFrame,
    consumer: LakeConsumer,
    warehouse: Warehouse,
    read_watchlist: Callable[[], DataFrame],
    schedule: Schedule = Schedule(),
) -> Iterator[Service]:
    """Ingest the topic's backlog, then keep ingesting and loading until the context exits.

    Spark's processing-time trigger schedules the cycles: it fires immediately, never overlaps a
    running cycle, and does not catch up on intervals missed during a long cycle.
    """
    spark = messages.sparkSession
    cycle_runner = CycleRunner(
        lambda: warehouse.run_lake_cycle(consumer.lake, read_watchlist()), schedule
    )
    timer_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    load_writer = timer_df.writeStream.foreachBatch(
        lambda *_: cycle_runner.run_once()
    ).trigger(processingTime=schedule.load_every)
    consumer.drain(messages)
    with ExitStack() as stack:
        consumer_query = consumer.start(messages, schedule.land_every)
        stack.callback(consumer_query.stop)
        # The warehouse tracks its own progress, so the timer stream uses a new checkpoint on each run.
        load_query = load_writer.option(
            "checkpointLocation", fresh_location(spark).path
        ).start()
        stack.callback(load_query.stop)
        stack.callback(cycle_runner.stopping.set)
        yield Service(consumer_query, load_query, cycle_runner)
