"""Watching the flow of messages itself: which come too late for a cursor, and when a feed goes silent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import utc_date
from quotelake.operators import arrivals
from quotelake.operators.dates import distinct_days
from quotelake.operators.documents import with_quote
from quotelake.session import (
    cached,
    materialize,
    run_concurrently,
    repartition_if_small,
)
from quotelake.sources.files import Location
from quotelake.sources.tables import BatchTable, DatePartitionedTable, VersionedTable
from quotelake.streaming.job import StreamJob
from quotelake.streaming.ordered import OrderedJob

LATE_MESSAGES_SCHEMA = "msg_offset bigint, symbol string, fetched_at bigint, high_water bigint, seconds_late bigint"
HIGH_WATER_MARKS_SCHEMA = "symbol string, high_water bigint, last_offset bigint"
# A message was `overtaken` if a higher offset of its symbol had been delivered before it.
SEEN_MESSAGES_SCHEMA = "msg_offset bigint, symbol string, fetched_at bigint, sent_date date, overtaken boolean"
# An arrival records the `batch` that brought it, and a slot the last batch that it has counted.
ARRIVALS_SCHEMA = "symbol string, sent_date date, slot bigint, msg_offset bigint, sent_at timestamp, batch bigint"
SLOTS_SCHEMA = (
    "symbol string, sent_date date, slot bigint, first_sent timestamp, last_sent timestamp, messages bigint, "
    "batch bigint"
)


class LateMessagesJob(OrderedJob):
    """Diverts messages at or behind their own symbol's high-water mark.

    A watermark could not do this: it is one mark for all symbols.
    """

    def __init__(self, root: Location):
        super().__init__(root, "late_messages")
        self._late = BatchTable(root / "late_messages", LATE_MESSAGES_SCHEMA)
        self._marks = VersionedTable(root / "high_water_marks", HIGH_WATER_MARKS_SCHEMA)
        self._seen = DatePartitionedTable(
            root / "seen_messages",
            SEEN_MESSAGES_SCHEMA,
            ["msg_offset"],
            day="sent_date",
        )

    def process_range(self, messages: DataFrame, number: int) -> None:
        decoded = with_quote(
            repartition_if_small(messages), "payload", ["fetched_at"]
        ).withColumn("sent_date", utc_date("sent_at"))
        stamped = materialize(
            decoded.select("msg_offset", "symbol", "fetched_at", "sent_date")
            .dropna()
            .distinct()
        )
        marks = self._marks.read(before=number)
        marked = arrivals.with_high_water_marks(stamped, marks)
        sieve = stamped.select("fetched_at")
        run_concurrently(
            messages.sparkSession,
            lambda: self._late.add(number, arrivals.find_late_messages(marked)),
            lambda: self._seen.insert_missing(
                marked, distinct_days(stamped, "sent_date"), sieve
            ),
            lambda: self._marks.write(
                number, arrivals.advance_high_water_marks(stamped, marks)
            ),
        )

    def read(self) -> DataFrame:
        """The late messages so far, each with the mark that it came behind."""
        return self._late.read().drop("batch")

    def overtaken(self) -> DataFrame:
        """The messages that could not be judged, being first delivered behind their symbol's last offset."""
        return (
            self._seen.read()
            .filter("overtaken")
            .select("msg_offset", "symbol", "fetched_at")
        )


class FeedSessionsJob(StreamJob):
    """Keeps each symbol's activity per time slot. A late message may close a gap and so join two sessions."""

    def __init__(self, root: Location, gap_seconds: int = 1800):
        super().__init__(root / "checkpoints/feed_sessions")
        self._arrivals = DatePartitionedTable(
            root / "feed_arrivals", ARRIVALS_SCHEMA, ["msg_offset"], day="sent_date"
        )
        self._slots = DatePartitionedTable(
            root / "feed_slots", SLOTS_SCHEMA, arrivals.SLOT_KEY, day="sent_date"
        )
        self._gap_seconds = gap_seconds

    def process(self, batch: DataFrame, number: int) -> None:
        this_batch = F.lit(number).cast("bigint")
        named = (
            with_quote(repartition_if_small(batch), "payload", [])
            .select("msg_offset", "symbol", "sent_at")
            .dropna()
        )
        with cached(
            arrivals.with_slot(named, self._gap_seconds).withColumn("batch", this_batch)
        ) as messages:
            days = distinct_days(messages, "sent_date")
            self._arrivals.insert_missing(
                messages.distinct(), days, sieve=messages.select("slot")
            )
        # Read back, since only the stored arrivals tell a new message from a redelivered one.
        activity = arrivals.aggregate_activity_slots(
            self._arrivals.read(days).filter(F.col("batch") == number)
        )
        uncounted = f"old.batch < {number}"
        self._slots.upsert(
            activity.withColumn("batch", this_batch),
            days,
            uncounted,
            arrivals.SLOT_MERGE_EXPRS,
        )

    def read(self) -> DataFrame:
        """All sessions so far, the open ones included."""
        return arrivals.sessionize(self._slots.read(), self._gap_seconds)
