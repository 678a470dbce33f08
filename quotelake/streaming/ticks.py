"""Streaming jobs that load the quote topic directly into silver and its downstream tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.clock import MARKET_ZONE, market_date
from quotelake.functions.validation import first_failed_rule
from quotelake.operators.documents import with_quote
from quotelake.operators.kpis import update_live_tiles
from quotelake.operators.quotes import RAW_KEY, get_first_valid_quotes, get_valid_quotes
from quotelake.schemas import TOPIC_MESSAGES
from quotelake.session import cached, run_concurrently, repartition_if_small
from quotelake.sources.files import Location
from quotelake.sources.tables import BatchTable, VersionedTable
from quotelake.streaming.job import StreamJob
from quotelake.streaming.ordered import OrderedJob
from quotelake.warehouse.followers import DownstreamTable
from quotelake.warehouse.silver import SilverLayer

LIVE_TILES_SCHEMA = (
    "symbol string, current_price double, change_amount double, change_percent double, prev_close double, "
    "market_time_utc timestamp, arrival_seq bigint"
)


def _decode_to_raw(messages: DataFrame) -> DataFrame:
    """Decode messages into raw quote columns, using the message offset as the arrival sequence."""
    return with_quote(repartition_if_small(messages), "payload").withColumn(
        "arrival_seq", F.col("msg_offset")
    )


def _find_out_of_order_messages(
    messages: DataFrame, ticks: DataFrame, stored_quotes: DataFrame
) -> DataFrame:
    """Return the messages for `ticks` that already exist in `stored_quotes` with a higher offset."""
    stored_offsets = stored_quotes.selectExpr(
        "symbol", "market_timestamp_raw AS t", "arrival_seq AS taken"
    )
    late_ticks = ticks.join(stored_offsets, RAW_KEY).filter("msg_offset < taken")
    return messages.join(late_ticks, "msg_offset", "left_semi").withColumn(
        "reason", F.lit("overtaken")
    )


class SilverStream(OrderedJob):
    """Writes the first valid message per symbol and market time to silver and updates downstream tables.

    Each batch is deduplicated against the stored data for the dates it covers, so duplicates are
    dropped no matter how late they arrive and no state accumulates on the executors.
    """

    def __init__(
        self,
        root: Location,
        downstream_tables: Sequence[DownstreamTable] = (),
        zone: str = MARKET_ZONE,
    ):
        super().__init__(root, "silver")
        self.silver = SilverLayer(root, downstream_tables, "day", zone)
        self._set_aside = BatchTable(
            root / "rejected_messages", f"{TOPIC_MESSAGES}, reason string"
        )

    def process_range(self, messages: DataFrame, batch_id: int) -> None:
        reason = F.when(F.col("readable"), first_failed_rule()).otherwise("unreadable")
        validated = _decode_to_raw(messages).withColumn("reason", reason)
        # Only rejected messages still need their payload.
        with cached(
            validated.withColumn("payload", F.expr("IF(reason IS NULL, NULL, payload)"))
        ) as df:
            ticks = df.filter("reason IS NULL")
            invalid = df.filter("reason IS NOT NULL")
            # Safe to collect: the set is bounded by the number of distinct dates.
            days, min_offset = ticks.agg(
                F.collect_set(market_date("t", self.silver.zone)), F.min("msg_offset")
            ).first()
            rejected = invalid.select(*messages.columns, "reason")
            # With in-order delivery no stored quote has a higher offset, and file statistics make this check cheap.
            if not (
                later_quotes := self.silver.table.read(days).filter(
                    F.col("arrival_seq") > min_offset
                )
            ).isEmpty():
                rejected = rejected.union(
                    _find_out_of_order_messages(messages, ticks, later_quotes)
                )
            run_concurrently(
                messages.sparkSession,
                lambda: self.silver.admit(
                    get_first_valid_quotes(ticks, self.silver.zone),
                    days,
                    ticks.select("t"),
                ),
                lambda: self._set_aside.add(batch_id, rejected),
            )

    def rejected(self) -> DataFrame:
        """Return the rejected messages with their original payload and rejection `reason`.

        Besides unreadable and invalid messages, this includes `overtaken` ticks: those delivered
        after a duplicate with a higher offset had already been stored.
        """
        return self._set_aside.read().drop("batch").distinct()


class LiveTilesJob(StreamJob):
    """Maintains the latest KPI row per symbol. Late or duplicate messages never overwrite newer data."""

    def __init__(self, root: Location):
        super().__init__(root / "checkpoints/live_tiles")
        self.table = VersionedTable(root / "live_tiles", LIVE_TILES_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(
            batch_id,
            update_live_tiles(
                self.table.read(before=batch_id),
                get_valid_quotes(_decode_to_raw(batch)),
            ),
        )
