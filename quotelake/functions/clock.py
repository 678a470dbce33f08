"""Convert epoch seconds to exchange-local times and dates, independent of the session time zone.

"Local seconds" count from 1970-01-01 00:00 in the exchange's wall-clock time. Time zone rules are
applied once to compute them; dates and tick sort keys are then derived arithmetically.
"""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "America/New_York"

SECONDS_PER_DAY = 86_400
# Enough bits for three days of seconds: one day plus any UTC offset in either direction.
_OFFSET_BITS = 18


def to_local_seconds(epoch_seconds: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert epoch seconds to local seconds in the exchange's time zone."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )


def local_seconds_to_timestamp(local_seconds: Column) -> Column:
    """Convert local seconds to a timestamp without time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + local_seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def local_seconds_to_date(local_seconds: Column) -> Column:
    """Convert local seconds to a date."""
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def market_date(epoch_seconds: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert epoch seconds to the exchange's calendar date."""
    return local_seconds_to_date(to_local_seconds(epoch_seconds, zone))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return local_seconds_to_date(F.unix_seconds(timestamp))


def utc_midnight(day: date) -> Column:
    """Return the timestamp of 00:00 UTC on `day`."""
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def tick_sort_key(local_seconds: Column, epoch_seconds: Column) -> Column:
    """Build an integer key that sorts ticks by local time, then by epoch time.

    The two orderings differ only in the repeated hour when daylight saving time ends. An integer
    key, unlike a struct, lets `min_by` and `max_by` run as hash aggregates without a sort.
    """
    return F.shiftleft(local_seconds, _OFFSET_BITS) + (
        epoch_seconds - local_seconds + SECONDS_PER_DAY
    )


def tick_sort_key_to_timestamp(sort_key: Column | str) -> Column:
    """Decode the local timestamp from a `tick_sort_key` value."""
    return local_seconds_to_timestamp(F.shiftright(sort_key, _OFFSET_BITS))


def fetch_sort_key(
    fetched_at: Column | str, market_time: Column | str, trade_date: Column | str
) -> Column:
    """Build an integer key that sorts a trade date's quotes by fetch time (nulls first), then by market time."""
    offset_seconds = (
        F.unix_seconds(market_time)
        - (F.unix_date(trade_date).cast("bigint") - 1) * SECONDS_PER_DAY
    )
    return (
        F.shiftleft(F.coalesce(F.unix_seconds(fetched_at), F.lit(-1)), _OFFSET_BITS)
        + offset_seconds
    )
