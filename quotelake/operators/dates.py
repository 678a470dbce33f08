"""Helpers for the dates a table covers. Result sizes are bounded by the date range, regardless of table size."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame


def distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the distinct non-null dates in `date_col`, in ascending order."""
    return sorted(
        row[0] for row in df.select(date_col).distinct().collect() if row[0] is not None
    )


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def to_sql_date_list(days: Iterable[date]) -> str:
    """Format dates as comma-separated SQL literals, or a single NULL if there are none."""
    return (
        ", ".join(f"DATE '{day.isoformat()}'" for day in days) or "CAST(NULL AS DATE)"
    )
