"""Validation rules for raw quotes. A null value fails any rule that references it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule name to SQL condition, in order of reporting priority.
RULES = {
    "price": "c > 0",
    "prev_close": "pc > 0",
    "day_open": "o > 0",
    "day_range": "h >= l",
}

NULL_KEY = "null_key"


def has_quote_key() -> Column:
    """Check that the quote's key columns, symbol and market time, are both non-null."""
    return F.col("symbol").isNotNull() & F.col("t").isNotNull()


def is_valid() -> Column:
    """Check whether the quote passes every rule. The result is never null."""
    return F.expr(f"({' AND '.join(RULES.values())}) IS TRUE")


def first_failed_rule() -> Column:
    """Return `null_key` for a missing key, otherwise the first failed rule's name, or null for a valid quote."""
    failure_reason = F.when(~has_quote_key(), NULL_KEY)
    for name, condition in RULES.items():
        failure_reason = failure_reason.when(F.expr(f"({condition}) IS NOT TRUE"), name)
    return failure_reason
