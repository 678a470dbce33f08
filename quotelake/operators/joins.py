"""Helpers for joining a large DataFrame to a smaller one, which is broadcast only after a size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import materialize, materialize_with_metrics

# Session config keys and defaults: the broadcast size threshold, and the target rows per task for
# a single key when the lookup table exceeds that threshold.
BROADCAST_BYTES = ("spark.quotelake.lookup.broadcastBytes", str(32 << 20))
ROWS_PER_TASK = ("spark.quotelake.lookup.rowsPerTask", str(1_000_000))

# Maximum number of hot keys to salt. Any remaining key accounts for at most
# 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows per key needed to detect a hot key reliably enough.
_HOT_KEY_SAMPLE_ROWS = 50


def lookup(
    rows: DataFrame, table: DataFrame, on: list[str], spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` to a lookup `table` that is unique on the join key `on`, handling key skew.

    A small table is broadcast, which avoids shuffling `rows`. Otherwise hot keys are salted by
    the `spread_by` column, in proportion to their row counts. Salting scans `rows` twice, so it
    should be materialized or cheap to recompute.
    """
    table, can_broadcast = _materialize_and_check_size(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), on, how)

    tasks_per_key = F.ceil(
        F.count("*") / int(rows.sparkSession.conf.get(*ROWS_PER_TASK))
    )
    salt_counts = (
        rows.groupBy(*on)
        .agg(tasks_per_key.alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
    )
    hot_keys = F.broadcast(materialize(salt_counts.limit(_MAX_HOT_KEYS)))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_table = table.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(replicated_table.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` for a join without shuffling them, using a broadcast semi join on all columns of `keys`.

    If the distinct keys are too large to broadcast, `rows` is returned unfiltered.
    """
    distinct_keys, can_broadcast = _materialize_and_check_size(keys.distinct())
    return (
        rows.join(F.broadcast(distinct_keys), keys.columns, "left_semi")
        if can_broadcast
        else rows
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that `prefilter_by_keys` would keep and the rest, which can bypass the join."""
    distinct_keys, can_broadcast = _materialize_and_check_size(keys.distinct())
    if not can_broadcast:
        return rows, rows.limit(0)
    matched, unmatched = (
        rows.join(F.broadcast(distinct_keys), keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return matched, unmatched


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize the distinct `keys` for reuse in semi or anti joins, with a broadcast hint if small enough."""
    distinct_keys, can_broadcast = _materialize_and_check_size(keys.distinct())
    return F.broadcast(distinct_keys) if can_broadcast else distinct_keys


def find_hot_keys(rows: DataFrame, key_cols: list[str]) -> DataFrame | None:
    """Return the keys that exceed the rows-per-task limit, with a broadcast hint, or None if there are none.

    Counts are estimated from a sample, so these keys may guide partitioning but must never affect results.
    """
    rows_per_task = int(rows.sparkSession.conf.get(*ROWS_PER_TASK))
    fraction = min(_HOT_KEY_SAMPLE_ROWS / rows_per_task, 1.0)
    counts = (
        rows.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(*key_cols)
        .count()
        .filter(F.col("count") > rows_per_task * fraction)
    )
    hot_keys, metrics = materialize_with_metrics(
        counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS), keys=F.count("*")
    )
    return F.broadcast(hot_keys.drop("count")) if metrics["keys"] else None


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast."""
    table, metrics = materialize_with_metrics(
        table, bytes=F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))
    )
    return table, (metrics["bytes"] or 0) <= int(
        table.sparkSession.conf.get(*BROADCAST_BYTES)
    )
