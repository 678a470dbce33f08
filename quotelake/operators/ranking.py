"""Top-N selection and row numbering that avoid shuffling an entire group to a single task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the rest.
_ROW_BITS = 33


def get_top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark plans a limit on `row_number` as a partial limit before the shuffle, so even a heavily
    skewed key shuffles only `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return get_top_n_per_key(df, key_cols, order_by, 1, "_place").drop("_place")


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Split `df` into sorted, balanced range partitions, adding the partition ID `_block` and local index `_row`.

    Both values depend on sampled range bounds, so they are materialized before use.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        partitioned.withColumn("_id", F.monotonically_increasing_id())
    )
    return with_ids.withColumns(
        {
            "_block": F.shiftright("_id", _ROW_BITS),
            "_row": F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1),
        }
    ).drop("_id")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers according to `order_by`, sorting in parallel."""
    partitioned = _range_partition(df, order_by)
    # Offsets have one row per partition, so both the unpartitioned window and the broadcast are small.
    cumulative_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = partitioned.groupBy("_block").count()
    offsets = offsets.select(
        "_block",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
    )
    row_number = F.col("_offset") + F.col("_row") + start
    return partitioned.join(F.broadcast(offsets), "_block").select(
        *df.columns, row_number.alias(output_col)
    )


def add_increasing_ids(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    start: int,
    tasks: int,
    stride: int,
) -> DataFrame:
    """Add IDs that increase from `start` according to `order_by`, with gaps, in a single pass.

    Each of the `tasks` sorts one range partition and reserves `stride` IDs, which must be enough for all rows.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    row_id = F.spark_partition_id().cast("bigint") * stride + row_index + start
    return (
        df.repartitionByRange(tasks, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, row_id)
    )


def flag_top_fraction(
    df: DataFrame,
    score_col: str,
    key_cols: Sequence[str],
    fraction: Fraction,
    output_col: str,
) -> DataFrame:
    """Flag the exact top `fraction` of rows by `score_col`, breaking ties by ascending `key_cols`.

    An approximate percentile gives a safe lower bound for the cutoff, so only rows at or above it are sorted.
    `df` is scanned several times and should be materialized or cheap to recompute.
    """
    accuracy = 1_000
    lower_bound_expr = F.percentile_approx(
        score_col, max(1 - fraction - 2 / accuracy, 0.0), accuracy
    )
    row_count, lower_bound = df.agg(F.count("*"), lower_bound_expr).first()
    sort_key = F.struct((-F.col(score_col)).alias("_fall"), *key_cols)
    candidates = add_row_numbers(
        df.filter(F.col(score_col) >= lower_bound).select(score_col, *key_cols),
        [F.desc(score_col), *key_cols],
        "_place",
    )
    cutoff = (
        candidates.filter(F.col("_place") == math.ceil(row_count * fraction))
        .select(sort_key)
        .scalar()
    )
    return df.withColumn(output_col, F.coalesce(sort_key <= cutoff, F.lit(False)))


def add_preceding_max(
    df: DataFrame, key_col: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over each key's preceding rows by `order_col`, or null on its first row.

    A large key spans several range partitions. Each partition computes a local running maximum
    and combines it with the key's maximum from earlier partitions.
    """
    partitioned = _range_partition(df, [key_col, order_col])
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    # A partition boundary splits at most one key, so at most one row per partition is broadcast.
    prefix_maxima = (
        partitioned.groupBy(key_col, "_block")
        .agg(F.max(value_col).alias("_most"))
        .select(
            key_col,
            "_block",
            F.max("_most")
            .over(preceding_window.partitionBy(key_col).orderBy("_block"))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_max = F.max(value_col).over(
        preceding_window.partitionBy(key_col, "_block").orderBy(order_col)
    )
    joined = partitioned.join(F.broadcast(prefix_maxima), [key_col, "_block"], "left")
    return joined.select(
        *df.columns, F.greatest(local_max, F.col("_carried")).alias(output_col)
    )
