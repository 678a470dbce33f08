"""Compare skew-tolerant join and ranking operators with plain Python reference implementations."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup, prefilter_by_keys
from quotelake.operators.ranking import (
    add_row_numbers,
    add_preceding_max,
    add_increasing_ids,
    flag_top_fraction,
)
from tests.builders import get_physical_plan, collect_sorted_rows, table

SCHEMA = "id int, key string, value int"


@pytest.fixture
def rows() -> list[tuple]:
    """Return rows skewed toward the key `hot`, with a few null keys and duplicate values."""
    rng = random.Random(2)
    keys = rng.choices(
        ["hot", "warm", "cold", "unknown", None], [80, 12, 2, 3, 3], k=1_000
    )
    return [
        (row_id, key, rng.randrange(row_id // 10 + 5))
        for row_id, key in enumerate(keys)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_salts_hot_keys_when_table_is_too_large_to_broadcast(
    large_scale, rows, how
):
    names = {"hot": "H", "warm": "W", "cold": "C", "unused": "U"}
    lookup_df = table(large_scale, "key string, name string", names.items())

    joined_df = lookup(
        table(large_scale, SCHEMA, rows), lookup_df, ["key"], spread_by="id", how=how
    )

    expected = [
        (*row, names.get(row[1])) for row in rows if how == "left" or row[1] in names
    ]
    assert collect_sorted_rows(joined_df, "id", "key", "value", "name") == expected
    partition_sizes_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_sizes_df, "count"))[0] < len(rows) / 3


def test_lookup_broadcasts_small_table_without_shuffle(spark, rows):
    plan = get_physical_plan(
        lookup(
            table(spark, SCHEMA, rows),
            table(spark, "key string", [("hot",)]),
            ["key"],
            spread_by="id",
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_prefilter_applies_only_when_keys_are_small_enough_to_broadcast(
    spark, large_scale, rows
):
    def collect_prefiltered_rows(session) -> list[tuple]:
        return collect_sorted_rows(
            prefilter_by_keys(
                table(session, SCHEMA, rows),
                table(session, "id int", [(3,), (3,), (None,)]),
            )
        )

    assert collect_prefiltered_rows(spark) == [rows[3]]
    assert collect_prefiltered_rows(large_scale) == rows


def test_row_numbers_are_consecutive_across_partitions(large_scale, rows):
    result_df = add_row_numbers(
        table(large_scale, SCHEMA, rows), ["value", "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    assert collect_sorted_rows(result_df, "place", "id") == [
        (row_number, row[0]) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_increasing_ids_preserve_order_and_stay_in_range(large_scale, rows):
    result_df = add_increasing_ids(
        table(large_scale, SCHEMA, rows),
        ["id"],
        "seq",
        start=50,
        tasks=4,
        stride=len(rows),
    )
    ids = [seq for _, seq in collect_sorted_rows(result_df, "id", "seq")]
    assert ids == sorted(set(ids)) and ids[0] == 50 and ids[-1] < 50 + 4 * len(rows)


def test_preceding_max_is_correct_when_key_spans_partitions(large_scale, rows):
    keyed_rows = [row for row in rows if row[1]]
    result_df = add_preceding_max(
        table(large_scale, SCHEMA, keyed_rows), "key", "id", "value", "earlier"
    )
    expected = [
        (n, max((v for m, k, v in keyed_rows if k == key and m < n), default=None))
        for n, key, _ in keyed_rows
    ]
    assert collect_sorted_rows(result_df, "id", "earlier") == expected


@pytest.mark.parametrize("share", [Fraction(1, 300), Fraction(1, 3), Fraction(1)])
def test_top_fraction_is_exact_and_breaks_ties_by_lowest_key(large_scale, rows, share):
    result_df = flag_top_fraction(
        table(large_scale, SCHEMA, rows), "value", ["id"], share, "top"
    )
    top_rows = sorted(rows, key=lambda row: (-row[2], row[0]))[
        : math.ceil(len(rows) * share)
    ]
    assert collect_sorted_rows(result_df.filter("top"), "id") == sorted(
        row[:1] for row in top_rows
    )
