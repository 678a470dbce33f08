"""Tests for SimHash fingerprints against a bit-by-bit reference, and for neighbour search against brute force."""

import random
from collections import Counter

import pytest
import xxhash

from quotelake.llm.simhash import (
    compute_fingerprints,
    find_neighbours,
    with_neighbour_count,
)
from tests.builders import get_physical_plan, collect_sorted_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_table,
    sort_rows,
    generate_text,
    split_words,
)

SPARK_SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def apart(one: int, other: int) -> int:
    return ((one ^ other) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    terms = set(split_words((text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), SPARK_SEED), min(len(term), 16))
        for term in terms
    ]
    bit_sums = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Return fingerprints clustered around a few centres, a third of them identical."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(5)))
        for _ in range(400)
    )
    return [
        *(to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks),
        *[0] * 200,
    ]


def test_fingerprints_match_reference_on_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "tie bit", "Again again " * 50 + "once"]),
        (None, "no id"),
        (0, "same id"),
    ]
    result_df = compute_fingerprints(documents_table(spark, [*rows, rows[3]]))
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    assert (
        "Python" not in get_physical_plan(result_df)
        and compute_fingerprints(documents_table(spark, [])).collect() == []
    )


def test_hamming_distance_increases_with_text_difference(spark):
    texts = [
        f"{generate_text(n, 400 - changed)} {generate_text(-n, changed)[::-1]}"
        for changed in (0, 4, 200, 400)
        for n in range(30)
    ]
    fingerprints = [
        row[1]
        for row in collect_sorted_rows(
            compute_fingerprints(documents_table(spark, enumerate(texts)))
        )
    ]
    small_edit, half_rewrite, full_rewrite = (
        sum(map(apart, fingerprints[:30], fingerprints[start:])) / 30
        for start in (30, 60, 90)
    )
    assert small_edit < 5 and 17 < half_rewrite < 26 and 29 < full_rewrite < 35


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"), [(3, 6, 512), (2, 3, 7), (5, 7, 20), (0, 1, 5)]
)
def test_finds_each_neighbour_within_radius_exactly_once(
    spark, clustered, radius, blocks, tile_size
):
    result_df = find_neighbours(
        table(spark, "fingerprint bigint", zip([*clustered, None])),
        radius,
        blocks,
        tile_size,
    )
    expected = Counter(
        (a, b)
        for a in set(clustered)
        for b in set(clustered)
        if 0 < apart(a, b) <= radius
    )
    assert (
        Counter(
            (fingerprint, neighbour)
            for fingerprint, neighbours in result_df.collect()
            for neighbour in neighbours
        )
        == expected
    )


def test_neighbour_counts_include_duplicates(large_scale, clustered):
    fingerprints_df = table(
        large_scale, "others int, fingerprint bigint", enumerate([*clustered, None])
    )
    expected = [*(sum(apart(a, b) <= 3 for b in clustered) - 1 for a in clustered), 0]
    assert collect_sorted_rows(
        with_neighbour_count(fingerprints_df), "others", "n_near"
    ) == list(enumerate(expected))
    assert with_neighbour_count(fingerprints_df.limit(0)).collect() == []
