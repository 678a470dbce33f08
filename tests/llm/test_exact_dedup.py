"""Tests for exact deduplication, comparing the tree merge of digest runs with a group-by-text reference."""

import hashlib
import random
from unittest import mock

import pyarrow as pa
import pytest

from quotelake.llm import exact_dedup
from quotelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from quotelake.llm.queries import exact_copies
from quotelake.llm.queries_sql import EXACT_DUPLICATES
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_table,
    lowercase_ascii,
    sort_rows,
    run_corpus_sql,
)

RESULT_COLUMNS = ("id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows, select_keep_id) -> list[tuple]:
    rows = [(doc_id, lowercase_ascii(text)) for doc_id, text in rows]

    def build_expected_row(doc_id, text: str) -> tuple:
        group_ids = (
            [None]
            if doc_id is None
            else [
                other_id
                for other_id, other_text in rows
                if other_text == text and other_id is not None
            ]
        )
        return (
            doc_id,
            select_keep_id(group_ids),
            len(group_ids),
            doc_id == select_keep_id(group_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    return sort_rows(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize(
    ("partitions", "fan_in", "pick"), [(1, 4, min), (7, 2, max), (10, 3, min)]
)
def test_duplicate_groups_match_reference_for_any_merge_tree(
    large_scale, partitions, fan_in, pick
):
    rng = random.Random(partitions)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + ".",
        *["Hot"] * 700,
        *(f"text {rng.randrange(700)}" for _ in range(1_400)),
    ]
    rows = [
        *enumerate(texts),
        (-(2**63), "edge"),
        (2**63 - 1, "EDGE"),
        (None, "hot"),
        (-1, "twice"),
        (-1, "twice"),
    ]

    result_df = find_exact_duplicates(
        documents_table(large_scale, rows, partitions),
        keep_largest=pick is max,
        fan_in=fan_in,
    )

    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == reference_exact_dedup(
        rows, pick
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents_table(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "A"),
            (2, "b"),
            (3, None),
            (4, ""),
            (None, "a"),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (None, "c"),
        (1, "a"),
        (2, "b"),
        (3, None),
    ]
    assert drop_exact_duplicates(documents_table(spark, [])).collect() == []


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = documents_table(spark, [(1, "one"), (2, "two"), (3, "one")])
    original_compute_signatures = exact_dedup._compute_signatures

    def force_prefix_collision(prefix_length: int):
        def compute_colliding_signatures(texts: pa.Array) -> pa.Array:
            signatures = [
                bytes(prefix_length) + signature[prefix_length:]
                for signature in original_compute_signatures(texts).to_pylist()
            ]
            return pa.array(signatures, pa.binary())

        signature_udf = exact_dedup.text_function(
            spark, compute_colliding_signatures, "binary"
        )
        return mock.patch.object(
            exact_dedup, "text_function", return_value=signature_udf
        )

    with force_prefix_collision(32):
        assert collect_sorted_rows(find_exact_duplicates(docs_df), "id", "keep_id") == [
            (1, 1),
            (2, 2),
            (3, 1),
        ]
    with force_prefix_collision(48), pytest.raises(
        RuntimeError, match="share all digests"
    ):
        find_exact_duplicates(docs_df)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        exact_copies(spark, corpus_dir), run_corpus_sql(EXACT_DUPLICATES, corpus_dir)
    )
