"""Tests for circulant MinHash signatures and near-duplicate detection against a brute-force reference."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import near_dedup
from quotelake.llm.minhash import CirculantMinHash, shingle_sets
from quotelake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from quotelake.llm.queries import near_copies
from quotelake.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tests.builders import disable_broadcast_and_coalescing, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents_table,
    lowercase_ascii,
    generate_text,
    run_corpus_sql,
    split_words,
)

RESULT_COLUMNS = ("id", "n_shingles", "component_id", "kept")


def reference_near_dedup(
    texts: list[str | None], is_candidate=lambda i, j: True
) -> list[tuple]:
    tokenized = [split_words(lowercase_ascii(text)) for text in texts]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        overlap = len(a & b)
        if (
            overlap
            and 4 * overlap >= 3 * (len(a) + len(b) - overlap)
            and is_candidate(i, j)
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate variants above and below the similarity threshold, sliding windows, and texts sharing a passage."""
    rng = random.Random(seed)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    texts = [
        " ".join(
            rng.choice("xy") if rng.random() < 0.025 else word for word in base_words
        )
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(10 + i, rng.randrange(3, 30))}"
        for i in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_signature_values_are_minima_over_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=3, bits=6)
    hashes = np.arange(64, dtype=np.uint64) << np.uint64(58)
    singleton_signatures = minhash.signatures(list(hashes[:, None]))
    assert all(sorted(column) == list(range(64)) for column in singleton_signatures.T)
    successor = dict(singleton_signatures[:, :2])
    assert all(
        successor[value] == next_value
        for row in singleton_signatures
        for value, next_value in zip(row, row[1:])
    )
    assert (
        minhash.signatures([hashes[5:30]]) == singleton_signatures[5:30].min(axis=0)
    ).all()


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_a_band():
    rng = np.random.default_rng(0)
    minhash = CirculantMinHash()
    unions = [
        rng.integers(0, 2**64, 8 * size, np.uint64) for size in [1, 10, 100] * 400
    ]
    left_sets = [union[len(union) // 8 :] for union in unions]
    right_sets = [union[: -len(union) // 8] for union in unions]
    assert (
        minhash.signatures(left_sets) == minhash.signatures(right_sets)
    ).mean() == pytest.approx(0.75, abs=0.005)
    assert (
        (minhash.band_keys(left_sets) == minhash.band_keys(right_sets))
        .any(axis=1)
        .all()
    )


def build_edge_case_texts() -> list[str]:
    """Return edge cases, ending with a text and two excerpts: one exactly at the threshold and one just below."""
    words = generate_text(4, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        f"new {LONG_TEXT}",
        LONG_TEXT[: len(LONG_TEXT) // 2],
        "a b c d",
        "A\tb  c\nd",
    ]
    return [
        *texts,
        "a b c d e",
        "a " * 9,
        "a " * 5,
        "a " * 4,
        *map(" ".join, (words, words[:79], words[26:])),
    ]


ONE_BAND = CirculantMinHash(bands=1, rows=1)
CASES = {
    "odd rows": (build_edge_case_texts(), SimilarityConfig()),
    "crowded buckets in many blocks, without broadcasts": (
        generate_overlapping_texts(1),
        SimilarityConfig(block_shingles=3_000),
    ),
    "one bucket, whose members need not resemble its pivot": (
        generate_overlapping_texts(2),
        SimilarityConfig(5, 0.75, ONE_BAND, 5_000),
    ),
}


@pytest.fixture(scope="module")
def verdicts(head_start):
    def run_case(spark, case: str) -> list[tuple]:
        texts, config = CASES[case]
        session = (
            disable_broadcast_and_coalescing(spark)
            if "without broadcasts" in case
            else spark
        )
        return collect_sorted_rows(
            find_near_duplicates(documents_table(session, enumerate(texts)), config),
            *RESULT_COLUMNS,
        )

    return head_start(
        test_the_groups_are_those_of_comparing_all_pairs, "case", run_case
    )


@pytest.mark.parametrize("case", CASES)
def test_the_groups_are_those_of_comparing_all_pairs(case, verdicts):
    texts, config = CASES[case]
    # A single band has low recall, but must still find every similar pair within a bucket.
    band_keys = (
        ONE_BAND.band_keys(shingle_sets(pa.array(texts)))
        if config.minhash == ONE_BAND
        else [0] * len(texts)
    )
    assert verdicts[case].result() == reference_near_dedup(
        texts, lambda i, j: band_keys[i] == band_keys[j]
    )
    assert case != "odd rows" or [row[3] for row in verdicts[case].result()[-3:]] == [
        True,
        False,
        True,
    ]


def test_large_bucket_from_shared_passage_avoids_pairwise_comparison(spark):
    paired_texts = [
        f"{generate_text(3, 80)} {generate_text(10 + doc_id // 2, 20)} {doc_id % 2}"
        for doc_id in range(600)
    ]

    with mock.patch.object(
        near_dedup, "_block_tiles", wraps=near_dedup._block_tiles
    ) as block_tiles_spy:
        components_df = find_near_duplicates(
            documents_table(spark, enumerate(paired_texts))
        )

    assert collect_sorted_rows(components_df, "id", "component_id") == [
        (doc_id, doc_id - doc_id % 2) for doc_id in range(600)
    ]
    assert block_tiles_spy.call_args.args[0].filter("crowd > 32").isEmpty()


def test_dedup_keeps_one_row_per_component_and_all_rows_without_id_or_words(spark):
    text = generate_text(5, 50)
    docs_df = documents_table(
        spark,
        [(1, text), (1, text), (2, f"{text} more"), (None, text), (3, None), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (1,), (3,), (4,)]


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_copies(spark, corpus_dir),
        run_corpus_sql(NEAR_DUPLICATE_COMPONENTS, corpus_dir),
    )
