"""Tests for source mixing: target sizes, repetition rates and sampling."""

import math
from collections import Counter

import pytest

from quotelake.llm.mixing import MixConfig, mix_sources, plan_mix
from quotelake.llm.queries import source_mix
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents_table, sort_rows, split_words


def build_source_documents(spark, words_per_source: dict):
    """Build two-word documents that add up to the given word count for each source."""
    sources = [
        source
        for source, word_count in words_per_source.items()
        for _ in range(word_count // 2)
    ]
    return documents_table(
        spark, [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]
    )


def get_mix_targets(docs_df, config: MixConfig) -> dict:
    return dict(collect_sorted_rows(plan_mix(docs_df, config), "doc.source", "target"))


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = build_source_documents(
        spark, dict.fromkeys([None, "😀", "～", "~", "a", "Z", ""], 30)
    )
    assert get_mix_targets(docs_df, MixConfig((5, 2, 1))) == {
        "": 50,
        "Z": 20,
        "a": 10,
        "~": 50,
        "～": 20,
        "😀": 10,
        None: 50,
    }


def test_excess_target_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Splitting 1000 into 625, 250 and 125 exceeds the cap for `a`; redistributing as 646 and 323 exceeds it for `b`.
    docs_df = build_source_documents(spark, {"a": 10, "b": 90, "c": 900})
    assert get_mix_targets(docs_df, MixConfig((5, 2, 1))) == {
        "a": 30,
        "b": 270,
        "c": 700,
    }
    assert get_mix_targets(
        docs_df, MixConfig({"a": 1, "b": 1, None: 1}, most_repeats=2)
    ) == {"a": 20, "b": 180, "c": 0}


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(large_scale):
    docs_df = build_source_documents(large_scale, {"hot": 12_000, "rare": 2_000})
    config = MixConfig({"hot": 2, "rare": 1})

    mixed_df = mix_sources(docs_df, config)

    assert mixed_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        mixed_df
    )
    sampled_rows = collect_sorted_rows(mixed_df, "source", "doc_id")
    for source, num_docs, rate in (("hot", 6_000, 7 / 9), ("rare", 1_000, 7 / 3)):
        copies = Counter(row for row in sampled_rows if row[0] == source)
        assert set(copies.values()) <= {math.floor(rate), math.ceil(rate)}
        assert copies.total() == pytest.approx(
            num_docs * rate, abs=4 * math.sqrt(num_docs * (rate % 1) * (1 - rate % 1))
        )
    assert (
        collect_sorted_rows(
            mix_sources(docs_df.repartition(5), config), "source", "doc_id"
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            mix_sources(docs_df, MixConfig(config.weights, seed=1)), "source", "doc_id"
        )
        != sampled_rows
    )


def test_small_sources_with_skewed_lengths_approximate_targets_without_length_bias(
    spark,
):
    docs_df = documents_table(
        spark,
        [
            (doc_id, "word " * (doc_id % 40 + 1) ** 2, f"site {doc_id // 40:02}")
            for doc_id in range(1_200)
        ],
    )

    def collect_mix_plan(**options) -> list:
        return (
            plan_mix(docs_df, MixConfig([1], scale=0.4, **options))
            .select("doc.source", "size", "copies")
            .collect()
        )

    def compute_max_relative_error(rows: list) -> float:
        sampled_words = Counter()
        target = 0.4 * sum(row.size for row in rows) / 30
        for row in rows:
            sampled_words[row.source] += row.size * row.copies
        return max(
            abs(word_count / target - 1) for word_count in sampled_words.values()
        )

    rows = collect_mix_plan()
    assert (
        compute_max_relative_error(rows) < 0.06
        and compute_max_relative_error(collect_mix_plan(attempts=1)) > 0.3
    )
    for is_long in (False, True):
        copies = [row.copies for row in rows if (row.size > 400) == is_long]
        assert sum(copies) / len(copies) == pytest.approx(0.4, abs=0.06)


def test_plan_includes_edge_case_and_duplicate_rows(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            (50, "twice"),
            (50, "twice"),
        ]
    ]
    plan_df = plan_mix(
        documents_table(spark, [*rows, (60, " ", "wordless")]), MixConfig([1])
    )
    expected = [
        *((doc_id, len(split_words(text)), 1) for doc_id, text, _ in rows),
        (60, 0, 0),
    ]
    assert collect_sorted_rows(plan_df, "doc.doc_id", "size", "copies") == sort_rows(
        expected
    )
    assert mix_sources(documents_table(spark, []), MixConfig([1])).collect() == []


def test_rejects_invalid_config():
    for overrides in (
        {"weights": []},
        {"weights": [-1]},
        {"most_repeats": 0},
        {"attempts": 0},
    ):
        with pytest.raises(ValueError):
            MixConfig(**{"weights": [1], **overrides})


def test_job_allocates_full_word_budget_and_caps_copies_at_three(
    spark, corpus_dir, sample_texts
):
    rows = source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert sum(
        row.size / row.source_size * row.target for row in rows
    ) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
