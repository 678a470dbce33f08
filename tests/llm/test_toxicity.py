"""Tests for the toxicity model's gradients and held-out accuracy. The insults are made-up nonsense words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.inputs import read_corpus
from quotelake.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_scorer,
    toxicity_scores,
)
from quotelake.llm.recurrent import ForwardPass, init_weights
from quotelake.llm.toxicity import (
    ConstantScorer,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from quotelake.sources.inputs import table_path
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_table,
    generate_text,
    with_clashing_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(window=48, stride=36, phases=2, steps=60)
VOCABULARY = generate_text(0, 500).split()
INSULTS = ["Zwxyqish", "zwxyqer!", "vjhchump", "(qqwhyz)"]


def generate_text_with_insults(seed: int, num_insults: int, length: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=length) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


def labels_table(spark, rows):
    return with_clashing_columns(table(spark, "doc_id bigint, toxic int", rows))


def fit_test_model(spark, partitions: int):
    rows = [
        (doc_id, generate_text_with_insults(doc_id, 3 * (doc_id % 4 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-1, 1),
        (999, 1),
    ]
    docs_df = documents_table(
        spark, [*rows, rows[0], (None, "no id"), (-1, None)], partitions
    )
    return fit_toxicity(docs_df, labels_table(spark, labels), FAST_TRAINING_CONFIG)


@pytest.fixture(scope="module")
def scorer(spark):
    return fit_test_model(spark, partitions=3)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(6, 4))
    logit_gradients = rng.normal(size=3)
    windows = rng.integers(6, size=(5, 3)), np.array([5, 1, 3])
    weight_gradients, input_gradients = ForwardPass(
        weights, inputs, *windows, training=True
    ).gradients(logit_gradients)

    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, inputs, *windows).logits @ logit_gradients
            values[index] += 1e-7
            after = ForwardPass(weights, inputs, *windows).logits @ logit_gradients
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(scorer):
    texts = [
        generate_text_with_insults(seed, seed % 2, length)
        for seed, length in enumerate([0, 3, 47, 48, 49, 200])
    ]
    unbatched_scores = [scorer(pa.array([text]))[0].as_py() for text in texts]
    assert scorer(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_scorer_generalizes_to_unseen_texts_and_spellings(scorer):
    texts = [
        generate_text_with_insults(1_000 + seed, 3 * (seed % 2)) for seed in range(200)
    ]
    assert (
        np.mean(
            (scorer(pa.array(texts)).to_numpy() >= TOXICITY_THRESHOLD)
            == np.arange(200) % 2
        )
        >= 0.98
    )
    clean_score, variant_score = scorer(
        pa.array([texts[0], f"{texts[0]} zwxyqishly vjhchumps zwxyqers"])
    ).to_pylist()
    assert variant_score > 10 * clean_score


def test_detects_toxicity_at_any_position_in_long_text(scorer):
    words = generate_text_with_insults(1, 0, 3_001).split()
    texts = [
        " ".join([*words[:position], *INSULTS, *words[position:]])
        for position in (0, 34, 46, 1_500, 3_001)
    ]
    *toxic_scores, clean_score = scorer(pa.array([*texts, " ".join(words)])).to_pylist()
    assert clean_score < TOXICITY_THRESHOLD <= min(toxic_scores)


def test_training_is_independent_of_partitioning(spark, scorer):
    texts = pa.array([generate_text_with_insults(seed, seed) for seed in range(4)])
    assert fit_test_model(spark, partitions=5)(texts) == scorer(texts)


def test_scores_edge_case_and_duplicate_rows_and_drops_only_toxic_rows(spark, scorer):
    clean_rows = [
        (None, generate_text_with_insults(1, 0)),
        *enumerate([*EDGE_CASE_TEXTS[:3], "?!"]),
        (9, VOCABULARY[0]),
        (9, VOCABULARY[0]),
    ]
    docs_df = documents_table(
        spark, [*clean_rows, (10, generate_text_with_insults(1, 4))]
    )
    filtered_df = drop_toxic(docs_df, scorer, TOXICITY_THRESHOLD)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == [
        (*row, "own score") for row in clean_rows
    ]

    scored_df = with_toxicity(
        documents_table(spark, enumerate(EDGE_CASE_TEXTS)), scorer
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert (
        scores[:3] == [0, 0, 0]
        and len(scores) == len(EDGE_CASE_TEXTS)
        and all(0 <= score <= 1 for score in scores)
    )
    assert with_toxicity(documents_table(spark, []), scorer).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_base_rate_when_a_class_has_no_words(spark, labels, share):
    docs_df = documents_table(spark, [(1, "some words"), (2, "...")])
    assert fit_toxicity(docs_df, labels_table(spark, labels)) == ConstantScorer(share)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    labels_df = labels_table(
        spark, [(doc_id, int(doc_id in held_out_ids)) for doc_id in range(40)]
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    docs_df = documents_table(
        spark, [(doc_id, generate_text_with_insults(doc_id, 0)) for doc_id in range(40)]
    )
    assert held_out_ids and train_toxicity_scorer(
        spark, docs_df, str(tmp_path)
    ) == ConstantScorer(0)


def test_job_is_accurate_on_held_out_documents(spark, samples):
    sample_dir = str(samples / "sf0.1")
    scored_df = (
        toxicity_scores(spark, sample_dir)
        .join(read_corpus(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        scored_df.groupBy("toxic").avg("predicted")
    )
    assert recall >= 0.9 and false_positive_rate <= 0.02
