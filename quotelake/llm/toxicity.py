"""Score text toxicity with a small recurrent network over sliding windows of words.

A text's score is the maximum over its windows, so abuse at the end of a long page is not diluted.
A single task trains the network in NumPy on a bounded sample of the labelled texts. Scoring is a
column function that evaluates every window of every text without a shuffle.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import (
    Words,
    offsets,
    prepare_tasks,
    concat_ranges,
    iter_text_slices,
    text_function,
)
from quotelake.llm.minhash import shingle_sets
from quotelake.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from quotelake.llm.word_inputs import (
    INPUT_WIDTH,
    Evidence,
    Spellings,
    embedding_gradients,
    init_embeddings,
    build_network_inputs,
    tokenize_words,
)
from quotelake.operators.ranking import get_first_per_key
from quotelake.session import materialize_with_metrics

_WINDOW_BATCH_SIZE = 512
_WORD_BATCH_SIZE = 1 << 15
_FOLDS = 5

# Input noise and a low embedding learning rate prevent overfitting on a small sample.
_INPUT_NOISE = 0.15
_EMBEDDING_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample is capped at `sample_texts` full texts and `sample_bytes` bytes per label, and
    excludes texts larger than `sample_bytes // 16`. Windows of `window` words start every `stride`
    words. Training runs for `phases` phases, each with `steps` batches of `batch` windows. The
    first phase uses random windows; later phases use each text's current highest-scoring window.
    """

    sample_texts: int = 2_500
    sample_bytes: int = 6 << 20
    window: int = 192
    stride: int = 144
    units: int = 8
    phases: int = 4
    steps: int = 80
    batch: int = 48
    rate: float = 0.03
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("windows must leave no word out")


class _Windows(NamedTuple):
    """Sliding windows over word `codes`. Each text's last window is shifted back to keep it full length."""

    codes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def over(
        cls, codes: np.ndarray, bounds: np.ndarray, config: TrainingConfig
    ) -> "_Windows":
        sizes = np.diff(bounds)
        max_starts = np.maximum(sizes - config.window, 0)
        counts = np.where(sizes > 0, -(-max_starts // config.stride) + 1, 0)
        text_ids = np.repeat(np.arange(len(sizes)), counts)
        starts = bounds[text_ids] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * config.stride,
            max_starts[text_ids],
        )
        return cls(codes, text_ids, starts, np.minimum(sizes, config.window)[text_ids])

    def padded(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.length[window_ids]
        return (
            self.codes[
                self.start[window_ids]
                + np.minimum(np.arange(lengths.max())[:, None], lengths - 1)
            ],
            lengths,
        )

    def logits(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        logits = np.empty(len(self.text))
        length_order = np.argsort(self.length, kind="stable")
        for batch_start in range(0, len(length_order), _WINDOW_BATCH_SIZE):
            window_ids = length_order[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            logits[window_ids] = ForwardPass(
                weights, inputs, *self.padded(window_ids)
            ).logits
        return logits


@dataclass(frozen=True)
class RecurrentScorer:
    """A trained network. `prior` is the toxic class log-odds, added to correct for class-balanced batches."""

    training: TrainingConfig
    evidence: Evidence
    embeddings: Weights
    weights: Weights
    prior: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        scores = np.zeros(len(texts))
        spellings = Spellings.of(words)
        windows = _Windows.over(words.codes, words.bounds, self.training)
        inputs = build_network_inputs(
            self.embeddings, spellings, self.evidence.of(spellings)
        )
        np.maximum.at(
            scores,
            windows.text,
            sigmoid(windows.logits(self.weights, inputs) + self.prior),
        )
        return pa.array(scores)


@dataclass(frozen=True)
class ConstantScorer:
    """Fallback scorer that returns the toxic base rate when either class has no training examples."""

    share: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), self.share))


Scorer = RecurrentScorer | ConstantScorer


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Scorer:
    """Train a scorer on the documents labelled 0 or 1 in `labels_df`, ignoring other labels.

    A key with both labels is treated as toxic. The text is the only model input. If either class
    has no texts with words, the scorer always returns the fraction of toxic labels, or 0 if there
    are none. The result is deterministic regardless of input partitioning.
    """
    texts_df = docs_df.select(
        F.col(key_col).alias("id"), F.make_valid_utf8(text_col).alias("text")
    )
    targets_df = labels_df.select(
        F.col(key_col).alias("id"), F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    targets_df = (
        targets_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("id"), "id", "left_semi")
    )
    targets_df, metrics = materialize_with_metrics(targets_df, share=F.avg("label"))
    if (toxic_rate := metrics["share"] or 0.0) in (0, 1):
        return ConstantScorer(toxic_rate)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if input_batches := list(batches):
            sample = _deduplicate_sample(
                pa.Table.from_batches(input_batches).sort_by("draw")
            )
            pa.default_memory_pool().release_unused()
            if len(sample["label"].unique()) == 2:
                scorer = _fit_scorer(
                    sample, config, prior=float(np.log(toxic_rate / (1 - toxic_rate)))
                )
                yield pa.record_batch({"scorer": [pickle.dumps(scorer)]})

    prepare_tasks(docs_df.sparkSession)
    scorer_rows = (
        _sample_training_texts(texts_df, targets_df, config)
        .repartition(1)
        .mapInArrow(fit_partition, "scorer binary")
        .collect()
    )
    return (
        pickle.loads(scorer_rows[0].scorer)
        if scorer_rows
        else ConstantScorer(toxic_rate)
    )


def with_toxicity(
    df: DataFrame, scorer: Scorer, text_col: str = "text", output_col: str = "score"
) -> DataFrame:
    """Add the toxicity score (0 to 1) of each full text as `output_col`, replacing it if it exists.

    The network scores null texts and texts without words as 0. All rows are preserved, including duplicates.
    """
    return df.withColumn(
        output_col,
        text_function(df.sparkSession, scorer, "double")(F.make_valid_utf8(text_col)),
    )


def drop_toxic(
    df: DataFrame, scorer: Scorer, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored_df = with_toxicity(
        df.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")), scorer
    )
    return scored_df.filter(F.col("score") < threshold).select("doc.*")


def _sample_training_texts(
    texts_df: DataFrame, targets_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    hashed_df = targets_df.withColumn("draw", F.xxhash64("id", F.lit(config.seed)))
    clean_df, toxic_df = (
        hashed_df.filter(F.col("label") == x).orderBy("draw").limit(config.sample_texts)
        for x in (0, 1)
    )
    candidates_df = texts_df.join(
        F.broadcast(clean_df.union(toxic_df)), "id"
    ).withColumn("bytes", F.octet_length("text"))
    candidates_df = get_first_per_key(
        candidates_df.filter(F.col("bytes") <= config.sample_bytes // 16),
        ["id"],
        ["text"],
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    sample_df = candidates_df.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= config.sample_bytes
    )
    return sample_df.select("draw", "label", "text")


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Deduplicate by label and minimum shingle so benign words in repeated texts are not learned as toxic."""
    text_shingles = (
        shingles
        for chunk in iter_text_slices(sample["text"].combine_chunks())
        for shingles in shingle_sets(chunk)
    )
    rows = enumerate(zip(sample["label"].to_pylist(), text_shingles))
    index_by_key = {
        (label, shingles[0]): index
        for index, (label, shingles) in rows
        if len(shingles)
    }
    sample = sample.take(pa.array(sorted(index_by_key.values()), pa.int64()))
    word_counts = [
        np.diff(tokenize_words(chunk).bounds)
        for chunk in iter_text_slices(sample["text"].combine_chunks())
    ]
    return sample.filter(np.concatenate(word_counts) > 0)


def _document_frequencies(words: Words, labels: np.ndarray) -> np.ndarray:
    """Count the texts containing each distinct word, per label."""
    vocab_size = max(len(words.distinct), 1)
    pair_keys = (
        np.repeat(np.arange(len(labels)), np.diff(words.bounds)) * vocab_size
        + words.codes
    )
    text_ids, word_ids = np.divmod(np.unique(pair_keys), vocab_size)
    return np.array(
        [
            np.bincount(
                word_ids[labels[text_ids] == label], minlength=len(words.distinct)
            )
            for label in (0, 1)
        ],
        "f4",
    )


def _fit_scorer(
    sample: pa.Table, config: TrainingConfig, prior: float
) -> RecurrentScorer:
    """Train the network on out-of-fold evidence features to avoid target leakage."""
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    folds = [
        sample.take(np.arange(fold, len(sample), _FOLDS))
        for fold in range(min(_FOLDS, len(sample)))
    ]
    fold_words = [tokenize_words(fold["text"].combine_chunks()) for fold in folds]
    fold_labels = [fold["label"].to_numpy() for fold in folds]
    spellings, oof_evidence, evidence = _cross_fit_features(fold_words, fold_labels)
    code_offsets = offsets([len(words.distinct) for words in fold_words])
    codes = np.concatenate(
        [words.codes + int(offset) for words, offset in zip(fold_words, code_offsets)]
    )
    windows = _Windows.over(
        codes,
        offsets(np.concatenate([np.diff(words.bounds) for words in fold_words])),
        config,
    )
    embeddings, weights = _run_gradient_descent(
        windows, np.concatenate(fold_labels), spellings, oof_evidence, config
    )
    return RecurrentScorer(config, evidence, embeddings, weights, prior)


def _cross_fit_features(
    fold_words: list[Words], fold_labels: list[np.ndarray]
) -> tuple[Spellings, np.ndarray, Evidence]:
    """Return the concatenated fold vocabularies, their out-of-fold evidence, and the evidence fitted on all folds."""
    folds = [
        (Spellings.of(words), _document_frequencies(words, labels))
        for words, labels in zip(fold_words, fold_labels)
    ]
    oof_evidence = [
        Evidence.gather(folds[:i] + folds[i + 1 :]).of(spellings)
        for i, (spellings, _) in enumerate(folds)
    ]
    evidence = Evidence.gather(folds)
    return (
        Spellings.joined([spellings for spellings, _ in folds]),
        np.vstack(oof_evidence),
        evidence,
    )


def _run_gradient_descent(
    windows: _Windows,
    labels: np.ndarray,
    spellings: Spellings,
    evidence: np.ndarray,
    config: TrainingConfig,
) -> tuple[Weights, Weights]:
    rng = np.random.default_rng(config.seed)
    embeddings = init_embeddings()
    weights = init_weights(INPUT_WIDTH, config.units, rng)
    embedding_optimizer = Adam(embeddings)
    optimizer = Adam(weights)
    ids_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    bounds = offsets(np.bincount(windows.text))
    lr_schedule = np.linspace(
        config.rate, config.rate / 10, config.phases * config.steps
    )
    for phase, phase_lrs in enumerate(np.split(lr_schedule, config.phases)):
        if phase:
            word_batches = np.array_split(
                np.arange(len(evidence)), len(evidence) // _WORD_BATCH_SIZE + 1
            )
            inputs = np.vstack(
                [
                    build_network_inputs(
                        embeddings, spellings.take(word_ids), evidence[word_ids]
                    )
                    for word_ids in word_batches
                ]
            )
            logits = windows.logits(weights, inputs)
            top_window_ids = np.lexsort((-logits, windows.text))[bounds[:-1]]
        for lr in phase_lrs:
            text_ids = np.concatenate(
                [rng.choice(ids, config.batch // 2) for ids in ids_by_label]
            )
            window_ids = (
                top_window_ids[text_ids]
                if phase
                else rng.integers(bounds[text_ids], bounds[text_ids + 1])
            )
            codes, lengths = windows.padded(window_ids)
            word_ids, inverse = np.unique(codes, return_inverse=True)
            batch_spellings = spellings.take(word_ids)
            inputs = build_network_inputs(
                embeddings, batch_spellings, evidence[word_ids]
            )
            inputs[:, :-1] += rng.normal(
                0, _INPUT_NOISE, (len(word_ids), INPUT_WIDTH - 1)
            )
            forward = ForwardPass(
                weights, inputs, inverse.reshape(codes.shape), lengths, training=True
            )
            weight_grads, input_grads = forward.gradients(
                (sigmoid(forward.logits) - labels[text_ids].astype("f4"))
                / len(text_ids)
            )
            optimizer.step(weight_grads, lr)
            embedding_optimizer.step(
                embedding_gradients(batch_spellings, input_grads),
                lr * _EMBEDDING_LEARNING_RATE,
            )
    return embeddings, weights
