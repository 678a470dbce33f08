"""Word and character n-gram input features for the toxicity network.

Both use learned embeddings and evidence features: smoothed log-count ratios of document frequency
in toxic versus clean texts (Wang and Manning, 2012). Evidence features let the network learn from
a few hundred labels where embeddings alone would need many thousands, and character n-grams
generalize to out-of-vocabulary words. All features are computed once per distinct word.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.batches import Words, offsets, concat_ranges
from quotelake.llm.recurrent import Weights

# Character n-gram lengths in bytes. Only the first order has embeddings.
_NGRAM_ORDERS = (3, 5, 7)
_NGRAM_BITS = 18
_EMBEDDING_ROWS, _EMBEDDING_WIDTH = 1 << 13, 3

# Two embeddings, a log-count ratio for the word and for each n-gram order, and a bias term.
INPUT_WIDTH = 2 * _EMBEDDING_WIDTH + 1 + len(_NGRAM_ORDERS) + 1

# Additive smoothing: a document pseudocount split proportionally between the two classes.
_SMOOTHING = 6.0

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return Words.of(
        pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in lowered], pa.string()
        )
    )


@dataclass(frozen=True)
class Spellings:
    """Hashes of distinct words and of their character n-grams, one per order and starting byte."""

    words: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Spellings":
        lengths = pc.binary_length(words.distinct).to_numpy().astype(np.int64)
        # Pad each word with eight spaces so an n-gram can be read as a uint64 without overlapping the next word.
        padded = b" " + (b" " * 8).join(words.spellings()) + b" " * 8
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[
            concat_ranges(offsets(lengths + 8)[:-1], lengths)
        ]
        ngrams = [
            (byte_windows & np.uint64(256**order - 1)) * _GOLDEN_RATIO_MULTIPLIER
            >> np.uint64(64 - _NGRAM_BITS)
            for order in _NGRAM_ORDERS
        ]
        return cls(words.hashes(), np.array(ngrams, np.int32), lengths)

    @classmethod
    def joined(cls, parts: Sequence["Spellings"]) -> "Spellings":
        return cls(
            *(
                np.hstack([getattr(part, field.name) for part in parts])
                for field in fields(cls)
            )
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each word's first n-gram."""
        return offsets(self.lengths)[:-1]

    def take(self, indices: np.ndarray) -> "Spellings":
        lengths = self.lengths[indices]
        return Spellings(
            self.words[indices],
            self.grams.take(concat_ranges(self.starts[indices], lengths), axis=1),
            lengths,
        )


@dataclass(frozen=True)
class Evidence:
    """Log-count ratios for the vocabulary words (sorted by hash) and for all n-gram hash buckets."""

    known: np.ndarray
    by_word: np.ndarray
    by_gram: np.ndarray

    @classmethod
    def gather(cls, folds: Sequence[tuple[Spellings, np.ndarray]]) -> "Evidence":
        """Compute log-count ratios from each fold's words and document frequencies, `doc_freqs[label, word]`."""
        ngram_counts = np.zeros((len(_NGRAM_ORDERS), 2, 1 << _NGRAM_BITS))
        for spellings, doc_freqs in folds:
            for counts, ngrams in zip(ngram_counts, spellings.grams):
                counts += _count_features_by_label(
                    ngrams,
                    np.repeat(doc_freqs, spellings.lengths, axis=1),
                    1 << _NGRAM_BITS,
                )
        vocab, inverse = np.unique(
            np.concatenate([spellings.words for spellings, _ in folds]),
            return_inverse=True,
        )
        word_counts = _count_features_by_label(
            inverse, np.hstack([doc_freqs for _, doc_freqs in folds]), len(vocab)
        )
        return cls(
            vocab,
            _log_ratios(word_counts),
            np.array([_log_ratios(counts) for counts in ngram_counts]),
        )

    def of(self, spellings: Spellings) -> np.ndarray:
        """Return each word's log-count ratio (0 if unknown), maximum ratio per n-gram order, and a bias term of 1."""
        features = np.ones((len(spellings.words), len(_NGRAM_ORDERS) + 2), np.float32)
        features[:, 0] = 0
        if len(self.known):
            indices = np.searchsorted(self.known[:-1], spellings.words)
            features[:, 0] = np.where(
                self.known[indices] == spellings.words, self.by_word[indices], 0
            )
        for column, (ratios, ngrams) in enumerate(
            zip(self.by_gram, spellings.grams), 1
        ):
            features[:, column] = np.maximum.reduceat(ratios[ngrams], spellings.starts)
        return features


def _count_features_by_label(
    feature_ids: np.ndarray, doc_freqs: np.ndarray, size: int
) -> np.ndarray:
    return np.array(
        [np.bincount(feature_ids, label_freqs, size) for label_freqs in doc_freqs]
    )


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = counts / class_proportions + _SMOOTHING
    return np.log(toxic / clean).astype(np.float32)


def init_embeddings() -> Weights:
    return {
        name: np.zeros((_EMBEDDING_WIDTH, _EMBEDDING_ROWS), np.float32)
        for name in ("word", "gram")
    }


def build_network_inputs(
    embeddings: Weights, spellings: Spellings, evidence: np.ndarray
) -> np.ndarray:
    """Build one row per word from its embedding, the mean embedding of its shortest n-grams, and its `evidence`."""
    word_rows, ngram_rows = _embedding_rows(spellings)
    ngram_sums = np.add.reduceat(
        embeddings["gram"].take(ngram_rows, axis=1), spellings.starts, axis=1
    )
    return np.hstack(
        [embeddings["word"].T[word_rows], (ngram_sums / spellings.lengths).T, evidence],
        dtype=np.float32,
    )


def embedding_gradients(spellings: Spellings, input_grads: np.ndarray) -> Weights:
    """Backpropagate gradients from the rows of `build_network_inputs` to the embedding tables."""
    word_grads, mean_grads = np.split(input_grads.T[: 2 * _EMBEDDING_WIDTH], 2)
    ngram_grads = np.repeat(mean_grads / spellings.lengths, spellings.lengths, axis=1)
    return {
        name: np.array([np.bincount(rows, column, _EMBEDDING_ROWS) for column in grads])
        for name, rows, grads in zip(
            ("word", "gram"), _embedding_rows(spellings), (word_grads, ngram_grads)
        )
    }


def _embedding_rows(spellings: Spellings) -> tuple[np.ndarray, np.ndarray]:
    return spellings.words.view(np.int64) & (_EMBEDDING_ROWS - 1), spellings.grams[
        0
    ] & (_EMBEDDING_ROWS - 1)
