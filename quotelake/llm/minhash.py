"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per hash value. Circulant MinHash needs only two: the first
permutes the shingles, and circular shifts of the second produce all the hash values. A shingle's
values under all shifts therefore form one contiguous slice of the second permutation.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quotelake.llm.batches import Words, offsets, concat_ranges

# Constants from the SplitMix64 generator (Steele et al., 2014).
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_SHINGLE_BATCH_SIZE = 512


def _hash_rows(columns) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row across equal-length columns."""
    state = 0
    for column in columns:
        state = (state ^ column) + _GOLDEN
        state = (state ^ state >> np.uint64(30)) * _MIX_1
    state = (state ^ state >> np.uint64(27)) * _MIX_2
    return state ^ state >> np.uint64(31)


def shingle_sets(texts: pa.Array, ngram_size: int = 5) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `ngram_size` words produces one shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text to fill out a short text's shingle and keep shingles from spanning two texts.
    starts = offsets(word_counts + ngram_size)
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()[words.codes]
    shingles = _hash_rows(
        padded[shift : shift + starts[-1]] for shift in range(ngram_size)
    )
    shingle_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of `bands` * `rows` values over a hash space of size 2 ** `bits`.

    Two sets with Jaccard similarity s share a band with probability 1 - (1 - s ** rows) ** bands.
    The defaults miss about one pair in 50,000 at s = 0.75, and one in eight million at s = 0.8.
    """

    bands: int = 40
    rows: int = 5
    bits: int = 21
    seed: int = 0

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set, holding its minimum shingle value under each shift."""
        initial_perm, shifted_perms = _permutations(
            self.bits, self.bands * self.rows, self.seed
        )
        signatures = np.full(
            (len(sets), shifted_perms.shape[1]), 1 << self.bits, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            indices = initial_perm[shingles >> np.uint64(64 - self.bits)]
            for start, end in pairwise(
                range(0, len(indices) + _SHINGLE_BATCH_SIZE, _SHINGLE_BATCH_SIZE)
            ):
                np.minimum(
                    signature,
                    shifted_perms[indices[start:end]].min(axis=0),
                    out=signature,
                )
        return signatures

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of 64-bit LSH band keys per set. The band index is hashed in to keep bands distinct."""
        bands = (
            self.signatures(sets)
            .reshape(len(sets), self.bands, self.rows)
            .astype(np.uint64)
        )
        band_indices = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), bands.shape[:2]
        )
        return _hash_rows([band_indices, *bands.transpose(2, 0, 1)]).view(np.int64)


@lru_cache(maxsize=1)
def _permutations(bits: int, shifts: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row `i` holds the second's value at `i` under every shift."""
    # Unlike NumPy's newer generators, RandomState is stable across versions, so all executors get the same values.
    rng = np.random.RandomState(seed)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(1 << bits, dtype=np.uint32)) for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: shifts - 1]]), shifts
    )
