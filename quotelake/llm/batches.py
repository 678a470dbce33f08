"""Utilities for processing Arrow text batches within a task, in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.files import ship_package

# NumPy processing uses tens of bytes of memory per byte of text, so batches are sliced to about this size.
SLICE_BYTES = 1 << 19

_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_BATCH_BYTES)


def share(spark: SparkSession, func: Callable) -> Broadcast:
    """Broadcast a function and any model it captures. The model's size must not depend on the data.

    Each worker process deserializes the function once and reuses its caches across tasks.
    """
    prepare_tasks(spark)
    return spark.sparkContext.broadcast(_SerializedFunction(cloudpickle.dumps(func)))


class _SerializedFunction(bytes):
    """Cloudpickle payload that unpickles to a function, since plain broadcasts cannot pickle lambdas or closures."""

    def __reduce__(self):
        return cloudpickle.loads, (bytes(self),)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    split_indices = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    for start, end in zip(
        [0, *split_indices], [*split_indices, len(texts)], strict=True
    ):
        yield texts[start:end]


def text_function(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Broadcast `func` and return an Arrow UDF of type `return_type` that applies it to slices of texts."""
    broadcast_func = share(spark, func)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [broadcast_func.value(text_slice) for text_slice in iter_text_slices(texts)]
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(apply_to_texts, return_type)


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch: text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(is_word).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    def spellings(self) -> np.ndarray:
        """Return the distinct words as `bytes`."""
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.distinct),
        )


def offsets(lengths) -> np.ndarray:
    """Return the prefix sums of `lengths`: each item's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


class WordCache(dict):
    """Per-word memoization cache that is cleared when full. Words longer than `LONGEST` are not cached."""

    LONGEST = 64

    def __init__(self, function: Callable, capacity: int = 400_000):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, word):
        result = self._function(word)
        if len(word) <= self.LONGEST:
            if len(self) >= self._capacity:
                self.clear()
            self[word] = result
        return result
