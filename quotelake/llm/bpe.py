"""Byte-level byte-pair encoding (BPE) and decoding (Sennrich et al., 2016; Radford et al., 2019).

Texts are pre-tokenized into words. Merges are applied to each distinct word using a contiguous
array of ranks, vectorized across words of the same length. Encoding and decoding are both scalar
UDFs: they require no shuffle and leave all other columns in the JVM.
"""

import heapq
import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import offsets, concat_ranges, share, text_function
from quotelake.llm.pretokens import pretokenize

# Scanning for the minimum rank is quadratic in word length, so words longer than this many bytes use a heap.
_SHORT_WORD_LENGTH = 256

# Sentinel rank for a pair with no merge rule: the -1 from a failed lookup, cast to uint32.
_NO_MERGE = np.iinfo(np.uint32).max


def _byte_by_character() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


class BytePairCodec:
    """BPE tokenizer built from an id-to-bytes vocabulary, merge pairs in rank order, and special tokens."""

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: Mapping[str, int],
    ):
        self.tokens = dict(tokens)
        token_to_id = {token: token_id for token_id, token in tokens.items()}
        id_to_bytes = self.tokens | {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        # The first id past the vocabulary is padding: it decodes to empty bytes and never merges.
        self._blank = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._blank + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._packed_pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [token_to_id[tokens[left] + tokens[right]] for left, right in merges],
            np.int32,
        )
        self._special = dict(special_tokens)
        longest_first = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({longest_first or '(?!)'})")

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a `tokenizers` JSON file. Raise ValueError unless it is a plain byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(model.get, options),
        ]
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        tokenizer_type = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        char_to_byte = _byte_by_character()
        vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_id: bytes(map(char_to_byte.__getitem__, token))
                for token, token_id in vocabulary.items()
            },
            [(vocabulary[left], vocabulary[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. `texts` must not contain nulls."""
        split_texts = [self._special_pattern.split(text) for text in texts.to_pylist()]
        segments = [segment for parts in split_texts for segment in parts]
        words = pretokenize(
            segments,
            unsplit=np.array(
                [i % 2 for parts in split_texts for i in range(len(parts))], bool
            ),
        )
        ids, starts, counts = self._encode_words(words.distinct)
        counts = counts[words.codes]
        text_offsets = offsets(counts)[
            words.bounds[offsets(list(map(len, split_texts)))]
        ]
        return pa.ListArray.from_arrays(
            text_offsets, ids[concat_ranges(starts[words.codes], counts)]
        )

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        """Like `encode`, but raise ValueError if the ids do not round-trip to the original texts."""
        ids = self.encode(texts)
        if not self.decode(ids).equals(texts.cast(pa.string())):
            raise ValueError("the tokenizer does not give a text back as it was")
        return ids

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. `texts` must not contain nulls."""
        return pc.list_value_length(self.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(self._blank).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < self._blank), ids, self._blank)
        )
        text_offsets = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, token_bytes), pa.scalar(b"")
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id array with each word's start offset and token count. Merges are written in place."""
        lengths = pc.binary_length(words).to_numpy()
        ids = self._byte_ids[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        starts = offsets(lengths)[:-1]
        counts = lengths.copy()
        is_ordinary = np.ones(len(words), bool)
        for i in np.flatnonzero(
            pc.is_in(words, pa.array(list(self._special), words.type))
        ):
            ids[starts[i]], counts[i], is_ordinary[i] = (
                self._special[words[i].as_py().decode()],
                1,
                False,
            )
        for i in np.flatnonzero(is_ordinary & (lengths > _SHORT_WORD_LENGTH)):
            tokens = self._merge_long(ids[starts[i] :][: lengths[i]].tolist())
            ids[starts[i] :][: len(tokens)], counts[i] = tokens, len(tokens)
        for indices, tokens in self._merge_short(
            ids, starts, lengths * (is_ordinary & (lengths <= _SHORT_WORD_LENGTH))
        ):
            ids[starts[indices, None] + np.arange(tokens.shape[1])], counts[indices] = (
                tokens,
                tokens.shape[1],
            )
        return ids, starts, counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._packed_pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Apply vectorized merges, yielding word indices and token ids once no more merges apply.

        Each row holds one word's tokens, padded at both ends, and the rank of each adjacent pair.
        Each iteration merges the lowest-ranked pair in every row and recomputes the two adjacent
        ranks. The rows are then one token shorter, and words of that initial length join the batch.
        """
        max_length = lengths.max(initial=0)
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            new_tokens = np.full((len(new_indices), length + 2), self._blank, np.int32)
            new_tokens[:, 1:-1] = ids[starts[new_indices, None] + np.arange(length)]
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge, 1:-1]

            keep_mask = can_merge[:, None] & (np.arange(length + 2) != pos[:, None])
            tokens = tokens[keep_mask].reshape(-1, length + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, length)
            word_indices = word_indices[can_merge]
            pos = pos[can_merge]
            merged_ids = self._merged[min_ranks[can_merge]]
            rows = np.arange(len(pos))
            tokens[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._rank(tokens[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._rank(merged_ids, tokens[rows, pos + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long word in the same order as `_merge_short`, using a linked list and a min-heap of pair ranks."""
        tokens: list[int | None] = [None, *ids, None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            return self._ranks.get((tokens[pos], tokens[next_pos[pos]]), _NO_MERGE)

        heap = sorted((get_pair_rank(pos), pos) for pos in range(1, len(ids) + 1))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        return [token for token in tokens if token is not None]


def with_token_ids(
    docs: DataFrame,
    codec: BytePairCodec,
    text: str = "text",
    name: str = "token_ids",
    verify: bool = False,
) -> DataFrame:
    """Add or replace column `name` with the token ids of each full text. `verify` enables a round-trip check.

    Null or empty text produces an empty array, and invalid UTF-8 is read as U+FFFD. Special tokens
    in the text are recognized, but none are inserted. All rows are preserved, including duplicates.
    """
    encode_fn = codec.encode_verified if verify else codec.encode
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each Python UDF that reads the ids.
    encode_udf = text_function(
        docs.sparkSession, encode_fn, "array<int>"
    ).asNondeterministic()
    return docs.withColumn(name, encode_udf(F.make_valid_utf8(text)))


def with_decoded_text(
    docs: DataFrame, codec: BytePairCodec, ids: str = "token_ids", name: str = "text"
) -> DataFrame:
    """Decode token ids into column `name`, including special tokens. A null list decodes to an empty string."""
    broadcast_decoder = share(docs.sparkSession, codec.decode)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_decoder.value(id_lists)

    return docs.withColumn(name, F.arrow_udf(decode, "string")(ids))
