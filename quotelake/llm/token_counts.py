"""Count greedy longest-match WordPiece tokens in linear time (Song et al., 2021).

The vocabulary is stored in a trie. On a mismatch, a node's failure link points to the node for the
suffix that remains after popping the longest matching tokens, and the node stores how many tokens
are popped. This avoids backtracking over the input and materializing the tokens.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quotelake.llm.batches import WordCache, Words, offsets, text_function
from quotelake.llm.bpe import BytePairCodec

# Split on whitespace, and treat each punctuation mark or ASCII symbol as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+")

# Trie roots for word-initial and continuation tokens, and the sentinel for a missing failure link.
_START, _CONTINUE, _STUCK = 0, 1, -1


class PieceCounter:
    """Trie-based token counter for a vocabulary of word-initial and continuation tokens."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in continuation_pieces
        }
        self._link = [_STUCK] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link_failures(terminal_nodes)
        self._counts = WordCache(self._count_unspaced)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary in which `prefix` marks continuation tokens."""
        pieces = list(pieces)
        continuation_pieces = (
            piece.removeprefix(prefix).encode()
            for piece in pieces
            if piece.startswith(prefix)
        )
        return cls(
            (piece.encode() for piece in pieces if not piece.startswith(prefix)),
            continuation_pieces,
        )

    @classmethod
    def from_byte_level_file(cls, path: str) -> "PieceCounter":
        """Load a byte-level vocabulary. Space-prefixed tokens and single bytes can start a word."""
        tokens = BytePairCodec.from_file(path).tokens.values()
        initial_pieces = (
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        )
        return cls(
            initial_pieces, (token for token in tokens if not token.startswith(b" "))
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. `texts` must not contain nulls."""
        words = Words.of(texts)
        counts = np.fromiter(
            map(self._counts.__getitem__, words.spellings()),
            np.int64,
            len(words.distinct),
        )
        return pa.array(np.diff(offsets(counts[words.codes])[words.bounds]))

    def _count_unspaced(self, segment: bytes) -> int:
        text = segment.decode(errors="replace")
        if text.isalnum():
            return self._count_word(segment)
        return sum(self._count_word(word.encode()) for word in _WORD.findall(text))

    def _count_word(self, word: bytes) -> int:
        """Count the tokens in a word. A word that cannot be tokenized counts as one unknown token."""
        children = self._children
        failure_links = self._link
        pop_counts = self._popped
        node, count = _START, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                count = count + pop_counts[node]
                node = failure_links[node]
                if node == _STUCK:
                    return 1
            node = child
        while node != _CONTINUE:
            count = count + pop_counts[node]
            node = failure_links[node]
            if node == _STUCK:
                return 1
        return count

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Build the failure links breadth-first, since a link always points to a shallower node."""
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._link[node], self._popped[node] = _CONTINUE, 1
                    continue
                fallback = self._link[parent]
                pop_count = self._popped[parent]
                while fallback != _STUCK and byte not in self._children[fallback]:
                    fallback, pop_count = (
                        self._link[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _STUCK:
                    self._link[node], self._popped[node] = (
                        self._children[fallback][byte],
                        pop_count,
                    )


def with_token_count(
    df: DataFrame, counter: PieceCounter, text_col: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each full text as column `name`, replacing it if it exists.

    Null, empty and blank texts have zero tokens. There is no limit on word length. All rows are
    preserved, including duplicates, and no shuffle is required.
    """
    return df.withColumn(
        name, text_function(df.sparkSession, counter.count, "bigint")(text_col)
    )
