r"""Vectorized pre-tokenization for byte-level BPE.

Produces the same splits as this regex by comparing the classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.batches import Words, offsets, concat_ranges

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _class_by_code_point() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = _split_at_offsets(
        code_points.tobytes().decode("utf-32-le", "replace"), slice(None)
    ).cast(pa.string())
    class_masks = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.utf8_is_space(characters),
    ]
    classes = np.select(
        list(map(np.asarray, class_masks)), [_LETTER, _NUMBER, _BLANK], _OTHER
    ).astype(np.uint8)
    # Arrow treats the four ASCII separators as whitespace, but the regex does not.
    classes[0x1C:0x20] = _OTHER
    return classes


def _split_at_offsets(text: str, char_offsets: np.ndarray | slice) -> pa.Array:
    """Return the UTF-8 bytes of `text` between consecutive code point offsets."""
    encoded = np.frombuffer(text.encode() + b"\0", np.uint8)
    bounds = np.flatnonzero(encoded & 0xC0 != 0x80)[char_offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (bounds, encoded))],
    )


def pretokenize(texts: Sequence[str], unsplit: np.ndarray) -> Words:
    """Split each text into words, as bytes. Texts flagged in `unsplit` are kept as a single word."""
    joined = "".join(texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = _class_by_code_point().take(code_points)
    text_offsets = offsets(list(map(len, texts)))
    # Both masks index the position before each character, plus the position after the last.
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
    is_last_whitespace = (
        (classes == _BLANK) & is_word_boundary[1:] & ~is_text_boundary[1:]
    )
    is_word_boundary[:-1] |= is_last_whitespace
    is_word_boundary[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for lookahead, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + lookahead]]
            matches = matches[code_points[matches + lookahead] == ord(letter)]
        is_word_boundary[matches + 1], is_word_boundary[matches + len(suffix) + 1] = (
            False,
            True,
        )

    is_word_boundary[
        concat_ranges(
            text_offsets[:-1][unsplit] + 1, np.diff(text_offsets)[unsplit] - 1
        )
    ] = False
    word_offsets = np.flatnonzero(is_word_boundary)
    words = _split_at_offsets(joined, word_offsets).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )
