"""Tests for byte-pair encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest

from quotelake.llm.bpe import BytePairCodec, with_decoded_text, with_token_ids
from quotelake.llm.inputs import resolve_tokenizer_file
from quotelake.llm.queries import token_round_trip
from tests.builders import get_physical_plan, collect_sorted_rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents_table

FRAGMENTS = [
    *"'''stdmveS  \n\ta1²é.\u00a0\x1c\x85\u3000😀\u0301",
    "re",
    "ll",
    "  ",
    "日本",
    "<|endoftext|>",
    "<|end",
]


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_library_for_whitespace_contractions_and_special_tokens(
    codec, library_tokenizer
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6_000)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library_tokenizer, text) for text in texts
    ]


def test_unicode_character_classes_match_library(codec, library_tokenizer):
    texts = [
        f"{chr(code_point)}'s {chr(code_point)}"
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library_tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("length", [2, 3, 255, 256, 257, 20_000])
def test_merges_and_leftmost_tie_breaking_match_library_across_word_lengths(
    codec, library_tokenizer, length
):
    texts = [char * length for char in "a-= 0"] + [
        "".join(random.Random(length).choices("thein", k=length))
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library_tokenizer, text) for text in texts
    ]


def test_decode_matches_library_for_arbitrary_ids_including_invalid_utf8(
    spark, codec, library_tokenizer
):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(256), 50_256, 50_257, 99_999], k=rng.randrange(6))
        for _ in range(500)
    ]
    tokens_df = table(
        spark,
        "n int, token_ids array<int>",
        enumerate([*id_sequences, None, [None, -1, 0]]),
    )
    expected = [
        *(
            library_tokenizer.decode(ids, skip_special_tokens=False)
            for ids in id_sequences
        ),
        "",
        "!",
    ]
    assert collect_sorted_rows(
        with_decoded_text(tokens_df, codec), "n", "text"
    ) == list(enumerate(expected))


def test_edge_case_and_duplicate_rows_round_trip_without_shuffle(
    spark, codec, library_tokenizer
):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    docs_df = documents_table(spark, rows)

    decoded_df = with_decoded_text(
        with_token_ids(docs_df, codec), codec, name="decoded"
    )

    expected = [
        (doc_id, encode_token_ids(library_tokenizer, text), text or "", "own size")
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded", "size")
        == expected
    )
    assert get_physical_plan(decoded_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")
    assert (
        with_decoded_text(
            with_token_ids(documents_table(spark, []), codec), codec
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(resolve_tokenizer_file("word_bpe_49k.json"))


def test_round_trip_job_digests_match_library(
    spark, corpus_dir, sample_texts, library_tokenizer
):
    def compute_count_and_digests(text: str) -> tuple:
        ids = encode_token_ids(library_tokenizer, text)
        return len(ids), *(
            hashlib.sha256(x).hexdigest()
            for x in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )

    expected = sorted(
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_texts.items()
    )
    assert collect_sorted_rows(token_round_trip(spark, corpus_dir)) == expected
