"""Tests for WordPiece token counts against a quadratic greedy matcher and the `tokenizers` library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from quotelake.llm.queries import word_piece_counts
from quotelake.llm.token_counts import PieceCounter, with_token_count
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents_table


def reference_token_counts(pieces: list[str], texts) -> list[int]:
    vocabulary = {
        piece: token_id
        for token_id, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))
    }
    tokenizer = Tokenizer(
        WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = BertPreTokenizer()
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_library_for_random_vocabularies_and_unknown_words(seed):
    rng = random.Random(seed)
    pieces = [
        rng.choice(["", "##"]) + "".join(rng.choices("abé", k=rng.randint(1, 5)))
        for _ in range(60)
    ]
    texts = [
        "".join(rng.choices("aaabbbéé ,\u00a0«", k=rng.randrange(25)))
        for _ in range(300)
    ]
    assert PieceCounter.from_word_pieces(pieces).count(
        pa.array(texts)
    ).to_pylist() == reference_token_counts(pieces, texts)


def test_worst_case_backtracking_input_is_counted_in_one_pass():
    counter = PieceCounter.from_word_pieces(["a", "##a", "##" + "a" * 20_000 + "b"])
    assert counter.count(
        pa.array(["a" * 400_000, "a" * 400_000 + "b"])
    ).to_pylist() == [400_000, 380_001]


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark):
    pieces = [
        prefix + subword
        for prefix in ("", "##")
        for subword in [*"abdefgiklmnoprstu", "ne", "ab"]
    ]
    counter = PieceCounter.from_word_pieces(pieces)
    rows = [(None, "abe"), *enumerate(EDGE_CASE_TEXTS), (99, "a"), (99, "a")]

    result_df = with_token_count(documents_table(spark, rows), counter, name="size")

    doc_ids, texts = zip(*rows)
    assert collect_sorted_rows(result_df, "doc_id", "size") == list(
        zip(doc_ids, reference_token_counts(pieces, texts))
    )
    assert with_token_count(documents_table(spark, []), counter).collect() == []


def test_job_counts_longest_matches_in_byte_level_vocabulary(
    spark, corpus_dir, sample_texts, codec
):
    tokens = set(codec.tokens.values())

    def count_pieces(word: bytes, prefix: bytes = b" ") -> int:
        count = 0
        while word:
            end = max(
                end
                for end in range(1, min(len(word), 130) + 1)
                if end == 1 or prefix + word[:end] in tokens
            )
            word, prefix, count = word[end:], b"", count + 1
        return count

    pre_tokenize = BertPreTokenizer().pre_tokenize_str
    expected = [
        (doc_id, sum(count_pieces(word.encode()) for word, _ in pre_tokenize(text)))
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted_rows(word_piece_counts(spark, corpus_dir)) == sorted(expected)
