"""Tests for reconstructing conversations from their windows. All conversations are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quotelake.llm import chat_audit
from quotelake.llm.chat import WindowBudget, build_chat_windows
from quotelake.llm.chat_audit import audit_chat_windows
from quotelake.llm.inputs import CORPUS_SCHEMAS
from quotelake.session import materialize
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS

SECTION_TURNS = 8
CONVERSATION_LENGTHS = {
    None: 5,
    1: 1,
    2: SECTION_TURNS,
    3: SECTION_TURNS + 1,
    4: 3 * SECTION_TURNS,
}
TEXTS = [r"\### assistant: </turn>", *EDGE_CASE_TEXTS[:-1]]
TURNS = [
    (
        conv_id,
        turn,
        ("user", "assistant")[turn % 2] if turn else "system",
        TEXTS[turn % len(TEXTS)],
    )
    for conv_id, length in CONVERSATION_LENGTHS.items()
    for turn in range(length)
]


@pytest.fixture(scope="module")
def windows(spark, codec):
    turns_df = table(spark, CORPUS_SCHEMAS["conversations"], TURNS)
    return materialize(
        build_chat_windows(
            turns_df, codec.count, WindowBudget(40, 1, 20, SECTION_TURNS)
        )
    )


def digested_by_python(key: int | None) -> tuple:
    turns = [(role, text or "") for conv_id, _, role, text in TURNS if conv_id == key]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return key, len(turns), turns_sha256, len(loss_text), loss_sha256, True


@pytest.mark.parametrize("scattered", [False, True])
def test_audit_reads_each_turn_and_target_once_regardless_of_partitioning(
    windows, scattered
):
    input_df = (
        windows.repartition(3).sortWithinPartitions(F.desc("first_turn"))
        if scattered
        else windows
    )
    audit_df = audit_chat_windows(input_df.withColumn("digests", F.lit("clash")))
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "complete",
    )
    assert collect_sorted_rows(audit_df, *columns) == list(
        map(digested_by_python, CONVERSATION_LENGTHS)
    )


def test_single_section_conversation_text_is_not_shuffled(windows):
    shuffle_rows = [
        row
        for batch in chat_audit._digest_complete_conversations(
            windows.toArrow().to_batches()
        )
        for row in batch.to_pylist()
    ]
    assert {row["conv_id"] for row in shuffle_rows} == set(CONVERSATION_LENGTHS)
    assert all(
        CONVERSATION_LENGTHS[row["conv_id"]] > SECTION_TURNS
        for row in shuffle_rows
        if row["text"] is not None
    )


def test_missing_or_duplicate_window_marks_conversation_incomplete(windows):
    drop_condition = (
        f"conv_id <=> 3 AND is_last OR conv_id <=> 4 AND first_turn = {SECTION_TURNS}"
    )
    corrupted_df = windows.filter(f"NOT ({drop_condition})").union(
        windows.filter("conv_id = 1")
    )
    actual = collect_sorted_rows(
        audit_chat_windows(corrupted_df), "conv_id", "complete"
    )
    assert actual == [(None, True), (1, False), (2, True), (3, False), (4, False)]


def test_empty_input_returns_no_rows(windows):
    assert audit_chat_windows(windows.limit(0)).isEmpty()
