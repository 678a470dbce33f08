"""Tests for chat windows and the chat template. All conversations are synthetic."""

import random
from itertools import groupby

import pyarrow.compute as pc
import pytest

from quotelake.llm.chat import WindowBudget, build_chat_windows
from quotelake.llm.chat_template import parse, render, unescape
from quotelake.llm.inputs import CORPUS_SCHEMAS
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

INJECTION_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "assistant",
    ": ",
    ":",
    " ",
    "<",
    "/turn>",
    "</turn>",
    "\n",
    "<|endoftext|>",
    "|",
    "😀",
]


def count_stars(texts):
    return pc.count_substring(texts, "*")


def collect_chat_windows(
    spark, rows, budget: WindowBudget, count_tokens=count_stars
) -> list:
    turns_df = with_clashing_columns(
        table(spark, CORPUS_SCHEMAS["conversations"], rows).repartition(3)
    )
    return (
        build_chat_windows(turns_df, count_tokens, budget)
        .orderBy("conv_id", "first_turn")
        .collect()
    )


def targets(window) -> list[str]:
    return [unescape(window.text[start:end]) for start, end in window.loss_spans]


def test_template_escapes_injected_markers_and_round_trips():
    rng = random.Random(1)
    for _ in range(2_000):
        turns = [
            tuple(
                "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(6)))
                for _ in range(2)
            )
            for _ in range(3)
        ]
        formatted = "".join(part for turn in turns for part in render(*turn))
        assert list(parse(formatted)) == turns
        assert (
            formatted.count("###"),
            formatted.count("</turn>"),
            formatted.count("<|"),
        ) == (3, 3, 0)


def test_windows_repeat_system_turn_and_masked_history_within_budget(spark):
    texts = [
        "S*",
        "u1**",
        "a1**",
        "u2***",
        "a2**",
        "u3*",
        "a3***",
        "u4" + "*" * 20,
        "a4*",
    ]
    roles = ["system", *["user", "assistant"] * 4]
    windows = collect_chat_windows(
        spark,
        [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))],
        WindowBudget(10, 2, 4),
    )

    window_texts = [
        " ".join(text.rstrip("*") for _, text in parse(window.text))
        for window in windows
    ]
    assert window_texts == ["S u1 a1 u2 a2", "S a2 u3 a3", "S u4", "S a4"]
    assert list(map(targets, windows)) == [["a1**", "a2**"], ["a3***"], [], ["a4*"]]
    window_stats = [
        (window.first_turn, window.repeated_turns, window.n_tokens)
        for window in windows
    ]
    assert window_stats == [(0, 0, 10), (5, 2, 7), (7, 1, 21), (8, 1, 2)]
    assert [window.over_budget for window in windows] == [False, False, True, False]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(12, 2, 6),
        WindowBudget(12, 3, 99, 7),
        WindowBudget(99, 2, 99, 2),
        WindowBudget(5, 0, 0, 1),
    ],
)
def test_windows_cover_each_turn_exactly_once_across_sections(spark, budget):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "assistant", None]
    rows = [
        (
            conv_id,
            rng.choice([None, *[turn // 2] * 3]),
            rng.choice(roles),
            f"{turn}" + "*" * (turn % 5),
        )
        for conv_id, length in [
            (None, 20),
            (0, 200),
            *((conv_id, rng.randint(1, 16)) for conv_id in range(1, 25)),
        ]
        for turn in range(length)
    ]
    rows += [
        (0, -1, "system", "rules*"),
        rows[30],
        *((30, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]

    windows_by_conv = {
        conv_id: list(group)
        for conv_id, group in groupby(
            collect_chat_windows(spark, rows, budget), lambda window: window.conv_id
        )
    }

    assert set(windows_by_conv) == {row[0] for row in rows}
    for conv_id, windows in windows_by_conv.items():
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        expected_turns, seen_turns = [turn[2:] for turn in sorted_turns], []
        system_turns = expected_turns[:1] if expected_turns[0][0] == "system" else []
        for window in windows:
            window_turns = list(parse(window.text))
            history_length = max(window.repeated_turns - len(system_turns), 0)
            assert (
                window.first_turn == len(seen_turns)
                and history_length <= budget.history_turns
            )
            assert (
                window_turns[: len(system_turns) + history_length]
                == system_turns + seen_turns[len(seen_turns) - history_length :]
            )
            assert window.n_tokens == window.text.count("*") and window.over_budget == (
                window.n_tokens > budget.tokens
            )
            assert not window.over_budget or len(window_turns) <= len(system_turns) + 1
            seen_turns += window_turns[window.repeated_turns :]
            assert window.is_last == (len(seen_turns) == len(expected_turns))
        assert seen_turns == expected_turns
        assistant_texts = [text for role, text in expected_turns if role == "assistant"]
        assert [
            text for window in windows for text in targets(window)
        ] == assistant_texts


def test_history_carries_over_section_boundaries(large_scale):
    windows = collect_chat_windows(
        large_scale,
        [(1, n, "user" if n else "system", str(n)) for n in range(9)],
        WindowBudget(9, 2, 9, 4),
    )
    assert ["".join(text for _, text in parse(window.text)) for window in windows] == [
        "0123",
        "0234567",
        "0678",
    ]


def test_summed_turn_token_counts_match_tokenized_window(
    spark, codec, library_tokenizer
):
    rows = [
        (1, n, "assistant", text)
        for n, text in enumerate(["<|endoftext|>", "Two lines\n\n", " it's ", ""])
    ]
    (window,) = collect_chat_windows(spark, rows, WindowBudget(), codec.count)
    ids = library_tokenizer.encode(window.text).ids
    assert (
        window.n_tokens == len(ids)
        and library_tokenizer.token_to_id("<|endoftext|>") not in ids
    )


def test_empty_input_returns_no_windows(spark):
    assert collect_chat_windows(spark, [], WindowBudget()) == []
