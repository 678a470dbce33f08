"""Format conversations as training windows that fit a token budget.

Windows are spans of whole turns, selected using prefix sums of token counts. Each window after the
first repeats the system turn and recent history. Repeated turns are masked out of the loss, so
every assistant message is a training target exactly once.

A typical conversation is shuffled once and packed by one task. Very long conversations are numbered
in parallel and packed in sections, with the required context turns replicated to each section.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.batches import share, iter_text_slices
from quotelake.llm.chat_template import render
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import add_row_numbers
from quotelake.session import materialize, materialize_with_metrics

SYSTEM, ASSISTANT = "system", "assistant"

# Maps an array of texts to their token counts.
TokenCounter = Callable[[pa.Array], pa.Array]

WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "is_last": pa.bool_(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: `tokens` in total, with repeated history capped by `history_turns` and `history_tokens`.

    A new window always starts after every `section_turns` turns, which bounds memory use per task.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns <= self.section_turns:
            raise ValueError("the history must fit in a section")


def build_chat_windows(
    turns: DataFrame, count_tokens: TokenCounter, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Pack `turns` (`conv_id`, `turn`, `role`, `text`) into training windows, returning one row per window.

    A window's `text` starts with `repeated_turns` context turns, followed by new turns starting at
    the zero-based index `first_turn`. `is_last` marks the conversation's final window. `loss_spans`
    holds the code point ranges of the new assistant messages. `n_tokens` is the sum of
    `count_tokens` over the rendered turns. Text is never truncated: a turn that does not fit
    alongside the system turn gets a window flagged `over_budget`.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows count
    as separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Only the first turn can be the system turn. Other columns are ignored.
    """
    string_cols = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sections = _assign_sections(
        turns.select(F.col("conv_id").cast("bigint"), "turn", *string_cols), budget
    )
    sorted_turns = sections.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", *_turn_order()
    )
    pack_fn = partial(_pack_sections, share(turns.sparkSession, count_tokens), budget)
    return sorted_turns.drop("turn").mapInArrow(
        pack_fn, from_arrow_schema(WINDOW_SCHEMA)
    )


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches, kept small because each row can hold a full window."""
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `section`, flag the `final` section, and replicate turns to later sections as `context`."""
    section_size = budget.section_turns
    # Wrap the id in an array to make the join key null-safe.
    keyed_turns = turns.withColumn("conversation", F.array("conv_id"))
    lengths = keyed_turns.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations, metrics = materialize_with_metrics(
        lengths.where(F.col("length") > section_size), count=F.count("*")
    )
    default_cols = {
        "section": F.lit(0).cast("bigint"),
        "context": F.lit(False),
        "final": F.lit(True),
    }
    if not metrics["count"]:
        return turns.withColumns(default_cols)

    with_length = lookup(
        keyed_turns, long_conversations, ["conversation"], spread_by="turn", how="left"
    )
    numbered_turns = add_row_numbers(
        with_length.where("length IS NOT NULL"), ["conv_id", *_turn_order()], "number"
    )
    first_row_numbers = numbered_turns.groupBy("conversation").agg(
        F.min("number").alias("first")
    )
    with_offset = lookup(
        numbered_turns, first_row_numbers, ["conversation"], spread_by="number"
    )
    turn_index = F.col("number") - F.col("first")
    turn_section = F.floor(turn_index / section_size)
    last_section = F.floor((F.col("length") - 1) / section_size)
    max_section = F.least(
        F.floor((turn_index + budget.history_turns) / section_size), last_section
    )
    max_section = F.when(
        (turn_index == 0) & (F.col("role") == SYSTEM), last_section
    ).otherwise(max_section)
    replicated = with_offset.withColumn(
        "section", F.explode(F.sequence(turn_section, max_section))
    )
    replicated = replicated.withColumns(
        {
            "context": F.col("section") > turn_section,
            "final": F.col("section") == last_section,
        }
    )
    sectioned_turns = materialize(replicated.select(*turns.columns, *default_cols))
    return (
        with_length.where("length IS NULL")
        .select(*turns.columns)
        .withColumns(default_cols)
        .unionByName(sectioned_turns)
    )


def _render_turns(batch: pa.RecordBatch, count_tokens: TokenCounter) -> list[dict]:
    """Return each turn with its rendered `parts` and its token count in `tokens`."""
    turns = [
        turn | {"parts": render(turn["role"], turn["text"])}
        for turn in batch.to_pylist()
    ]
    texts = pa.array(["".join(turn["parts"]) for turn in turns], pa.string())
    counts = (
        count
        for chunk in iter_text_slices(texts)
        for count in count_tokens(chunk).to_pylist()
    )
    return [turn | {"tokens": count} for turn, count in zip(turns, counts, strict=True)]


def _pack_sections(
    count: Broadcast, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (turn for batch in batches for turn in _render_turns(batch, count.value))
    sections = groupby(rows, itemgetter("conv_id", "section"))
    return to_record_batches(
        (
            window
            for _, turns in sections
            for window in _pack_windows(list(turns), budget)
        ),
        WINDOW_SCHEMA,
    )


def _pack_windows(turns: list[dict], budget: WindowBudget) -> Iterator[dict]:
    """Pack one section into windows. Context turns must come first."""
    prefix_sums = [0, *accumulate(turn["tokens"] for turn in turns)]
    start = n_context = sum(turn["context"] for turn in turns)
    first_turn = turns[0]["section"] * budget.section_turns
    # The conversation's first turn is present only if the context covers all prior turns or exceeds the history limit.
    has_opening_turn = n_context == first_turn or n_context > budget.history_turns
    n_system = int(has_opening_turn and turns[0]["role"] == SYSTEM)

    while start < len(turns):
        capacity = budget.tokens - prefix_sums[n_system]
        # Avoid a system-only window: the first window also includes the next turn, if there is one.
        min_end = min(max(start, n_system) + 1, len(turns))
        history_start = max(start - budget.history_turns, n_system)
        while history_start < start and (
            prefix_sums[start] - prefix_sums[history_start] > budget.history_tokens
            or prefix_sums[min_end] - prefix_sums[history_start] > capacity
        ):
            history_start += 1
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            min_end,
        )

        turn_indices = [*range(n_system), *range(history_start, end)]
        parts = [part for i in turn_indices for part in turns[i]["parts"]]
        part_ends = list(accumulate(map(len, parts)))
        target_positions = (
            pos
            for pos, i in enumerate(turn_indices)
            if i >= start and turns[i]["role"] == ASSISTANT
        )
        n_tokens = prefix_sums[n_system] + prefix_sums[end] - prefix_sums[history_start]
        yield {
            "conv_id": turns[0]["conv_id"],
            "first_turn": first_turn + start - n_context,
            "repeated_turns": len(turn_indices) - (end - start),
            "is_last": turns[0]["final"] and end == len(turns),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            "text": "".join(parts),
            "loss_spans": [
                {"start": part_ends[3 * pos], "end": part_ends[3 * pos + 1]}
                for pos in target_positions
            ],
        }
        start = end
