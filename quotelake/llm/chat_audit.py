"""Reconstruct conversations from training windows to verify that no turn or target was lost or duplicated.

Conversations whose windows are contiguous and ordered are hashed map-side. In the output of
`build_chat_windows`, that covers all but very long conversations. Only the remaining windows are shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.batches import prepare_tasks
from quotelake.llm.chat import WINDOW_SCHEMA, to_record_batches
from quotelake.llm.chat_template import parse, unescape

_DIGESTS_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "complete": pa.bool_(),
    }
)
_INPUT_COLUMNS = (
    "conv_id",
    "first_turn",
    "repeated_turns",
    "is_last",
    "text",
    "loss_spans",
)
_DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), "digests": _DIGESTS_TYPE})
_DIGEST_OR_WINDOW_SCHEMA = pa.schema(
    [*map(WINDOW_SCHEMA.field, _INPUT_COLUMNS), _DIGEST_SCHEMA.field("digests")]
)

# Maximum windows a task buffers per conversation. Affects only execution, not results.
_MAX_BUFFERED_WINDOWS = 1024


def audit_chat_windows(windows: DataFrame) -> DataFrame:
    """Return one audit row per conversation. `windows` may be in any order.

    `n_turns` and `turns_sha256` cover each turn once, serialized as role, newline, text and newline.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. `formatted_chars` and
    `n_windows` measure the output size. If a window is missing or duplicated, `complete` is false
    and the conversation's other values are undefined. Windows with a null `conv_id` form one
    conversation, empty input returns no rows, and other columns are ignored.

    SHA-256 is sequential, so each conversation's windows stream through a single task, one batch at a time.
    """
    prepare_tasks(windows.sparkSession)
    partial_results = windows.select(*_INPUT_COLUMNS).mapInArrow(
        _digest_complete_conversations, from_arrow_schema(_DIGEST_OR_WINDOW_SCHEMA)
    )
    sorted_results = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("first_turn")
    )
    digests = sorted_results.mapInArrow(
        _digest_remaining_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    ).select("conv_id", "digests.*")
    return digests.withColumns(
        {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace consecutive windows that form a complete conversation with its digests; pass the rest through."""

    def generate_rows() -> Iterator[dict]:
        for conv_id, windows in _group_by_conversation(batches):
            while buffer := list(islice(windows, _MAX_BUFFERED_WINDOWS)):
                if (
                    buffer[0]["first_turn"] == 0
                    and buffer[-1]["is_last"]
                    and (digests := _compute_digests(buffer))["complete"]
                ):
                    yield {"conv_id": conv_id, "digests": digests}
                else:
                    yield from buffer

    return to_record_batches(generate_rows(), _DIGEST_OR_WINDOW_SCHEMA)


def _digest_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def finalize_digests(rows: Iterator[dict]) -> dict:
        first_row = next(rows)
        if first_row["digests"]:
            return first_row["digests"] | {"complete": next(rows, None) is None}
        return _compute_digests(chain([first_row], rows))

    return to_record_batches(
        (
            {"conv_id": conv_id, "digests": finalize_digests(rows)}
            for conv_id, rows in _group_by_conversation(batches)
        ),
        _DIGEST_SCHEMA,
    )


def _compute_digests(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    is_contiguous, reached_end = True, False
    for window in windows:
        is_contiguous = is_contiguous and window["first_turn"] == n_turns
        reached_end = window["is_last"]
        for role, text in islice(parse(window["text"]), window["repeated_turns"], None):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars = formatted_chars + len(window["text"])
        n_windows = n_windows + 1
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
        "complete": is_contiguous and reached_end,
    }
