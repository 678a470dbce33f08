"""Synthetic edge-case rows that the tests append to the sample tables."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    SECONDS_PER_DAY,
    NOON,
    document,
    to_utc_datetime,
    new_york_epoch,
    quote,
)

_SPRING_TIMESTAMP = new_york_epoch("2024-04-02 10:00")
_LAKE_TIMESTAMP = new_york_epoch("2025-03-10 10:00")

# Pairs of (raw quote, delay in days between fetch and load).
_RAW_QUOTES = [
    # The repeated hour when DST ends: these sort differently by local time than by epoch time.
    (quote("FOLD", new_york_epoch("2024-11-03 01:30"), 1.0), 0),
    (quote("FOLD", new_york_epoch("2024-11-03 01:50"), 2.0), 0),
    (quote("FOLD", new_york_epoch("2024-11-03 01:10", fold=1), 3.0), 0),
    (quote("FOLD", new_york_epoch("2024-11-03 01:50", fold=1), 4.0), 0),
    # A quote retracted by a later invalid fetch, then restored by a subsequent valid one.
    (quote("BACK", _SPRING_TIMESTAMP, 5.0), 0),
    (
        quote(
            "BACK",
            _SPRING_TIMESTAMP,
            0.0,
            fetched_at=_SPRING_TIMESTAMP + 120 * SECONDS_PER_DAY,
        ),
        0,
    ),
    (
        quote(
            "BACK",
            _SPRING_TIMESTAMP,
            6.0,
            fetched_at=_SPRING_TIMESTAMP + 300 * SECONDS_PER_DAY,
        ),
        0,
    ),
    # An invalid fetch that takes precedence over a late-arriving valid one, loaded two merges later.
    (
        quote(
            "HELD", _SPRING_TIMESTAMP, 5.0, o=None, fetched_at=_SPRING_TIMESTAMP + 60
        ),
        0,
    ),
    (quote("HELD", _SPRING_TIMESTAMP, 5.0), 300),
    # Tied fetch times and a null fetch time.
    (quote("TIE", _SPRING_TIMESTAMP, 1.0), 0),
    (quote("TIE", _SPRING_TIMESTAMP, 2.0), 0),
    (quote("TIE", _SPRING_TIMESTAMP + 1, 3.0, fetched_at=_SPRING_TIMESTAMP), 0),
    (quote("TIE", _SPRING_TIMESTAMP + 2, 4.0, fetched_at=None, d=None, dp=None), 0),
    # Nearly identical symbols, and two that sort differently by UTF-16 code unit than by code point.
    *(
        (quote(symbol, _SPRING_TIMESTAMP, dp=99.0), 0)
        for symbol in ("tie", "TIE ", "", "Ｔ", "📈")
    ),
    (quote("EPOCH", 0, h=0.0, l=0.0, fetched_at=_SPRING_TIMESTAMP), 0),
    (quote(None, _SPRING_TIMESTAMP), 0),
    (quote("TIE", None, fetched_at=_SPRING_TIMESTAMP), 0),
]

_DOCUMENTS = [
    document("TIE", NOON, 1.0, dp=2),
    document("TIE", NOON, 2.0, dp=-2),
    document("TIE", NOON + 1, -1.0),
    document("TIE", NOON + 1, "3.5", fetched_at=str(NOON + 2), dp="-7"),
    document("TIE", NOON - 3 * SECONDS_PER_DAY, 4.0, without=["fetched_at"]),
    document("TIE", NOON + 5, False, fetched_at=None),
    document("TIE", NOON + 7, 7.0, fetched_at=float(NOON)),
    document("TIE/inner", NOON + 6),
    document("BTC/USD", NOON),
    document("FOLD", NOON, meta={"c": 99, "symbol": "X"}, C=7).replace(", ", ",\n"),
    document(None, NOON),
    document("7", NOON),
    document(7, NOON),
    document("Ｔ", NOON, d="1,204.50"),
    document(without=["symbol"]),
    " {} ",
    '{"symbol": "TIE"} and more',
    '[{"symbol": "TIE"}]',
    '{"c": 1',
    "",
]

_EDGE_CASE_KEYS = [
    "TIE",
    "TIE/",
    "TIE/0.json",
    "TIE/latest.json",
    f"TIE/{'9' * 19}.json",
    f"/{_LAKE_TIMESTAMP}.json",
]

EDGE_CASE_ROWS = {
    "raw_quotes": 2
    * [
        {
            **row,
            "arrival_seq": seq,
            "loaded_at": to_utc_datetime(
                (row["fetched_at"] or _SPRING_TIMESTAMP)
                + delay_days * SECONDS_PER_DAY
                + 0.5
            ),
        }
        for seq, (row, delay_days) in enumerate(_RAW_QUOTES, -3)
    ],
    # Sent exactly 1800 seconds apart, except for one gap that is a microsecond longer.
    "topic_messages": 2
    * [
        {
            "msg_offset": 10**12 + n,
            "sent_at": to_utc_datetime(NOON + 1800 * n + (n > 3) * 1e-6),
            "payload": text,
        }
        for n, text in enumerate([*_DOCUMENTS, None])
    ],
    "lake_objects": [
        *(
            {
                "object_key": f"TIE/{_LAKE_TIMESTAMP + n}.json",
                "modified_at": to_utc_datetime(
                    _LAKE_TIMESTAMP + (n % 3 - 1) * 3 * SECONDS_PER_DAY
                ),
                "body": text,
            }
            for n, text in enumerate(_DOCUMENTS)
        ),
        *(
            {
                "object_key": key,
                "modified_at": to_utc_datetime(_LAKE_TIMESTAMP),
                "body": _DOCUMENTS[0],
            }
            for key in _EDGE_CASE_KEYS
        ),
        {
            "object_key": f"FOLD/deep/{_LAKE_TIMESTAMP}",
            "modified_at": to_utc_datetime(_LAKE_TIMESTAMP),
            "body": _DOCUMENTS[0],
        },
        {
            "object_key": f"HELD/{_LAKE_TIMESTAMP}.json",
            "modified_at": to_utc_datetime(_LAKE_TIMESTAMP),
            "body": "<html>",
        },
    ],
    "poll_responses": [
        {
            "poll_id": -100 * n - m - 1,
            "symbol": 'T"E',
            "polled_at": to_utc_datetime(NOON + 0.9),
            "http_status": status,
            "body": text,
        }
        for n, text in enumerate([*_DOCUMENTS, None])
        for m, status in enumerate([200, 399, 400, 429, None])
    ],
    "load_cursors": [
        {"symbol": "TIE", "last_ts": _LAKE_TIMESTAMP + 2},
        {"symbol": "GONE", "last_ts": 5},
    ],
    "watchlist": [
        {"symbol": symbol}
        for symbol in ("TIE", "FOLD", "HELD", "SILENT", "BTC/USD", "FOLD/deep", "7")
    ],
    # A venue that revises its calendar entry for the same date.
    "exchange_calendar": [
        {
            "entry_id": n,
            "venue": "ODD",
            "calendar_date": date(1990, 1, 6),
            "is_open": is_open,
        }
        for n, is_open in enumerate([False, True, None], -3)
    ],
}


def write_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy each table from `sample_dir` to `output_dir` with its edge-case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
