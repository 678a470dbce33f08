"""Tests for writing WARC archives and reading intact or corrupt ones. All pages and corruptions are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.llm.inputs import CORPUS_SCHEMAS
from quotelake.llm.queries import archived_pages
from quotelake.llm.warc import (
    build_page_index,
    get_quarantined_ranges,
    read_archives,
    write_archives,
)
from quotelake.llm.warc_salvage import Gap, Record, recover_records
from quotelake.sources.inputs import table_path
from tests.builders import collect_sorted_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAYLOADS = [generate_text(i, 40 if i % 4 else 6_000).encode() for i in range(8)]


def build_warc_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    headers = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
    digest = b"WARC-Block-Digest: sha1:" + hashlib.sha1(payload).hexdigest().encode()
    return b"%s%s%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        extra_headers,
        digest,
        len(payload),
        payload,
    )


def recover_payloads_and_gaps(
    archive: bytes, max_bytes: int = 1 << 20
) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(io.BytesIO(archive), max_bytes))
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [0, *accumulate(length for _, length in byte_ranges)] == [
        *(offset for offset, _ in byte_ranges),
        len(archive),
    ]
    return [x.payload for x in entries if isinstance(x, Record)], [
        x for x in entries if isinstance(x, Gap)
    ]


def reference_warc_index(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]

    def build_index_entry(page_id: int | None, payload: bytes) -> tuple:
        can_deduplicate = page_id is not None and len(payload) >= min_revisit_bytes
        original_id = (
            min(
                other_id
                for other_id, other_payload in payloads
                if other_id is not None and other_payload == payload
            )
            if can_deduplicate
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )

    return sort_rows(build_index_entry(*page) for page in payloads)


def pages_table(spark, rows):
    return with_clashing_columns(
        table(spark, CORPUS_SCHEMAS["pages"], rows).repartition(2)
    )


CORRUPTIONS = {
    "a flipped bit": lambda record, offset: record[:-20]
    + bytes([record[-20] ^ 1])
    + record[-19:],
    "a lost end": lambda record, offset: record[:offset],
    "a lost start": lambda record, offset: record[offset:],
    "zeros": lambda record, offset: bytes(len(record)),
    "false starts": lambda record, offset: b"\x1f\x8b\x08WARC/1.1\r\n" * 3
    + bytes(offset * 50),
}


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_quarantines_only_the_corrupt_record_and_recovers_the_rest(pack, damage):
    rng = random.Random(damage)
    valid_records = [pack(build_warc_record(payload)) for payload in PAYLOADS]
    for corrupt_index in [*range(len(valid_records))] * 4:
        records = valid_records.copy()
        records[corrupt_index] = CORRUPTIONS[damage](
            valid_records[corrupt_index],
            rng.randrange(1, min(len(valid_records[corrupt_index]) - 4, 400)),
        )

        payloads, gaps = recover_payloads_and_gaps(b"".join(records))

        assert payloads == PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :]
        assert [gap[:2] for gap in gaps] == [
            (sum(map(len, records[:corrupt_index])), len(records[corrupt_index]))
        ]


def test_recovers_next_record_after_truncation_at_any_byte():
    for length in range(1, len(build_warc_record(b"lost"))):
        payloads, gaps = recover_payloads_and_gaps(
            build_warc_record(b"lost")[:length] + build_warc_record(b"next")
        )
        assert payloads == [b"next"] and [gap[:2] for gap in gaps] == [(0, length)]


def test_archive_nested_in_valid_record_is_treated_as_payload():
    nested_archive = build_warc_record(b"inner") + gzip.compress(
        build_warc_record(b"packed")
    )
    assert recover_payloads_and_gaps(
        build_warc_record(nested_archive, b"Note: folded\r\n over two lines\r\n")
    ) == ([nested_archive], [])


def test_reads_whole_file_gzip_and_quarantines_decompression_bomb():
    compressed_archive = gzip.compress(
        build_warc_record(b"one") + build_warc_record(b"two")
    )
    payloads, gaps = recover_payloads_and_gaps(
        gzip.compress(build_warc_record(bytes(1 << 21))) + compressed_archive
    )
    assert payloads == [b"one", b"two"] and [gap.reason for gap in gaps] == [
        "gzip member is too large"
    ]


@pytest.mark.parametrize(("compress", "revisit_from_bytes"), [(True, 0), (False, 4)])
def test_edge_case_and_duplicate_pages_round_trip(
    large_scale, root, compress, revisit_from_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        build_warc_record(b"x").decode(),
        "\r\n\r\n",
        "z" * (1 << 24),
        *["hot page"] * 50,
    ]
    urls = [None, "http://x.invalid/a b\r\nWARC-Type: é"]
    rows = [(page_id, urls[page_id % 2], html) for page_id, html in enumerate(texts)]
    rows += [rows[3], rows[-1], (None, None, "hot page")]

    write_archives(
        pages_table(large_scale, rows),
        root.path,
        None,
        revisit_from_bytes,
        compress,
        records_per_file=20,
    )
    entries_df = read_archives(large_scale, root.path)

    assert collect_sorted_rows(
        build_page_index(entries_df), *INDEX_COLUMNS
    ) == reference_warc_index(rows, revisit_from_bytes)
    stored = (
        entries_df.filter("gap_reason IS NOT NULL OR record_type = 'response'")
        .select("payload")
        .toArrow()
    )
    assert set(stored["payload"].to_pylist()) == {
        (html or "").encode() for html in texts
    }
    for file in Path(root.path).glob("part-*"):
        uncompressed = (
            gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
        )
        assert uncompressed.startswith(b"WARC/1.1\r\n") and uncompressed.endswith(
            b"\r\n\r\n"
        )


@pytest.mark.parametrize("streamed", [False, True])
def test_gaps_are_reported_with_file_path_and_byte_range(spark, tmp_path, streamed):
    first_record = gzip.compress(build_warc_record(b"first"))
    archive_dir = tmp_path / "crawl 100%"
    archive_dir.mkdir()
    (archive_dir / "a.warc.gz").write_bytes(
        first_record + b"junk" + gzip.compress(build_warc_record(b"second"))
    )
    (archive_dir / "empty.warc").touch()

    entries_df = read_archives(spark, str(tmp_path), streamed=streamed)

    assert collect_sorted_rows(entries_df.filter("gap_reason IS NULL"), "payload") == [
        (b"first",),
        (b"second",),
    ]
    ((path, *gap),) = collect_sorted_rows(get_quarantined_ranges(entries_df))
    assert path.endswith("/a.warc.gz") and gap == [
        len(first_record),
        4,
        "no version line",
    ]


def test_empty_input_produces_empty_archive(spark, root):
    write_archives(pages_table(spark, []), root.path)
    assert build_page_index(read_archives(spark, root.path)).collect() == []


def test_job_indexes_every_page(spark, corpus_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(table_path(corpus_dir, "pages")).to_pylist()
    ]
    assert collect_sorted_rows(
        archived_pages(spark, corpus_dir), *INDEX_COLUMNS
    ) == reference_warc_index(pages)
