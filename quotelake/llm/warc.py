"""Read and write web pages as WARC archives on the executors, recovering records from corrupt files."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.batches import SLICE_BYTES, prepare_tasks
from quotelake.llm.warc_salvage import (
    BLANK_LINE,
    GZIP_WINDOW,
    Gap,
    Record,
    compute_digest,
    recover_records,
)
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import get_first_per_key
from quotelake.session import materialize
from quotelake.sources.files import task_file_system

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

# Spark's text writer provides a commit protocol on every file system, but appends a line separator
# to each row. Strip the last byte of each record and let the separator restore it.
_LAST_BYTE = {True: b"\0", False: b"\n"}


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    records_per_file: int = 2_000,
) -> None:
    """Write one WARC record per row of `pages_df` (`page_id`, `url`, `html`) to the new directory `path`.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes a response record
    and the others become revisit records. Duplicate rows produce duplicate records. Pages with a
    null ID are always responses, and null URLs default to `about:blank`. Other columns are ignored.
    With `compress`, each record is a separate gzip member. Files keep Spark's default `.txt` names.
    """
    prepare_tasks(pages_df.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length(payload) >= min_revisit_bytes
    )
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.when(can_deduplicate, F.unhex(F.sha2(payload, 256))).alias("content"),
    )
    metadata_df = materialize(payloads_df.where("content IS NOT NULL").drop("payload"))
    duplicate_hashes_df = (
        metadata_df.groupBy("content").count().where("count > 1").select("content")
    )
    originals_df = get_first_per_key(metadata_df, ["content"], ["page_id", "url"]).join(
        duplicate_hashes_df, "content"
    )
    originals_df = originals_df.selectExpr(
        "content", "page_id AS original_id", "url AS original_url"
    )
    joined_df = lookup(
        payloads_df, originals_df, ["content"], spread_by="page_id", how="left"
    ).drop("content")

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records_df = joined_df.mapInArrow(
        partial(_encode_records, date, compress), "record binary"
    )
    options = {
        "lineSep": _LAST_BYTE[compress].decode(),
        "maxRecordsPerFile": records_per_file,
        "compression": "none",
    }
    records_df.select(F.col("record").cast("string")).write.options(**options).text(
        path
    )


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    streamed: bool = False,
    largest: int = 1 << 30,
) -> DataFrame:
    """Read plain or gzipped archives under `path` into one row per record or gap, with its file and byte range.

    Gaps (unreadable ranges) add only a `gap_reason`. Records include `headers` keyed by lowercase
    name, and the length and Base32 SHA-1 of the stored payload. Records or gzip members exceeding
    `largest` bytes are reported as gaps. Empty files and directories produce no rows.

    By default, each task loads entire files from any storage Spark supports. For very large files,
    set `streamed` so tasks open them through PyArrow and load one record at a time.
    """
    prepare_tasks(spark)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = (
        files_df.select("path") if streamed else files_df.select("path", "content")
    )
    return files_df.mapInArrow(
        partial(_read_files, payloads, largest), from_arrow_schema(_ENTRY_SCHEMA)
    )


def get_quarantined_ranges(entries_df: DataFrame) -> DataFrame:
    """Return the byte ranges that `read_archives` rejected, with the reason for each."""
    return entries_df.where("gap_reason IS NOT NULL").select(
        "path", "offset", "length", "gap_reason"
    )


def build_page_index(entries_df: DataFrame) -> DataFrame:
    """Return the page ID, full payload length and digest, and file location of each response or revisit.

    Revisits inherit payload metadata from the response in `refers_to`; it is null if that response is missing.
    """
    captures_df = entries_df.where(
        F.col("record_type").isin("response", "revisit")
    ).select(
        F.col("headers")[_PAGE_ID.lower()].try_cast("bigint").alias("page_id"),
        F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("holder"),
        *("record_type", "payload_bytes", "payload_digest", "url", "path", "offset"),
    )
    captures_df = materialize(captures_df)
    responses_df, revisits_df = (
        captures_df.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_df = responses_df.join(revisits_df.select("holder").distinct(), "holder")
    originals_df = get_first_per_key(referenced_df, ["holder"], ["page_id"])
    originals_df = originals_df.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    resolved_df = lookup(
        revisits_df.drop("payload_bytes", "payload_digest"),
        originals_df,
        ["holder"],
        "offset",
        how="left",
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "path",
        "offset",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        *columns
    )


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _encode_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = compute_digest(page["payload"])
    is_revisit = page["original_id"] not in (None, page["page_id"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_PUNCTUATION),
        _PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["original_id"], page["original_url"], digest
            ),
            "WARC-Refers-To-Target-URI": quote(page["original_url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    A member ends with the high byte of the uncompressed size. If that is nonzero, append an empty member.
    """
    member = zlib.compress(record, 4, GZIP_WINDOW)
    return (
        member
        if member.endswith(_LAST_BYTE[True])
        else member + zlib.compress(b"", wbits=GZIP_WINDOW)
    )


def _encode_records(
    date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = (_encode_record(page, date) for page in batch.to_pylist())
        rows = [
            record[:-1]
            for record in (map(_gzip_record, records) if compress else records)
        ]
        yield pa.record_batch({"record": pa.array(rows, pa.binary())})


def _open_files(files: pa.RecordBatch) -> Iterator[tuple[str, BinaryIO]]:
    for index, path in enumerate(files["path"].to_pylist()):
        if "content" in files.column_names:
            yield path, pa.BufferReader(files["content"][index].as_buffer())
        else:
            file_system, fs_path = task_file_system(path)
            with file_system.open_input_file(fs_path) as file:
                yield path, file


def _build_entry(path: str, item: Record | Gap, payloads: bool) -> dict:
    location = {"path": path, "offset": item.offset, "length": item.length}
    if isinstance(item, Gap):
        return location | {"gap_reason": item.reason}
    return location | {
        "record_type": item.headers["warc-type"],
        "record_id": item.headers["warc-record-id"],
        "url": item.headers.get("warc-target-uri"),
        "headers": item.headers,
        "payload_bytes": len(item.payload),
        "payload_digest": compute_digest(item.payload),
        "payload": item.payload if payloads else None,
    }


def _read_files(
    payloads: bool, largest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, buffered_bytes = [], 0
    for path, file in (opened for batch in batches for opened in _open_files(batch)):
        for item in recover_records(file, largest):
            entries.append(_build_entry(path, item, payloads))
            buffered_bytes += max(item.length, entries[-1].get("payload_bytes", 0))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
