"""Recover records from a possibly corrupt WARC file (ISO 28500).

A record is accepted only if its framing, headers and digests are valid. After a validation
failure, the reader resynchronizes at the next gzip member or version line that passes validation
and reports the skipped bytes as a gap. Records and gaps together cover the entire file.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BLOCK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class Record(NamedTuple):
    """A valid WARC record. If it is compressed, `offset` and `length` refer to the enclosing gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. `reason` is the validation error at its start."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def compute_digest(data: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def recover_records(
    file: BinaryIO, max_bytes: int, in_member: bool = False
) -> Iterator[Record | Gap]:
    """Yield a seekable file's records and gaps in order. `max_bytes` limits the data decompressed or buffered at once."""
    size = file.seek(0, io.SEEK_END)
    offset = 0
    gap = None
    while offset < size:
        try:
            if (
                _read_bytes(file, offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                and not in_member
            ):
                items, length = _read_gzip_member(file, offset, max_bytes)
            else:
                record = _read_record(file, offset, min(max_bytes, size - offset))
                items, length = [record], record.length
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start_marker(file, offset + 1, size)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from items
        offset, gap = offset + length, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_bytes(file: BinaryIO, offset: int, count: int) -> bytes:
    file.seek(offset)
    return file.read(count)


def _find_next_start_marker(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _BLOCK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            _read_bytes(file, start, _BLOCK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return size


def _read_gzip_member(
    file: BinaryIO, offset: int, max_bytes: int
) -> tuple[list[Record | Gap], int]:
    """Return the records and gaps in a gzip member, and its compressed length.

    A member usually contains one record, or all of them if the file was compressed as a whole.
    """
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    buffer = io.BytesIO()
    end = offset
    while not decompressor.eof:
        block = _read_bytes(file, end, _BLOCK_BYTES)
        if not block:
            raise _CorruptRecordError("gzip member is cut off")
        end += len(block)
        try:
            buffer.write(decompressor.decompress(block))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        if buffer.tell() > max_bytes:
            raise _CorruptRecordError("gzip member is too large")
    length = end - len(decompressor.unused_data) - offset
    return [
        item._replace(offset=offset, length=length)
        for item in recover_records(buffer, max_bytes, in_member=True)
    ], length


def _read_record(file: BinaryIO, offset: int, max_bytes: int) -> Record:
    headers, header_length = _read_headers(file, offset)
    if not all(name in headers for name in _REQUIRED_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("a mandatory header is missing or invalid")
    length = header_length + int(headers["content-length"]) + len(BLANK_LINE)
    if length > max_bytes:
        raise _CorruptRecordError("record is cut off or too large")
    body = _read_bytes(file, offset + header_length, length - header_length)
    if not body.endswith(BLANK_LINE):
        raise _CorruptRecordError("record does not end where its length says")
    block = body[: -len(BLANK_LINE)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    # Crawlers differ on what the payload digest covers, so verify it only when there is no block digest.
    if "warc-block-digest" in headers:
        _verify_digest(block, headers["warc-block-digest"])
    elif headers["warc-type"] != "revisit":
        _verify_digest(payload, headers.get("warc-payload-digest", ""))
    return Record(offset, length, headers, payload)


def _read_headers(file: BinaryIO, offset: int) -> tuple[dict[str, str], int]:
    """Return the headers keyed by lowercase name, and the byte length from the version line to the content block."""
    read_size = 1 << 10
    if not _VERSION_LINE.match(raw_headers := _read_bytes(file, offset, read_size)):
        raise _CorruptRecordError("no version line")
    while BLANK_LINE not in raw_headers:
        if len(raw_headers) < read_size or read_size >= _MAX_HEADER_BYTES:
            raise _CorruptRecordError("headers do not end")
        raw_headers = _read_bytes(file, offset, read_size := read_size * 4)
    raw_headers = raw_headers[: raw_headers.index(BLANK_LINE)]
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [
        (name.lower(), colon, value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
    ]
    # Truncated headers run into the next record's headers, which introduces a second version line.
    if not all(colon for _, colon, _ in fields) or _is_spliced(
        raw_headers, [name for name, _, _ in fields]
    ):
        raise _CorruptRecordError("headers are malformed")
    return {name: value for name, _, value in fields}, len(raw_headers) + len(
        BLANK_LINE
    )


def _is_spliced(raw_headers: bytes, field_names: list[str]) -> bool:
    return bool(_VERSION_LINE.search(raw_headers, 1)) and len(set(field_names)) < len(
        field_names
    )


def _verify_digest(data: bytes, digest_header: str) -> None:
    """Verify `data` against a Base32 or hex digest. Unknown algorithms are skipped."""
    algorithm, _, expected = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise _CorruptRecordError("digest does not match")
