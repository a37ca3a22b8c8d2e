"""Serialise and parse WARC 1.1 records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/\d\.\d{1,2}\r\n"
_RECORD_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_HEADER_PATTERN = re.compile(
    _VERSION_LINE + rb"((?:[\w.-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_HEADER_CONTINUATION_PATTERN = re.compile(r"\r\n[ \t]+")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("MD5", "SHA1", "SHA256", "SHA512")
_INFLATE_BYTES = 1 << 13
_HEAD_BYTES = 1 << 22
_LONGEST_START = 16


class Record(NamedTuple):
    """A valid record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range that could not be parsed, and the first validation error in it."""

    start: int
    end: int
    fault: str


class _CorruptRecordError(Exception):
    """A record or gzip member failed validation. ``inflated`` holds any bytes decompressed before the failure."""

    def __init__(self, fault: str, inflated: bytes | bytearray = b""):
        super().__init__(fault)
        self.inflated = inflated


class _StreamBuffer:
    """A sliding buffer over a stream. ``data`` holds the bytes starting at stream offset ``base``."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.data = b""
        self.base = 0
        self.ended = False

    def hold(self, start: int, size: int) -> int:
        """Buffer ``size`` bytes from offset ``start``, or up to EOF, and return their start index in ``data``."""
        while not self.ended and start + size > self.base + len(self.data):
            chunk = self.stream.read(max(size, 4 * _HEAD_BYTES))
            self.data, self.base, self.ended = (
                self.data[start - self.base :] + chunk,
                start,
                not chunk,
            )
        return start - self.base


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialise a record, adding its block digest and content length. Headers set to None are omitted."""
    all_headers = headers | {
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + RECORD_END


def split_block(headers: dict[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (None for non-HTTP blocks) and its payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    head, _, payload = block.partition(RECORD_END)
    return head, payload


def _has_digest_mismatch(labelled_digest: str | None, data: bytes) -> bool:
    """Return True if a base32 or hex digest does not match ``data``. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (labelled_digest or "").upper().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm.lower(), data).digest()
    return expected.rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def _parse_uncompressed_record(
    buffer: _StreamBuffer, start: int, max_bytes: int
) -> Record:
    pos = buffer.hold(start, _HEAD_BYTES)
    header_match = _HEADER_PATTERN.match(buffer.data, pos, pos + _HEAD_BYTES)
    if not header_match:
        raise _CorruptRecordError("no record header")
    lines = _HEADER_CONTINUATION_PATTERN.sub(
        " ", header_match[1].decode(errors="replace")
    ).split("\r\n")[:-1]
    fields = [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    # A truncated header that runs into the next record has duplicate required fields.
    if sorted(name for name, _ in fields if name in _REQUIRED_HEADERS) != sorted(
        _REQUIRED_HEADERS
    ):
        raise _CorruptRecordError("missing or repeated header field")
    headers = dict(fields)
    if (
        not re.fullmatch("[0-9]{1,18}", headers["content-length"])
        or int(headers["content-length"]) > max_bytes
    ):
        raise _CorruptRecordError("wrong content length")
    size = len(header_match[0]) + int(headers["content-length"])
    pos = buffer.hold(start, size + len(RECORD_END))
    if not buffer.data.startswith(RECORD_END, pos + size):
        raise _CorruptRecordError("wrong content length")
    block = buffer.data[pos + len(header_match[0]) : pos + size]
    if _has_digest_mismatch(headers.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong block digest")
    is_partial = headers["warc-type"] == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and _has_digest_mismatch(
        headers.get("warc-payload-digest"), split_block(headers, block)[1]
    ):
        raise _CorruptRecordError("wrong payload digest")
    return Record(start, start + size + len(RECORD_END), headers, block)


def _inflate_until_error(sound: bytes, corrupt_chunk: bytes) -> bytearray:
    """Decompress a gzip member's valid prefix ``sound``, then as much of ``corrupt_chunk`` as possible.

    A failed zlib call returns no output, so the corrupt chunk is fed one byte at a time.
    """
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray(decompressor.decompress(sound))
    with suppress(zlib.error):
        for pos in range(len(corrupt_chunk)):
            content += decompressor.decompress(corrupt_chunk[pos : pos + 1])
    return content


def _inflate(
    buffer: _StreamBuffer, start: int, max_bytes: int
) -> tuple[bytearray, int]:
    """Decompress the gzip member at ``start``, verify its CRC, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    consumed = 0
    while not decompressor.eof:
        pos = buffer.hold(start, consumed + _INFLATE_BYTES) + consumed
        chunk = buffer.data[pos : pos + _INFLATE_BYTES]
        if not chunk:
            raise _CorruptRecordError("gzip member cut off", content)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            content = _inflate_until_error(buffer.data[pos - consumed : pos], chunk)
            raise _CorruptRecordError("corrupt gzip member", content) from None
        if len(content) > max_bytes:
            raise _CorruptRecordError("gzip member too large", content)
        consumed += len(chunk)
    return content, start + consumed - len(decompressor.unused_data)


def _find_next_record_start(buffer: _StreamBuffer, start: int) -> int:
    """Return the next offset to try: a gzip magic number, a WARC version line, or else the tail of the buffer."""
    pos = buffer.hold(start, _HEAD_BYTES)
    if candidate := _RECORD_START_PATTERN.search(buffer.data, pos + 1):
        return buffer.base + candidate.start()
    return buffer.base + len(buffer.data) - (0 if buffer.ended else _LONGEST_START)


def _recover_verified_records(
    inflated: bytes | bytearray, max_record_bytes: int
) -> Iterator[Record]:
    """Yield the records of a corrupt gzip member that can be verified by block digest instead of the member's CRC."""
    for item in salvage(io.BytesIO(inflated), max_record_bytes, inside_member=True):
        if (
            isinstance(item, Record)
            and item.headers.get("warc-block-digest", "").upper().partition(":")[0]
            in _DIGEST_ALGORITHMS
        ):
            yield item


def salvage(
    stream: BinaryIO, max_record_bytes: int, inside_member: bool = False
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzipped archive, buffering roughly one record at a time.

    After a validation error, parsing resumes at the next gzip magic number or WARC version line. The corrupt range
    extends until one of these parses successfully. Items inside a gzip member are reported with the member's offsets.

    A corrupt member is reported as a corrupt range in its entirety. Records decompressed before the failure are still
    recovered if their block digests match. They are yielded before the range, with both offsets set to its start.
    """
    buffer, start, corrupt_range, recovered_ids = _StreamBuffer(stream), 0, None, set()
    while (pos := buffer.hold(start, len(_GZIP_MAGIC))) < len(buffer.data):
        try:
            if buffer.data.startswith(_GZIP_MAGIC, pos) and not inside_member:
                content, end = _inflate(buffer, start, max_record_bytes)
                member_items = salvage(
                    io.BytesIO(content), max_record_bytes, inside_member=True
                )
                items = (item._replace(start=start, end=end) for item in member_items)
            else:
                record = _parse_uncompressed_record(buffer, start, max_record_bytes)
                # Gzip stores incompressible records verbatim, so the scan can find ones that were already recovered.
                if corrupt_range and record.headers["warc-record-id"] in recovered_ids:
                    start, corrupt_range = record.end, corrupt_range._replace(
                        end=record.end
                    )
                    continue
                items, end = [record], record.end
        except _CorruptRecordError as error:
            end = _find_next_record_start(buffer, start)
            corrupt_range = (
                corrupt_range._replace(end=end)
                if corrupt_range
                else CorruptRange(start, end, str(error))
            )
            for record in _recover_verified_records(error.inflated, max_record_bytes):
                recovered_ids.add(record.headers["warc-record-id"])
                yield record._replace(
                    start=corrupt_range.start, end=corrupt_range.start
                )
        else:
            if corrupt_range:
                yield corrupt_range
            corrupt_range, recovered_ids = None, set()
            yield from items
        start = end
    if corrupt_range:
        yield corrupt_range
