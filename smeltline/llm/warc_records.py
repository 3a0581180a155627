"""Parse and serialize WARC 1.1 records, including segmented records and chunked HTTP bodies."""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import BinaryIO

_MAX_LINE_BYTES = 16 * 1024 * 1024
_NUMBER = re.compile(r"-?[0-9]{1,19}")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class CorruptRecordError(ValueError):
    """Raised for a corrupt record. The message is a short error code."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercase header field names."""

    fields: Mapping[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None

    def number(self, name: str) -> int | None:
        """Parse a field as a 64-bit integer, returning ``None`` if it is missing or invalid."""
        text = self.fields.get(name, "")
        return (
            int(text)
            if _NUMBER.fullmatch(text) and -(2**63) <= int(text) < 2**63
            else None
        )

    @property
    def origin_id(self) -> str | None:
        """The ID of the record this segment belongs to, or ``None`` if it is unsegmented."""
        if "warc-segment-number" not in self.fields:
            return None
        return self.fields.get("warc-segment-origin-id") or self.fields.get(
            "warc-record-id"
        )


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        if not (terminator := _LINE_END.match(body, header.end() + size)):
            break
        chunks.append(body[header.end() : terminator.start()])
        offset = terminator.end()
    raise CorruptRecordError("bad_chunking")


def serialised(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), compresslevel=4, mtime=0
    )


def parse(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream. If parsing fails, the last record has ``problem`` set."""
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield _read_remaining_record(stream)
            elif line.strip():
                raise CorruptRecordError("not_a_record")
    except CorruptRecordError as exc:
        yield Record(problem=str(exc))
    except EOFError:
        yield Record(problem="cut_off")
    except (gzip.BadGzipFile, zlib.error):
        yield Record(problem="bad_compression")


def _read_remaining_record(stream: BinaryIO) -> Record:
    header_lines = []
    while (line := stream.readline(_MAX_LINE_BYTES)).rstrip(b"\r\n"):
        header_lines.append(line)
    record = Record(_fields(b"".join(header_lines)))
    remaining_bytes = record.number("content-length")
    if remaining_bytes is None or remaining_bytes < 0:
        raise CorruptRecordError("no_length")
    # Content-Length may be wrong, so read incrementally instead of preallocating a buffer.
    parts = []
    while remaining_bytes and (
        part := stream.read(min(remaining_bytes, _MAX_LINE_BYTES))
    ):
        parts.append(part)
        remaining_bytes -= len(part)
    return Record(
        record.fields, b"".join(parts), "cut_off" if remaining_bytes else None
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")
    entries = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in entries
        if colon
    }


def reassemble_segments(segments: Iterable[Record]) -> tuple[Record, int]:
    """Reassemble a record from segments sorted by ascending segment number.

    Return the record and the number of copies of its first segment (at least 1).
    """
    first = None
    blocks = []
    copies = 0
    total_length = None
    error = None
    for segment in segments:
        first = first or segment
        segment_number = segment.number("warc-segment-number")
        copies += segment_number == 1
        error = error or segment.problem
        if segment_number == len(blocks) + 1:
            blocks.append(segment.block)
            total_length = segment.number("warc-segment-total-length")
        elif not blocks or segment_number != len(blocks):
            error = error or "missing_segment"
        elif segment.block != blocks[-1]:
            error = error or "conflicting_segments"
    if total_length is None:
        error = error or "missing_segment"
    elif total_length != sum(map(len, blocks)):
        error = error or "wrong_total_length"
    fields = {**first.fields, "warc-record-id": first.origin_id}
    return replace(first, fields=fields, block=b"".join(blocks), problem=error), max(
        copies, 1
    )


def extract_payload(record: Record) -> bytes | None:
    """Return a complete record's payload without HTTP headers or framing; ``None`` for revisits."""
    if record.problem:
        raise CorruptRecordError(record.problem)
    if record.fields.get("warc-type") == "revisit":
        return None
    payload = record.block
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        if not (separator := _BLANK_LINE.search(payload)):
            raise CorruptRecordError("bad_http_head")
        headers = _fields(payload[: separator.start()])
        payload = payload[separator.end() :]
        if headers.get("transfer-encoding", "").lower().endswith("chunked"):
            payload = decode_chunked(payload)
    algo, _, digest = (
        record.fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if (
        algo == "sha256"
        and len(digest) == 64
        and digest != hashlib.sha256(payload).hexdigest()
    ):
        raise CorruptRecordError("wrong_digest")
    return payload
