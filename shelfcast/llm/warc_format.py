"""Serialization and parsing of WARC files (ISO 28500), uncompressed or gzipped.

A record consists of a version line, named headers, a blank line, a block of ``Content-Length`` bytes
and two line endings. In an HTTP response record, the block is the status line and headers followed
by the payload.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from http.client import responses
from typing import BinaryIO

# WARC headers exposed as top-level columns. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# Tells readers that the block starts with an HTTP status line and headers.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the "sl" extra field, which stores the member's compressed and uncompressed sizes.
_SIZED_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_MEMBER_SIZE_PATTERN = re.compile(
    rb"\x1f\x8b\x08\x04.{6}\x0c\x00sl\x08\x00(.{4})", re.DOTALL
)
_MAX_HEADER_BYTES = 1 << 30
_READ_BYTES = 1 << 18

HeaderPredicate = Callable[[dict], bool]


class MalformedWarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


# Exceptions that reading a corrupt file can raise.
CORRUPTION_ERRORS = (MalformedWarcError, EOFError, zlib.error, gzip.BadGzipFile)


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize header lines and the terminating blank line. Line breaks within a field are percent-encoded."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def format_record(record: Mapping) -> bytes:
    """Serialize a row as a WARC record. If ``http_status`` is set, the block is written as an HTTP response."""
    block = record.get("payload") or b""
    fields = {header: record.get(column) for column, header in HEADER_COLUMNS.items()}
    if status := record.get("http_status"):
        status_line = f"HTTP/1.1 {status} {responses.get(status, '')}"
        block = (
            _serialize_headers(status_line, dict(record.get("http_headers") or ()))
            + block
        )
        fields["Content-Type"] = fields["Content-Type"] or _HTTP_RESPONSE_CONTENT_TYPE
    fields |= dict(record.get("headers") or ()) | {"Content-Length": len(block)}
    return b"".join([_serialize_headers("WARC/1.1", fields), block, b"\r\n\r\n"])


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a gzip member with its size in the header, so that readers can skip it."""
    compressed = zlib.compress(data, level, -zlib.MAX_WBITS)
    sizes = struct.pack(
        "<II", len(_SIZED_GZIP_HEADER) + len(compressed) + 16, len(data)
    )
    return b"".join(
        [
            _SIZED_GZIP_HEADER,
            sizes,
            compressed,
            struct.pack("<II", zlib.crc32(data), len(data)),
        ]
    )


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(4096)
            if data := self.inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise MalformedWarcError("The file ends inside a gzip member.")
        return 0


def _read_fields(
    stream: BinaryIO, max_bytes: int = _MAX_HEADER_BYTES
) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line or ``max_bytes``, and return them with the number of bytes read.

    Names are lowercased, folded lines are unfolded, and the values of repeated headers are comma-joined.
    """
    fields, name, bytes_read = {}, None, 0
    while True:
        raw_line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(raw_line)
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            return fields, bytes_read
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value


def _read_headers(stream: BinaryIO) -> dict | None:
    """Parse the next record's header columns, leaving the stream at its payload. Return ``None`` at EOF."""
    version = b"\n"
    while version in (b"\r\n", b"\n"):
        version = stream.readline(20)
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise MalformedWarcError(f"A record starts with {version!r}.")
    headers, _ = _read_fields(stream)
    content_length = headers.pop("content-length", "")
    if not content_length.isdecimal():
        raise MalformedWarcError("A record has no Content-Length.")
    record = {
        column: headers.pop(header.lower(), None)
        for column, header in HEADER_COLUMNS.items()
    }
    record |= {
        "headers": headers,
        "http_status": None,
        "http_headers": None,
        "payload_bytes": int(content_length),
    }
    if (record["content_type"] or "").lower().startswith("application/http"):
        first_line = stream.readline(int(content_length))
        record["http_headers"], bytes_read = _read_fields(
            stream, int(content_length) - len(first_line)
        )
        record["payload_bytes"] -= len(first_line) + bytes_read
        if status_match := re.match(rb"HTTP/\S+ +(\d{3})", first_line):
            record["http_status"] = int(status_match[1])
    return record


def _read_payload(stream: BinaryIO, size: int) -> bytes:
    payload = stream.read(size)
    if len(payload) < size or stream.readline(2) not in (b"\r\n", b"\n"):
        raise MalformedWarcError("A record does not end where its Content-Length says.")
    return payload


def _peek(file: BinaryIO) -> bytes:
    prefix = file.read(len(_SIZED_GZIP_HEADER) + 4)
    file.seek(-len(prefix), io.SEEK_CUR)
    return prefix


def read_records(
    file: BinaryIO, predicate: HeaderPredicate, with_payload: bool
) -> Iterator[dict]:
    """Yield the records of a seekable file whose headers satisfy ``predicate``.

    Payloads of non-matching records are never decoded or loaded into memory. They are skipped by seeking in
    uncompressed files and in gzip members with a size field; other gzip files must be decompressed to find
    the next record.
    """
    while size_match := _MEMBER_SIZE_PATTERN.match(_peek(file)):
        start = file.tell()
        size = int.from_bytes(size_match[1], "little")
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        record = _read_headers(member)
        if record and predicate(record):
            if with_payload:
                record["payload"] = _read_payload(member, record["payload_bytes"])
                # Reading to the end makes zlib verify the member's checksum.
                member.read()
            yield record
        file.seek(start + max(size, 1) - 1)
        if size < len(_SIZED_GZIP_HEADER) or not file.read(1):
            raise MalformedWarcError(
                "A gzip member does not have the size that it states."
            )

    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if _peek(file).startswith(_GZIP_MAGIC)
        else file
    )
    while record := _read_headers(stream):
        is_match = predicate(record)
        if is_match and with_payload:
            record["payload"] = _read_payload(stream, record["payload_bytes"])
        else:
            stream.seek(record["payload_bytes"], io.SEEK_CUR)
            _read_payload(stream, 0)
        if is_match:
            yield record


class _FileRangeReader(io.RawIOBase):
    """A view of a file that begins reading at ``start`` and reports EOF at ``stop``."""

    def __init__(self, file: BinaryIO, start: int, stop: int):
        self.file = file
        self.position = start
        self.stop = stop

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.position = offset + (0, self.position, self.stop)[whence]
        return self.position

    def readinto(self, buffer: memoryview) -> int:
        if self.position >= self.stop:
            return 0
        self.file.seek(self.position)
        if not (data := self.file.read(min(len(buffer), self.stop - self.position))):
            raise MalformedWarcError("The file is shorter than it was listed.")
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


def _find_first_record_offset(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> int | None:
    """Return the offset of the first parsable record whose boundary marker begins in ``[start, stop)``, if any."""
    file.seek(0)
    separator, magic = (
        (b"", _GZIP_MAGIC + b"\x08")
        if file.read(2) == _GZIP_MAGIC
        else (b"\r\n\r\n", b"WARC/")
    )
    marker = separator + magic
    for offset in range(start, stop, _READ_BYTES):
        file.seek(offset)
        for match in re.finditer(
            re.escape(marker),
            file.read(min(_READ_BYTES, stop - offset) + len(marker) - 1),
        ):
            position = offset + match.start() + len(separator)
            with suppress(*CORRUPTION_ERRORS):
                if any(
                    read_records(
                        io.BufferedReader(_FileRangeReader(file, position, file_size)),
                        lambda _: True,
                        False,
                    )
                ):
                    return position
    return None


def open_range(file: BinaryIO, file_size: int, start: int, stop: int) -> BinaryIO:
    """Open a byte range of a file, aligned to record boundaries, as a stream for ``read_records``.

    Ranges that cover a file yield each record exactly once. Each range ends where the next begins, so
    a false boundary inside a payload that is itself an archive truncates a record and fails the read.
    A file gzipped as a single member is not splittable and is read entirely by its first range.
    """
    aligned_start = (
        _find_first_record_offset(file, file_size, start, stop) if start else 0
    )
    if aligned_start is None:
        return io.BytesIO()
    aligned_stop = (
        _find_first_record_offset(file, file_size, stop, file_size)
        if stop < file_size
        else None
    )
    return io.BufferedReader(
        _FileRangeReader(file, aligned_start, aligned_stop or file_size), _READ_BYTES
    )
