"""Encode and decode WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import sys
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_MAGIC, _GZIP_MAGIC = b"WARC/", b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

_USUAL_HEADER_BYTES = 1 << 12
_MAX_HEADER_BYTES = 1 << 24
_DECOMPRESS_CHUNK_BYTES = 1 << 13
_READ_AHEAD_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse headers after the start line, lower-casing names and keeping the last duplicate."""
    lines = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    split_lines = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in split_lines}


def encode_http_headers(content_type: str, payload_bytes: int) -> bytes:
    """Encode the HTTP status line and headers that precede the payload in a record's block."""
    return _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": payload_bytes},
    )


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise a complete record, ready to be appended to an archive."""
    record = (
        _encode_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    if not compress:
        return record
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


@dataclass(frozen=True)
class Record:
    """A parsed record: WARC headers, HTTP headers (if present) and payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes

    @classmethod
    def decode(cls, data: bytes) -> "Record":
        raw_headers, _, block = data[: -len(_HEADER_TERMINATOR)].partition(
            _HEADER_TERMINATOR
        )
        headers = _fields(raw_headers)
        if not headers.get("content-type", "").lower().startswith("application/http"):
            return cls(headers, {}, block)
        raw_http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
        return cls(headers, _fields(raw_http_headers), payload)


def _parse_record_size(start: bytes) -> int | None:
    """Return a record's total size from its leading bytes, or None if the header is invalid."""
    header_bytes = start.find(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
    length_match = _VERSION_LINE.match(start) and _CONTENT_LENGTH.search(
        start, 0, header_bytes
    )
    return (
        header_bytes + int(length_match[1]) + len(_HEADER_TERMINATOR)
        if length_match
        else None
    )


class ArchiveRange:
    """A buffered byte range of an archive. Records that extend past it are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._gzipped = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held = file.read_at(
            min(end + _READ_AHEAD_BYTES, self._size) - start, start
        )
        self._beyond = (0, b"")

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for each candidate record that starts in the range."""
        magic = _GZIP_MAGIC if self._gzipped else _MAGIC
        pos = -1
        while 0 <= (pos := self._held.find(magic, pos + 1)) < self._end - self._start:
            if record := self.record_at(self._start + pos, keep=0):
                yield self._start + pos, record[1]

    def record_at(
        self, offset: int, keep: int = sys.maxsize
    ) -> tuple[bytes, int] | None:
        """Return up to ``keep`` bytes of the record and the next offset, or None if invalid."""
        if self._gzipped:
            return self._inflate(offset, keep)
        prefix = self._read(offset, _USUAL_HEADER_BYTES)
        if _VERSION_LINE.match(prefix) and _HEADER_TERMINATOR not in prefix:
            prefix = self._read(offset, _MAX_HEADER_BYTES)
        size = _parse_record_size(prefix)
        trailer_size = len(_HEADER_TERMINATOR)
        if (
            size is None
            or self._read(offset + size - trailer_size, trailer_size)
            != _HEADER_TERMINATOR
        ):
            return None
        return self._read(offset, min(size, keep)), offset + size

    def _inflate(self, offset: int, keep: int) -> tuple[bytes, int] | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        size = 0
        while not decompressor.eof:
            if not (compressed := self._read(offset, _DECOMPRESS_CHUNK_BYTES)):
                return None
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if size < max(keep, _MAX_HEADER_BYTES):
                chunks.append(decompressed)
            offset = offset + len(compressed)
            size = size + len(decompressed)
        data = b"".join(chunks)
        if _parse_record_size(data) != size:
            return None
        return data[:keep], offset - len(decompressor.unused_data)

    def _read(self, offset: int, count: int) -> bytes:
        if (count := min(count, self._size - offset)) <= 0:
            return b""
        for start, data in ((self._start, self._held), self._beyond):
            if start <= offset and offset + count <= start + len(data):
                return data[offset - start : offset - start + count]
        fetch_size = min(max(count, _READ_AHEAD_BYTES), self._size - offset)
        self._beyond = (offset, self._file.read_at(fetch_size, offset))
        return self._beyond[1][:count]
