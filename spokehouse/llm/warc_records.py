"""Serialize WARC records as gzip members, and locate members starting from any byte offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")

_WINDOW_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13

# Maximum size of a stored (uncompressed) deflate block, after which a new block header is needed.
_MAX_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


class Member(NamedTuple):
    """A gzip member's byte range and records. ``records`` is empty if the range is corrupt."""

    start: int
    end: int
    records: list[Record]


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting null fields and escaping control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}")
            )
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level, _GZIP_WRAPPER)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` lines that follow the first line of a WARC or HTTP header."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Archive:
    """Reader for a ``.warc.gz`` file, with a 1 MiB read buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._window, self._window_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the members starting in a byte range. Adjacent ranges have no overlaps or gaps."""
        position = self._next_boundary(start, end) if start else 0
        if position >= end:
            return
        stop = self._next_boundary(end, self._size)
        while position < stop:
            member = self._member_at(position)
            if member is None:
                valid_starts = filter(
                    self._member_at, self._candidates(position + 1, stop)
                )
                member = Member(position, next(valid_starts, stop), [])
            yield member
            position = member.end

    def _next_boundary(self, start: int, limit: int) -> int:
        return next(filter(self._is_boundary, self._candidates(start, limit)), limit)

    def _candidates(self, start: int, limit: int) -> Iterator[int]:
        for position in range(start, limit, _CHUNK_BYTES):
            data = self._read(
                position, min(_CHUNK_BYTES, limit - position) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                position + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _is_boundary(self, start: int) -> bool:
        """Return whether valid members run from ``start`` to EOF or for more than a stored block.

        An archive nested in a record's payload appears verbatim if deflate left it uncompressed.
        Its members also decode, but the sequence breaks at the end of that stored block.
        """
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            if (member := self._member_at(position)) is None:
                return False
            position = member.end
        return True

    def _member_at(self, start: int) -> Member | None:
        decompressor = zlib.decompressobj(_GZIP_WRAPPER)
        content = bytearray()
        position = start
        while not decompressor.eof:
            data = self._read(position, _CHUNK_BYTES)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        records = _parse_records(bytes(content))
        return (
            Member(start, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, position: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self._size - position)
        offset = position - self._window_start
        if offset < 0 or offset + n_bytes > len(self._window):
            self._window = self._file.read_at(_WINDOW_BYTES, position)
            self._window_start, offset = position, 0
        return self._window[offset : offset + n_bytes]


def _parse_records(content: bytes) -> list[Record]:
    """Parse a decompressed member into records; return an empty list if any part is invalid."""
    records, position = [], 0
    while position < len(content):
        header_end = content.find(_BLANK_LINE, position)
        if header_end < 0 or not content.startswith(_VERSION, position):
            return []
        fields = parse_header_fields(content[position:header_end])
        length = fields.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        if not length.isdecimal() or block_start + int(length) > len(content):
            return []
        position = block_start + int(length)
        records.append(Record(fields, content[block_start:position]))
        while content.startswith(b"\r\n", position):
            position += 2
    return records
