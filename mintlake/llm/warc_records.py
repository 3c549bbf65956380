"""Encode WARC 1.1 records as individual gzip members and read them by byte range."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
# A deflate stored block can hold this many raw bytes, so nested WARC records can appear verbatim.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13


class Record(NamedTuple):
    """The gzip member at ``[offset, end)`` in a file. Empty headers indicate a corrupt range."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member.

    Null headers are omitted, and control characters in header values are percent-encoded.
    """
    lines = [
        f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda match: quote(match[0]), str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, 4, _GZIP_WBITS)


class Archive:
    """A splittable ``.warc.gz`` reader that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in a byte range.

        Splits that cover the file without overlap yield each record exactly once. Corrupt ranges
        are yielded as records without headers. A reader starting just before a corrupt range cannot
        distinguish the valid records there from nested ones, so the previous split reads them.
        """
        position = self._first_border(start)
        stop = self._first_border(end) if position < end else position
        while position < stop:
            record = self._decode(position)
            if record is None:
                valid_offsets = (
                    pos
                    for pos in self._candidates(position + 1, stop)
                    if self._decode(pos)
                )
                record = Record(position, next(valid_offsets, stop), {}, b"")
            yield record
            position = record.end

    def _first_border(self, start: int) -> int:
        if start == 0:
            return 0
        return next(
            filter(self._is_border, self._candidates(start, self._size)), self._size
        )

    def _is_border(self, start: int) -> bool:
        """Check whether ``start`` is a record boundary.

        To rule out nested records, valid records must continue to EOF or span more bytes than a
        deflate stored block can hold.
        """
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            if (record := self._decode(position)) is None:
                return False
            position = record.end
        return True

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, stop, _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _decode(self, start: int) -> Record | None:
        """Return the record at ``start``, or None if its checksum, version or length is invalid."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        position = start
        content = bytearray()
        while not inflater.eof:
            data = self._read(position, _INFLATE_BYTES)
            try:
                content += inflater.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(data) - len(inflater.unused_data)

        header, _, body = bytes(content).partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block = body.removesuffix(_BLANK_LINE)
        if headers.get("content-length") != str(len(block)):
            return None
        return Record(start, position, headers, block)

    def _read(self, start: int, length: int) -> bytes:
        offset = start - self._buffer_start
        if offset < 0 or offset + min(length, self._size - start) > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - start), start
            )
            self._buffer_start, offset = start, 0
        return self._buffer[offset : offset + length]
