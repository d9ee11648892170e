"""Executor-side parsing of one byte range of a WARC file, uncompressed or gzipped per record."""

import re
import zlib
from collections.abc import Iterator

from tradewatch.sources.file_tasks import resolve_filesystem

READ_AHEAD_BYTES = 1024 * 1024

# Delimiters and magic bytes defined by the WARC and gzip formats.
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_GZIP_MEMBER = re.compile(b"\x1f\x8b\x08")

_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_INFLATE_BYTES = 16 * 1024
_VERSION_BYTES = 64


def _block_bounds(data: bytes, start: int) -> tuple[int, int] | None:
    """Return the content block bounds of the record at `start`, or None without a valid header."""
    head_end = data.find(_BLANK_LINE, start)
    match = (
        head_end >= 0
        and _VERSION.match(data, start)
        and _CONTENT_LENGTH.search(data, start, head_end + 2)
    )
    return (head_end + 4, head_end + 4 + int(match[1])) if match else None


def parse_record(data: bytes) -> dict | None:
    """Parse exactly one record into `headers`, `http_head` and `payload`, or return None."""
    bounds = _block_bounds(data, 0)
    if not bounds or data[bounds[1] :] != _BLANK_LINE:
        return None
    start, stop = bounds
    lines = _HEADER_FOLD.sub(" ", data[: start - 4].decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    http_head = None
    if headers.get("content-type", "").startswith("application/http"):
        head_end = data.index(_BLANK_LINE, start)
        http_head = data[start:head_end].decode("latin-1")
        start = head_end + 4
    return {"headers": headers, "http_head": http_head, "payload": data[start:stop]}


class ByteRange:
    """Reader for bytes `start` to `stop` of an archive. The last record may extend past `stop`."""

    def __init__(self, location: str, size: int, start: int, stop: int):
        fs, path = resolve_filesystem(location)
        self.file = fs.open_input_file(path)
        self.size = size
        self.start = start
        self.stop = min(stop, size)
        self.is_gzipped = bool(_GZIP_MEMBER.match(self.file.read_at(3, 0)))
        self.base = max(start - len(_BLANK_LINE), 0)
        self.data = self.file.read_at(
            min(stop + READ_AHEAD_BYTES, size) - self.base, self.base
        )

    def close(self) -> None:
        """Close the file."""
        self.file.close()

    def _read(self, start: int, stop: int) -> bytes:
        stop = min(stop, self.size)
        if stop - self.base <= len(self.data):
            return self.data[start - self.base : stop - self.base]
        return self.file.read_at(stop - start, start)

    def _long_header(self, offset: int) -> bytes:
        """Read a header at `offset` that extends past the buffer; empty if it is unterminated."""
        overlap = len(_BLANK_LINE) - 1
        for start in range(
            self.base + len(self.data) - overlap, self.size, READ_AHEAD_BYTES
        ):
            head_end = self._read(start, start + READ_AHEAD_BYTES + overlap).find(
                _BLANK_LINE
            )
            if head_end >= 0:
                return self._read(offset, start + head_end + len(_BLANK_LINE))
        return b""

    def _inflate(self, offset: int) -> tuple[bytes, int] | None:
        """Decompress the gzip member at `offset` to (content, end), if it could be one record."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        limit = None
        while not decompressor.eof:
            chunk = self._read(offset, offset + _INFLATE_BYTES)
            search_start = max(len(content) - len(_BLANK_LINE), 0)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if len(content) >= _VERSION_BYTES and not _VERSION.match(content):
                return None
            if limit is None and content.find(_BLANK_LINE, search_start) >= 0:
                if not (bounds := _block_bounds(content, 0)):
                    return None
                limit = bounds[1] + len(_BLANK_LINE)
            if not chunk or (limit and len(content) > limit):
                return None
            offset += len(chunk)
        return (
            (bytes(content), offset - len(decompressor.unused_data)) if limit else None
        )

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no record can start at `offset`."""
        if self.is_gzipped:
            member = self._inflate(offset)
            return member and member[1]
        data, base = self.data, self.base
        if (
            _VERSION.match(data, offset - base)
            and data.find(_BLANK_LINE, offset - base) < 0
        ):
            data, base = self._long_header(offset), offset
        bounds = _block_bounds(data, offset - base)
        end = bounds and base + bounds[1] + len(_BLANK_LINE)
        return end if end and end <= self.size else None

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor) per candidate record, including false positives in payloads."""
        signature = _GZIP_MEMBER if self.is_gzipped else _VERSION
        for match in signature.finditer(self.data, self.start - self.base):
            offset = self.base + match.start()
            if offset >= self.stop:
                return
            at_boundary = offset == 0 or self.data.endswith(
                _BLANK_LINE, 0, match.start()
            )
            if (self.is_gzipped or at_boundary) and (
                successor := self.successor(offset)
            ):
                yield offset, successor

    def records(self) -> Iterator[tuple[int, dict | None]]:
        """Yield (offset, record) from `start`. A corrupt record is None and ends the iteration."""
        offset = self.start
        while offset < self.stop:
            if self.is_gzipped:
                data, successor = self._inflate(offset) or (b"", None)
            else:
                successor = self.successor(offset)
                data = self._read(offset, successor or offset)
            record = parse_record(data)
            yield offset, record
            if record is None:
                return
            offset = successor
