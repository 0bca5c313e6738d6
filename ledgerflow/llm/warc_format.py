"""Serialize and parse single WARC 1.1 (ISO 28500) records, either uncompressed or as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping

# read(offset, n_bytes) returns up to n_bytes starting at offset.
ReadFn = Callable[[int, int], bytes]

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 31
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n(?:(?:[^\r\n:]+:|[ \t])[^\r\n]*\r\n)*+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting header `fields` whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    record = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )
    return zlib.compress(record, wbits=GZIP_WBITS) if compress else record


def successor(read: ReadFn, offset: int, compressed: bool) -> int | None:
    """Return the offset of the next record, or None if no well-formed record starts at `offset`.

    Bytes inside a payload can be false positives; only following the chain from byte 0 rules them out.
    """
    if not compressed:
        bounds = _block_bounds(read, offset)
        return (
            bounds[1] + len(RECORD_END)
            if bounds and read(bounds[1], len(RECORD_END)) == RECORD_END
            else None
        )
    prefix, end = b"", None
    try:
        for data, end in _inflate(read, offset):
            prefix += data[: len(PLAIN_MAGIC) - len(prefix)]
            if not PLAIN_MAGIC.startswith(prefix):
                return None
    except zlib.error:
        return None
    return end if prefix == PLAIN_MAGIC else None


def read_record(
    read: ReadFn, offset: int, compressed: bool
) -> tuple[dict[str, str], bytes, int]:
    """Parse the record at `offset`; return its header fields (lowercase keys), content block and next offset."""
    if compressed:
        chunks, end_offsets = zip(*_inflate(read, offset))
        record = b"".join(chunks)

        def read_member(start: int, size: int) -> bytes:
            return record[start : start + size]

        if successor(read_member, 0, False) != len(record):
            raise ValueError(
                f"the gzip member at byte {offset} is not exactly one WARC record"
            )
        return *read_record(read_member, 0, False)[:2], end_offsets[-1]
    start, stop = _block_bounds(read, offset)
    header = re.sub(
        r"\r\n[ \t]+", " ", read(offset, start - offset).decode(errors="replace")
    )
    fields = (line.partition(":") for line in header.split("\r\n")[1:-2])
    return (
        {name.lower(): value.strip() for name, _, value in fields},
        read(start, stop - start),
        stop + len(RECORD_END),
    )


def _block_bounds(read: ReadFn, offset: int) -> tuple[int, int] | None:
    size = 2048
    while header := _HEADER_PATTERN.match(data := read(offset, size)):
        if data.startswith(b"\r\n", header.end()):
            length_match = _CONTENT_LENGTH_PATTERN.search(header[0])
            start = offset + header.end() + 2
            return (start, start + int(length_match[1])) if length_match else None
        if len(data) < size or b"\n" in data[header.end() :]:
            break
        size *= 4
    return None


def _inflate(read: ReadFn, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield decompressed chunks of the gzip member at `offset`, each with the file offset reached so far."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        data = read(offset, 8192)
        if not data:
            raise zlib.error("the file ends inside a gzip member")
        offset += len(data)
        yield decompressor.decompress(data), offset - len(decompressor.unused_data)
