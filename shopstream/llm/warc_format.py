"""Encode and parse WARC records (ISO 28500) in uncompressed or gzipped files.

Each record is written as its own gzip member. The member's length is stored in a gzip extra field, which other
readers ignore, so that a record's content block can be skipped without decompressing it.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

END_OF_HEAD = b"\r\n\r\n"

# Gzip header prefix with one extra field, `ML`. Its 8-byte value follows and holds the remaining member length.
_SIZED_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_HEADER_BYTES = 10
_GZIP_WINDOW = 31
_HEAD_READ_BYTES = 512
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")

# Header fields keyed by lowercase name, and a lazy block reader that is valid only until the iterator advances.
Record = tuple[dict[str, str], Callable[[], bytes]]


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting null fields and percent-encoding control characters in values."""
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), END_OF_HEAD, block, END_OF_HEAD]
    )
    member = zlib.compress(record, level, _GZIP_WINDOW)[_GZIP_HEADER_BYTES:]
    return _SIZED_MEMBER_HEADER + len(member).to_bytes(8, "little") + member


def scan_records(file: BinaryIO, file_size: int) -> Iterator[Record]:
    """Yield the records in a file of `file_size` bytes. Raise an error if it is truncated or not valid WARC."""
    offset = 0
    while offset < file_size:
        file.seek(offset)
        prefix = file.read(len(_SIZED_MEMBER_HEADER) + 8)
        if not prefix.startswith(_SIZED_MEMBER_HEADER):
            file.seek(offset)
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            return
        offset += len(prefix) + int.from_bytes(
            prefix[len(_SIZED_MEMBER_HEADER) :], "little"
        )
        if offset > file_size:
            raise ValueError("the last record is cut off")
        yield _sized_record(file, prefix, offset)


def _parse_head(header: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the head of a record: {header[:40]!r}")
    return fields


def _sized_record(file: BinaryIO, gzip_header: bytes, end: int) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    buffer = bytearray(decompressor.decompress(gzip_header))
    while END_OF_HEAD not in buffer and file.tell() < end:
        buffer += decompressor.decompress(
            file.read(min(max(_HEAD_READ_BYTES, len(buffer)), end - file.tell()))
        )
    header, _, block_prefix = bytes(buffer).partition(END_OF_HEAD)
    fields = _parse_head(header)

    def read_block() -> bytes:
        block = block_prefix + decompressor.decompress(file.read(end - file.tell()))
        if not decompressor.eof:
            raise ValueError("a record does not end where it should")
        return block[: int(fields["content-length"])]

    return fields, read_block


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    """Sequentially scan records written by other tools. Skipped blocks are still decompressed, then discarded."""
    while version := stream.readline(_HEAD_READ_BYTES):
        if version.isspace():
            continue
        lines = [version]
        while version.startswith(b"WARC/") and (line := stream.readline()).strip(
            b"\r\n"
        ):
            lines.append(line)
        fields = _parse_head(b"\r\n".join(line.rstrip(b"\r\n") for line in lines))
        length = int(fields["content-length"])
        end = stream.tell() + length
        yield fields, lambda length=length: stream.read(length)
        stream.seek(end)
        if not stream.read(1):
            raise ValueError("the last record is cut off")
