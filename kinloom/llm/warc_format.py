"""Encode and decode WARC 1.1 records (ISO 28500)."""

import gzip
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 4


class CorruptArchive(ValueError):
    """Raised when an archive is malformed or truncated."""


def encode_fields(fields: Mapping[str, object]) -> bytes:
    """Encode fields as ``name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member, so a reader can start at any record."""
    head = (
        b"WARC/1.1\r\n"
        + encode_fields({**headers, "Content-Length": len(block)})
        + b"\r\n"
    )
    return gzip.compress(head + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0)


def parse_fields(lines: Iterable[bytes]) -> dict[str, list[str]]:
    """Parse lines into lists of values keyed by lowercased field name. Indented lines continue the previous value."""
    fields, values = defaultdict(list), None
    for line in lines:
        text = line.decode(errors="replace")
        if text.startswith((" ", "\t")) and values:
            values[-1] = f"{values[-1]} {text.strip()}".strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            values = fields[name.strip().lower()]
            values.append(value.strip())
    return dict(fields)


def decode_records(
    stream: BinaryIO, name: str
) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's headers and block from an uncompressed stream, keeping one record in memory at a time."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchive(f"{name}: a record starts with {version_line[:40]!r}")
        headers = parse_fields(takewhile(bytes.strip, stream))
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchive(
                f"{name}: record {headers.get('warc-record-id')} has no length or is cut off"
            )
        yield headers, block
