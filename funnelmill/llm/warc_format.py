"""Serialise WARC 1.1 records (ISO 28500) and parse them from a stream."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

END = b"\r\n\r\n"

# Standard WARC-Profile URI for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class BrokenArchive(ValueError):
    """Raised when a stream is not a valid sequence of complete WARC records."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def compute_payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 of ``payload``, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """Return a deterministic record URI for the page, so that a retried task writes identical bytes."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialise a response record, or a revisit record without the payload if ``refers_to`` is set."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + END + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[^!-~]+", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{compute_payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id(refers_to),
        }
        fields["Refers-To-Page-ID"] = refers_to
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", lines.encode(), END, block, END])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise BrokenArchive(f"Expected a record, found {line[:40]!r}.")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(raw))):
            raise BrokenArchive("A header has no end.")
        raw += line
    fields = parse_fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise BrokenArchive("A record has no valid Content-Length.")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block after ``header`` in chunks. It is delimited only by Content-Length, not by content."""
    remaining = int(header.fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise BrokenArchive("A record is cut off.")
        remaining -= len(chunk)
        yield chunk
