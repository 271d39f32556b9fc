"""Serialize and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 2**24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNK_END = re.compile(rb"\r\n")

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block as one WARC record."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercased names) and content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("a record does not start with a version line")
        fields, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]{1,10}", length):
            raise FramingError("a record has no valid length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise FramingError("the file ends inside a record")
        yield fields, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise FramingError("unfinished HTTP header")
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, delimiter = [], header_end
    while delimiter and (chunk_header := _CHUNK_START.match(message, delimiter.end())):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(message[chunk_header.end() : chunk_header.end() + size])
        delimiter = _CHUNK_END.match(message, chunk_header.end() + size)
    raise FramingError("broken chunk framing")
