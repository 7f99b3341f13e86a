"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

LINE_END = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return RESPONSE_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response, stripping any chunked framing, chunk extensions and trailers."""
    headers, separator, body = block.partition(2 * LINE_END)
    if not separator:
        raise MalformedRecordError("the HTTP header does not end")
    if not CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while chunk_header := CHUNK_HEADER_PATTERN.match(body, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if end > len(body) or body[end : end + 2] != LINE_END:
            break
        chunks.append(body[chunk_header.end() : end])
        offset = end + 2
    raise MalformedRecordError("the chunked framing is broken")


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is ``None``."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + 2 * LINE_END, level=1, wbits=31)


def unpack_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise MalformedRecordError("a record has no version line")
            fields = _read_fields(stream)
            length = parse_int_field(fields, "content-length")
            if length is None or len(block := _read_up_to(stream, length)) < length:
                raise MalformedRecordError("the archive ends inside a record")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("the compressed stream is broken") from error


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    value = fields.get(name)
    if value is not None and not re.fullmatch(r"[0-9]{1,18}", value):
        raise MalformedRecordError(f"{name} is no number")
    return value and int(value)


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
