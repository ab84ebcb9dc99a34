"""Parse and serialize individual WARC records, and decode the HTTP responses they contain."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

RECORD_TERMINATOR = "\r\n\r\n"

# Reject bodies that decompress beyond this size, so they cannot exhaust a task's memory.
MAX_BODY_BYTES = 256 << 20

Headers = list[tuple[str, str]]


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed or decoded. The message gives the reason."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, headers and a body."""

    first_line: str
    headers: Headers
    body: bytes
    # The first value of each header, keyed by lowercase header name.
    fields: dict[str, str]

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> "Message":
        """Split headers from body at the first blank line. Accepts bare LFs and folded headers."""
        if not data.startswith(f"{protocol}/".encode()):
            raise MalformedRecordError(f"no {protocol} header")
        stream, headers = io.BytesIO(data), []
        first_line = _decode_header_line(stream.readline())
        while line := _decode_header_line(stream.readline()):
            if line[0] in " \t" and headers:
                headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
        fields = {name.lower(): value for name, value in reversed(headers)}
        return cls(first_line, headers, stream.read(), fields)


def _decode_header_line(line: bytes) -> str:
    try:
        text = line.decode()
    except UnicodeDecodeError:
        text = line.decode("latin-1")
    return text.rstrip("\r\n").replace("\r", " ")


def parse_content_length(record: Message) -> int:
    """Return the block length declared in the record's Content-Length header."""
    length = record.fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        raise MalformedRecordError("no Content-Length")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse one WARC record into a message whose body is the record's content block."""
    record = Message.parse(data, "WARC")
    length = parse_content_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("block is cut off")
    return Message(
        record.first_line, record.headers, record.body[:length], record.fields
    )


def format_record(headers: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join(
        [head.encode(), RECORD_TERMINATOR.encode(), block, RECORD_TERMINATOR.encode()]
    )


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected == digest.hex() or expected.rstrip("=") == base32_digest.rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        # Many crawlers store the body de-chunked but keep the header; others truncate it.
        return b"".join(chunks) or body
    return b"".join(chunks)


def decode_transfer_encoding(response: Message) -> bytes:
    """Return the response body with any chunked transfer encoding removed."""
    is_chunked = "chunked" in response.fields.get("transfer-encoding", "").lower()
    return _decode_chunked(response.body) if is_chunked else response.body


def decode_response_body(response: Message) -> bytes:
    """Return the response body, de-chunked and decompressed."""
    payload = decode_transfer_encoding(response)
    encoding = response.fields.get("content-encoding", "").lower().removeprefix("x-")
    if (
        encoding in ("", "identity")
        or encoding == "gzip"
        and not payload.startswith(b"\x1f\x8b")
    ):
        return payload
    if encoding not in ("gzip", "deflate"):
        raise MalformedRecordError("unsupported Content-Encoding")
    # Try a gzip or zlib header first, then raw deflate, which some servers send as "deflate".
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise MalformedRecordError("body is too large")
        return content
    raise MalformedRecordError("body does not decompress")
