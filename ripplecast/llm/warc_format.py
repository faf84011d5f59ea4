"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
# Payloads that decompress past this limit are reported as corrupt to avoid exhausting task memory.
MAX_DECOMPRESSED_BYTES = 1 << 28

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHARSET_SNIFF_BYTES = 1024


class Message(NamedTuple):
    """A WARC or HTTP message, consisting of a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def header(self, name: str) -> str | None:
        """Return the first value of the named header (case-insensitive), or None if absent."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


def parse_message(data: bytes, protocol: str) -> Message:
    """Parse a message, splitting the headers from the body at the first blank line.

    Raises ValueError if ``data`` is not a ``protocol`` message.
    """
    separator = _BLANK_LINE.search(data)
    if not separator or not data.startswith(f"{protocol}/".encode()):
        raise ValueError(f"no {protocol} header")
    header_text = data[: separator.start()].decode(errors="replace")
    first_line, *lines = re.split(r"\r?\n(?![ \t])", header_text)
    fields = (line.partition(":") for line in lines)
    headers = [
        (name.strip(), re.sub(r"\r?\n\s+", " ", value).strip())
        for name, _, value in fields
    ]
    return Message(first_line, headers, data[separator.end() :])


def parse_record(data: bytes) -> Message:
    """Parse a WARC record and trim its body to Content-Length. Raise ValueError if corrupt."""
    record = parse_message(data, "WARC")
    length = _content_length(record)
    if len(record.body) < length:
        raise ValueError("record is cut short")
    return record._replace(body=record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting headers whose value is None."""
    fields = [f"{name}: {value}" for name, value in headers if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), RECORD_END, block, RECORD_END])


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield raw records from a WARC stream, resuming at the next record after corrupt data."""
    for line in stream:
        if not line.strip():
            continue
        header_lines = [line]
        while header_lines[-1].strip():
            line = stream.readline()
            if line.startswith(b"WARC/"):
                yield b"".join(header_lines)
                header_lines = []
            header_lines.append(line)
        header_bytes = b"".join(header_lines)
        try:
            length = _content_length(parse_message(header_bytes, "WARC"))
        except ValueError:
            yield header_bytes
        else:
            block = stream.read(length)
            yield header_bytes + block + (RECORD_END if len(block) == length else b"")


def digest(data: bytes) -> str:
    """Compute a digest in the conventional WARC format, Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a Base32 or hexadecimal digest.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if len(expected) == 2 * len(actual) and not expected.endswith("="):
        return expected == actual.hex()
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def decode_body(response: Message) -> str:
    """Decode an HTTP response body to text, handling chunked encoding, compression and charset."""
    body = response.body
    if "chunked" in (response.header("Transfer-Encoding") or "").lower():
        body = _decode_chunked_body(body)
    encoding = (response.header("Content-Encoding") or "identity").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress_body(body)
    elif encoding != "identity":
        raise ValueError(f"unknown content encoding {encoding}")
    hints = f"{response.header('Content-Type')} {body[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    charset_match = _CHARSET.search(hints)
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _content_length(record: Message) -> int:
    length = record.header("Content-Length") or ""
    if not re.fullmatch(r"[0-9]{1,10}", length):
        raise ValueError("no valid Content-Length")
    return int(length)


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.match(rb"[0-9a-fA-F]{1,8}\b", stream.readline()):
        if not int(size_match[0], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[0], 16)))
        stream.readline()
    raise ValueError("chunked payload is damaged")


def _decompress_body(body: bytes) -> bytes:
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError("compressed payload is damaged") from error
    if not decompressor.eof:
        raise ValueError("compressed payload is cut short or too large")
    return decompressed
