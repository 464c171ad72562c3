"""Parse legacy ARC records (versions 1 and 2), and parse and serialize WARC records."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# The fields of an ARC header line. Old crawlers left unescaped spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S+:.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>\d{12,17}) (?P<type>.*?)"
)
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d+)\r?\n"),
    # Result code, checksum, redirect location, offset and file name come before the length.
    2: re.compile(_ARC_HEADER_PREFIX + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d+)\r?\n"),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_MAX_LINE_BYTES = 1 << 20
_READ_SIZE = 1 << 24


class ArcRecord(NamedTuple):
    """An ARC record, or a parse ``error``, with its byte offset in the uncompressed file."""

    offset: int
    error: str | None = None
    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    block: bytes = b""

    @property
    def warc_type(self) -> str:
        """The WARC type: metadata for a file header, response for HTTP, otherwise resource."""
        if self.url.startswith("filedesc:"):
            return "metadata"
        return "response" if self.block.startswith(b"HTTP/") else "resource"


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Read an ARC file by its declared lengths.

    Each damaged stretch gives one error, and reading goes on at the next valid header line.
    """
    version, skipping, offset = 1, False, 0
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            is_file_header = line.startswith(b"filedesc:")
            header = _ARC_HEADERS[1 if is_file_header else version].fullmatch(line)
            if not (header and (date := _parse_timestamp(header["date"]))):
                if line.strip() and not skipping:
                    skipping = True
                    yield ArcRecord(start, "bad header line")
                continue
            block, skipping = _read_chunked(stream, int(header["length"])), False
            offset += len(block)
            if len(block) < int(header["length"]):
                yield ArcRecord(start, "shorter than declared")
                return
            if is_file_header:
                version = 2 if block.startswith(b"2 ") else 1
            content_type = (
                "text/plain"
                if is_file_header
                else _escape_non_printable(header["type"])
            )
            url = _escape_non_printable(header["url"]).replace(" ", "%20")
            yield ArcRecord(
                start, None, url, header["ip"].decode(), date, content_type, block
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, "broken compression")


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, with lowercase names, and content block of each record in a WARC file."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}.")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = _read_chunked(stream, int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"{headers.get('warc-record-id')} does not have its declared length."
            )
        yield headers, block


def serialize_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record as its own gzip member, to allow random access by offset."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block), 4, mtime=0
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers, if any, and its raw payload."""
    match = _HTTP_HEAD.match(block)
    return (match[0], block[match.end() :]) if match else (b"", block)


def digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest with a ``sha1:`` prefix, as used in web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _read_chunked(stream: BinaryIO, length: int) -> bytes:
    """Read in chunks, so a corrupt length cannot allocate more memory than the file contains."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_SIZE))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_timestamp(digits: bytes) -> str | None:
    padded = digits.ljust(14, b"0")
    parts = [int(padded[start : start + 2]) for start in range(4, 14, 2)]
    try:
        return f"{datetime(int(padded[:4]), *parts).isoformat()}Z"
    except ValueError:
        return None


def _escape_non_printable(field: bytes) -> str:
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % ord(match[0]), field).decode()
