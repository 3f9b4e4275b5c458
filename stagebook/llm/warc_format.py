"""Read and write WARC 1.1 (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked")
_CHUNK_START = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``error`` is set if parsing or validation failed.

    ``offset`` is the byte offset of its gzip member. ``payload`` is the content block with any HTTP headers
    stripped and chunked transfer encoding decoded.
    """

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _MalformedRecordError(Exception):
    """Raised when the input cannot be parsed as a complete WARC record."""


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding its block digest and length and omitting None-valued headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP
    )


def records(stream: BinaryIO) -> Iterator[Record]:
    """Stream the records of an archive, holding one in memory at a time.

    A corrupt region yields a single error record, and reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(stream)
    in_corrupt_region = False
    while reader.begin():
        try:
            while reader.has_more():
                yield _read_next_record(reader)
                reader.release()
                in_corrupt_region = False
        except (_MalformedRecordError, zlib.error) as error:
            if not in_corrupt_region:
                yield Record(reader.offset, {}, None, str(error))
            in_corrupt_region = True
            reader.skip_damage()


class _GzipMemberReader:
    """Reads the gzip members of a stream, decompressing them on demand."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP)
        # Buffer of compressed bytes starting at ``_position``; the decompressor has consumed the first ``_fed``.
        self._stored = bytearray()
        self._position = 0
        self._fed = 0
        self._plain = bytearray()

    def begin(self) -> bool:
        """Advance to the next member. Return False at the end of the stream."""
        self._drop(self._fed)
        self.offset, self._inflater, self._plain = (
            self._position,
            zlib.decompressobj(_GZIP),
            bytearray(),
        )
        return bool(self._stored) or self._load()

    def release(self) -> None:
        """Discard consumed input to bound memory use when a member contains many records."""
        self._drop(self._fed)

    def has_more(self) -> bool:
        """Return whether the member has unread bytes. Its CRC is verified on reaching the end."""
        while not self._plain and self._inflate():
            pass
        return bool(self._plain)

    def read(self, size: int) -> bytes:
        while len(self._plain) < size:
            if not self._inflate():
                raise _MalformedRecordError(
                    "the block is shorter than its Content-Length"
                )
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def read_header(self) -> bytes:
        while (end := self._plain.find(_BLANK_LINE)) < 0:
            if len(self._plain) > _MAX_HEADER_BYTES or not self._inflate():
                raise _MalformedRecordError("the header has no end")
        return self.read(end + len(_BLANK_LINE))

    def skip_damage(self) -> None:
        """Discard the current member and advance to the next gzip magic number."""
        self._drop(1 if self._position == self.offset else 0)
        while (magic_index := self._stored.find(_GZIP_MAGIC)) < 0:
            self._drop(max(len(self._stored) - len(_GZIP_MAGIC), 0))
            if not self._load():
                break
        self._drop(magic_index if magic_index >= 0 else len(self._stored))

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        if self._fed == len(self._stored) and not self._load():
            raise _MalformedRecordError("the file ends inside a record")
        chunk = self._stored[self._fed : self._fed + _INFLATE_BYTES]
        self._plain += self._inflater.decompress(chunk)
        self._fed += len(chunk) - len(self._inflater.unused_data)
        return True

    def _load(self) -> bool:
        data = self._stream.read(_READ_BYTES)
        self._stored += data
        return bool(data)

    def _drop(self, size: int) -> None:
        del self._stored[:size]
        self._position, self._fed = self._position + size, 0


def _read_next_record(reader: _GzipMemberReader) -> Record:
    headers = _parse_headers(reader.read_header())
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _MalformedRecordError("the record has no valid Content-Length")
    block = reader.read(int(headers["content-length"]))
    if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _MalformedRecordError("the block doesn't end at its Content-Length")
    reader.has_more()

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, body = (
        re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1) if is_http else (b"", block)
    )
    payload = _decode_chunked_body(body) if _CHUNKED.search(http_headers) else body
    # The payload digest of a revisit or truncated record covers bytes that the record doesn't contain.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    error = _check_digest("block", headers, block)
    # The standard hashes the dechunked payload, but many crawlers hash the raw body.
    if has_full_payload and not error and _check_digest("payload", headers, payload):
        error = _check_digest("payload", headers, body)
    return Record(reader.offset, headers, payload, error)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. Return the body unchanged if it is malformed or incomplete."""
    content, end = bytearray(), 0
    while chunk_header := _CHUNK_START.match(body, end):
        if not (size := int(chunk_header[1], 16)):
            return bytes(content)
        end = chunk_header.end() + size
        content += body[chunk_header.end() : end]
    return body


def _parse_headers(raw: bytes) -> dict[str, str]:
    version, *lines = (
        re.sub(r"\r\n[ \t]+", " ", raw.decode(errors="replace"))
        .strip("\r\n")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise _MalformedRecordError("the member doesn't begin with a WARC version")
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _check_digest(part: str, headers: Mapping[str, str], data: bytes) -> str | None:
    """Verify the base32 or hexadecimal digest of ``part``, if present. Return an error message or None."""
    if f"warc-{part}-digest" not in headers:
        return None
    label, _, expected = headers[f"warc-{part}-digest"].partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _ALGORITHMS:
        return f"the {part} digest has an unknown algorithm"
    digest = hashlib.new(algorithm, data).digest()
    matches = expected.upper().rstrip("=") in (
        digest.hex().upper(),
        base64.b32encode(digest).decode().rstrip("="),
    )
    return None if matches else f"the {part} digest doesn't match"
