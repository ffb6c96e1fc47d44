"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
# Bytes read past the end of a gzip member are copied, so the read size should not be much larger than a member.
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """An archive is cut short, is not framed as its headers say, or does not match its digests."""


class WarcRecord(NamedTuple):
    """A WARC record: the byte offset of its gzip member, its header fields by lowercase name, and its content block."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP header fields and payload. For a non-HTTP record, the whole block is the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(BLANK_LINE)
        return _parse_fields(header), payload


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting None fields and adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**fields, **block_fields}.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield verified records from an archive in a single sequential pass, holding one record in memory at a time."""
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.offset
        try:
            record = WarcRecord(offset, *_parse_member(reader.inflate_next()))
            _verify_digest(record.fields.get("warc-block-digest"), record.block)
            if (
                record.fields.get("warc-type") != "revisit"
                and "warc-truncated" not in record.fields
            ):
                _verify_digest(
                    record.fields.get("warc-payload-digest"), record.http_message()[1]
                )
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"The record at byte {offset} is damaged: {error}"
            ) from error
        yield record


class _GzipMemberReader:
    """Reads consecutive gzip members from a stream. A member's end offset is only known after decompressing it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self.offset = 0

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        return bool(self._pending)

    def inflate_next(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise ValueError("the archive ends inside it")
            chunk = decompressor.decompress(self._pending)
            self.offset += len(self._pending) - len(decompressor.unused_data)
            self._pending = decompressor.unused_data
            yield chunk


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into header fields and a block. Decompression stops once the declared length is exceeded."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if BLANK_LINE in buffer or len(buffer) > _MAX_HEADER_BYTES:
            break
    header, separator, body = buffer.partition(BLANK_LINE)
    fields = _parse_fields(header)
    if not (
        separator
        and header.startswith(b"WARC/")
        and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("it has no WARC header with a length")

    length = int(fields["content-length"])
    for chunk in chunks:
        body += chunk
        if len(body) > length + len(BLANK_LINE):
            break
    if body[length:] != BLANK_LINE:
        raise ValueError(f"its block does not end after {length} bytes")
    return fields, bytes(body[:length])


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(expected_digest: str | None, data: bytes) -> None:
    """Verify ``data`` against a digest of the form ``algorithm:value``, where the value is hex or Base32 encoded."""
    if expected_digest is None:
        return
    algorithm, _, value = expected_digest.lower().partition(":")
    digest = hashlib.new(algorithm.replace("-", ""), data).digest()
    if value != digest.hex() and value.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise ValueError(f"it does not match its digest {expected_digest}")
