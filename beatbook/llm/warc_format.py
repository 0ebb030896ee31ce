"""Serialise and parse WARC records (ISO 28500): one gzip member per record, length-framed and verified by digests."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

MAX_RECORD_BYTES = 2**30

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 2**14


class CorruptRecordError(ValueError):
    """A record that cannot be decompressed, is framed wrongly or does not match its digests."""


@dataclass(frozen=True)
class WarcRecord:
    """A verified record with lowercase field names. Without an HTTP message, the payload is the whole block."""

    fields: Mapping[str, str]
    http_fields: Mapping[str, str]
    payload: bytes


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, adding the block's digest and length to the header fields."""
    framing = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            header("WARC/1.1", {**fields, **framing}) + block + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def read_records(
    archive: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, WarcRecord | CorruptRecordError]]:
    """Yield each gzip member's offset with its parsed record or error. Only one record is in memory at a time.

    If a member cannot be decompressed, reading resumes at the next one that can.
    """
    offset, pending, is_resyncing = 0, b"", False
    while pending := pending or archive.read(_CHUNK_BYTES):
        try:
            member, pending = _decompress_member(pending, archive, max_bytes)
        except CorruptRecordError as error:
            if not is_resyncing:
                yield offset, error
            pending, is_resyncing = _seek_member(archive, offset + 1), True
        else:
            is_resyncing = False
            try:
                yield offset, _parse_record(member)
            except CorruptRecordError as error:
                yield offset, error
        offset = archive.tell() - len(pending)


def _decompress_member(
    pending: bytes, archive: BinaryIO, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress one gzip member and return it with any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    member = bytearray()
    while pending:
        try:
            member += decompressor.decompress(pending)
        except zlib.error as error:
            raise CorruptRecordError(f"bad gzip data: {error}") from error
        if len(member) > max_bytes:
            raise CorruptRecordError(f"the record has more than {max_bytes:,} bytes")
        if decompressor.eof:
            return bytes(member), decompressor.unused_data
        pending = archive.read(_CHUNK_BYTES)
    raise CorruptRecordError("the archive ends inside a record")


def _seek_member(archive: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip magic number and return the buffered bytes starting there."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(member: bytes) -> WarcRecord:
    warc_header, _, body = member.partition(_HEADER_TERMINATOR)
    if not warc_header.startswith(b"WARC/"):
        raise CorruptRecordError("the member holds no WARC record")
    fields = _parse_headers(warc_header)
    length = fields.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _HEADER_TERMINATOR:
        raise CorruptRecordError("the block does not end where Content-Length says")
    payload = block = body[: int(length)]
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    # Skip revisit, truncated and segmented records: their payload digest covers the full content, which they lack.
    if fields.get("warc-type") != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(payload, fields.get("warc-payload-digest"), "payload")
    return WarcRecord(fields, _parse_headers(http_header), payload)


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verify_digest(content: bytes, labelled_digest: str | None, part_name: str) -> None:
    """Verify the content against an optional digest, formatted as ``algorithm:value`` in hex or base32."""
    if labelled_digest is None:
        return
    algorithm, _, expected = labelled_digest.lower().partition(":")
    try:
        digest = hashlib.new(algorithm.replace("-", ""), content).digest()
    except (ValueError, TypeError) as error:
        raise CorruptRecordError(f"unknown digest algorithm {algorithm!r}") from error
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise CorruptRecordError(f"the {part_name} does not match its digest")
