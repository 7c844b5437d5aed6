"""Serialize WARC records (ISO 28500) and recover them from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

# Gzip members that decompress beyond this size are quarantined to avoid exhausting task memory.
MAX_MEMBER_BYTES = 1 << 30

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_HEADER_FIELD_PATTERN = re.compile(rb"([\w.-]+):((?:[^\r\n]++|\r\n[ \t])*+)\r\n")
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_DECOMPRESS_CHUNK_BYTES = 1 << 14


@dataclass(frozen=True)
class WarcRecord:
    """A validated record. `start` and `end` are file offsets of the record or its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


@dataclass(frozen=True)
class CorruptRange:
    """A quarantined byte range [`start`, `end`) and the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class _WarcValidationError(Exception):
    """Raised when the bytes at an offset are not a valid gzip member or WARC record."""


def build_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting None-valued fields and adding the block's length and digest."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def recover_records(
    archive: bytes, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records of a plain or gzipped archive, and corrupt ranges for the rest.

    After a validation failure, parsing resumes at the next gzip header or version line that starts
    a valid member or record. A complete record nested inside a corrupt one is also yielded.
    """
    offset, corrupt_range = 0, None
    while offset < len(archive):
        try:
            if archive.startswith(_GZIP_MAGIC, offset):
                content, end = _decompress_member(archive, offset, max_member_bytes)
                member_entries = recover_records(content, max_member_bytes=0)
                entries = (
                    replace(entry, start=offset, end=end) for entry in member_entries
                )
            else:
                entries = [_parse_record(archive, offset)]
                end = entries[0].end
        except _WarcValidationError as error:
            corrupt_range = corrupt_range or CorruptRange(
                offset, len(archive), str(error)
            )
            next_match = _RECORD_START_PATTERN.search(archive, offset + 1)
            offset = next_match.start() if next_match else len(archive)
            continue
        if corrupt_range:
            yield replace(corrupt_range, end=offset)
        yield from entries
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _decompress_member(
    archive: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Return a gzip member's content and end offset, verifying its checksum and length."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := archive[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
            raise _WarcValidationError("truncated member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _WarcValidationError("corrupt member") from error
        if len(content) > max_bytes:
            raise _WarcValidationError("oversized member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(archive: bytes, start: int) -> WarcRecord:
    if not (line := _VERSION_LINE_PATTERN.match(archive, start)):
        raise _WarcValidationError("no version line")
    fields, offset = {}, line.end()
    while line := _HEADER_FIELD_PATTERN.match(archive, offset):
        value = _LINE_FOLDING_PATTERN.sub(" ", line[2].decode(errors="replace"))
        fields[line[1].decode().lower()] = value.strip(" \t")
        offset = line.end()
    if not archive.startswith(b"\r\n", offset):
        raise _WarcValidationError("malformed header")
    if not _MANDATORY_FIELDS <= fields.keys():
        raise _WarcValidationError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _WarcValidationError("wrong length")
    block_end = offset + 2 + int(fields["content-length"])
    if not archive.startswith(_DOUBLE_CRLF, block_end):
        raise _WarcValidationError("wrong length")
    block = archive[offset + 2 : block_end]
    if not _verify_digest(block, fields.get("warc-block-digest", "")):
        raise _WarcValidationError("wrong digest")
    return WarcRecord(start, block_end + len(_DOUBLE_CRLF), fields, block)


def _verify_digest(block: bytes, digest_header: str) -> bool:
    """Check a hex or Base32 digest. Return True if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return expected.rstrip("=") in encoded_digests
