"""Encode, parse and validate WARC records (ISO 28500), resynchronizing at the next valid record after corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

MAX_RECORD_BYTES = 2**30

# A record starts with either a gzip member header (deflate) or a WARC version line.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")

_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**14


class CorruptRecordError(Exception):
    """A record or gzip member failed the check named in the message. `rescued` holds any recovered records."""

    def __init__(self, check: str, recovered: Sequence[Record] = ()) -> None:
        super().__init__(check)
        self.rescued = list(recovered)


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Segment:
    """A byte range from `start` to `end` that holds valid `records` or corrupt data, whose first error is `damage`.

    A corrupt multi-record gzip member has both: `damage` is set, and `records` holds those that are still valid.
    """

    start: int
    end: int
    records: list[Record]
    damage: str | None = None


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding its length and block digest. A compressed record is its own gzip member."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **integrity_fields}.items()
    )
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END
    return gzip.compress(record, compresslevel=3, mtime=0) if compress else record


def scan_segments(
    file: BinaryIO, start: int, largest: int = MAX_RECORD_BYTES
) -> Iterator[Segment]:
    """Yield non-overlapping segments that cover a seekable file from `start` to EOF.

    After a failed check, scanning resumes at the next byte rather than at the record's declared end, so a
    truncated record or an incorrect length cannot cause valid records to be skipped.
    """
    size = file.seek(0, io.SEEK_END)
    offset = start
    damage = None
    recovered = []
    recovered_ids = set()
    while offset < size:
        try:
            segment = _read_segment_at(file, offset, size, largest)
        except CorruptRecordError as error:
            if error.rescued:
                if damage:
                    yield Segment(start, offset, recovered, damage)
                start, damage, recovered, recovered_ids = (
                    offset,
                    None,
                    error.rescued,
                    _ids(error.rescued),
                )
            offset, damage = _find_next_candidate_offset(
                file, offset + 1, size
            ), damage or str(error)
            continue
        # Deflate stores incompressible data verbatim, so the scan may find an already recovered record again.
        if not _ids(segment.records) <= recovered_ids:
            if damage:
                yield Segment(start, offset, recovered, damage)
            yield segment
            start, damage, recovered = segment.end, None, []
        elif not damage:
            damage = "repeated_record"
        offset = segment.end
    if damage:
        yield Segment(start, size, recovered, damage)


def _ids(records: Sequence[Record]) -> set[str]:
    return {record.fields["warc-record-id"] for record in records}


def _find_next_candidate_offset(file: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, _CHUNK_BYTES):
        file.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            file.read(_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return offset + match.start()
    return size


def _read_segment_at(file: BinaryIO, offset: int, size: int, largest: int) -> Segment:
    """Read the uncompressed record, or the valid records of the gzip member, that starts at `offset`."""
    file.seek(offset)
    is_gzip_member = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if is_gzip_member:
        records, damage = _parse_member_records(_decompress_member(file, largest))
    else:
        records = [_parse_record(file, size, largest)]
        damage = None
    if not records:
        raise CorruptRecordError(damage or "no_version_line")
    return Segment(offset, file.tell(), records, damage)


def _parse_member_records(content: bytes) -> tuple[list[Record], str | None]:
    """Return the valid records of a decompressed gzip member and the first failed check, if any."""
    member = io.BytesIO(content)
    records = []
    damage = None
    while (offset := member.tell()) < len(content):
        try:
            records.append(_parse_record(member, len(content), len(content)))
        except CorruptRecordError as error:
            damage, next_match = damage or str(error), _VERSION_LINE.search(
                content, offset + 1
            )
            member.seek(next_match.start() if next_match else len(content))
    return records, damage


def _decompress_member(file: BinaryIO, largest: int) -> bytes:
    """Decompress the gzip member at the current position, leaving the file positioned at the end of the member."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise CorruptRecordError("truncated", _recover_records(bytes(content)))
        snapshot = decompressor.copy()
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            # A failed call returns no partial output, so replay the chunk byte by byte up to the error.
            with suppress(zlib.error):
                for byte in chunk:
                    content += snapshot.decompress(bytes([byte]))
            raise CorruptRecordError(
                "bad_gzip_member", _recover_records(bytes(content))
            ) from None
        if len(content) > largest:
            raise CorruptRecordError("too_large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _recover_records(content: bytes) -> list[Record]:
    """Recover the digest-verified records of a corrupt member. If only one record parses, assume it is corrupt."""
    records, _ = _parse_member_records(content)
    verified = [
        record
        for record in records
        if _parse_block_digest(record.fields)[0] in _DIGEST_ALGORITHMS
    ]
    return verified if len(records) > 1 else []


def _parse_record(file: BinaryIO, size: int, largest: int) -> Record:
    if not _VERSION_LINE.fullmatch(file.readline(_MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no_version_line")
    fields = _parse_fields(file)
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    length = int(fields["content-length"])
    if file.tell() + length + len(_RECORD_END) > size:
        raise CorruptRecordError("truncated")
    if length > largest:
        raise CorruptRecordError("too_large")
    block = file.read(length)
    if file.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptRecordError("bad_length")
    if not _matches_digest(block, *_parse_block_digest(fields)):
        raise CorruptRecordError("bad_digest")
    return Record(fields, block)


def _parse_fields(file: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not text.endswith("\r\n"):
            raise CorruptRecordError("bad_header")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
        if (
            not colon
            or not re.fullmatch(r"[\w.-]+", name)
            or (name in fields and name in _MANDATORY_FIELDS)
        ):
            raise CorruptRecordError("bad_header")
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return fields


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str]:
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm, value


def _matches_digest(block: bytes, algorithm: str, expected: str) -> bool:
    """Check a block against its expected hex or base32 digest. A missing digest or unknown algorithm passes."""
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
