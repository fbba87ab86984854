"""Detect CSV record boundaries on executors. Field splitting and casting are left to Spark.

A task that starts mid-file cannot distinguish a record delimiter from a quoted line break. Every line starts either
inside or outside quotes, so the task scans its byte range from both states and the correct one is resolved later.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

from stackroom.sources.file_tasks import Batches, resolve_filesystem

# A quote only opens a quoted field at the start of the field. Anywhere else it is a literal character.
_RECORD_PATTERN = re.compile(rb'(?:[^"\n]+|(?<![^,\n])(?:"[^"]*"?)+|")+')
_BATCH_BYTES = 4 * 2**20
# These bytes are not valid UTF-8, so compressed working copies can be detected without a file extension.
_GZIP_MAGIC = b"\x1f\x8b\x08"


def follow_quotes(zone: str, range_bytes: int, batches: Batches) -> Batches:
    """Scan the lines of `path` that start within `range_bytes` of `cut`, starting outside and then inside quotes.

    For both states, add the offset after the first record (`first_ends`) and the final quote state (`end_inside`).
    """
    system, root = resolve_filesystem(zone)

    def scan_range(
        path: str, cut: int, size_bytes: int
    ) -> list[tuple[int | None, bool]]:
        if size_bytes <= range_bytes:
            return [(None, False)] * 2
        with io.BufferedReader(system.open_input_file(f"{root}/{path}")) as file:
            if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                return [(None, False)] * 2
            file.seek(0)
            start, lines = _read_whole_lines(file, cut, cut + range_bytes)
        return [
            _scan_record_boundaries(lines, start),
            _scan_record_boundaries(b'"' + lines, start - 1),
        ]

    for batch in batches:
        range_scans = [
            scan_range(**row)
            for row in batch.select(["path", "cut", "size_bytes"]).to_pylist()
        ]
        first_ends, end_states = (
            [[scan[i] for scan in scans] for scans in range_scans] for i in (0, 1)
        )
        scanned_batch = batch.append_column(
            "first_ends", pa.array(first_ends, pa.list_(pa.int64()))
        )
        yield scanned_batch.append_column(
            "end_inside", pa.array(end_states, pa.list_(pa.bool_()))
        )


def read_pieces(zone: str, kept: list[str], batches: Batches) -> Batches:
    """Yield each `record` of `path` from `start` to `end` with the `kept` columns. Skip empty lines and the header."""
    system, root = resolve_filesystem(zone)
    for batch in batches:
        split_indices, records, buffered_bytes = [], [], 0
        for split_index, split in enumerate(batch.to_pylist()):
            for chunk in _read_split_records(
                system, f"{root}/{split['path']}", split["start"], split["end"]
            ):
                split_indices += [split_index] * len(chunk)
                records += chunk
                buffered_bytes += sum(map(len, chunk))
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_record_batch(
                        batch.select(kept), split_indices, records
                    )
                    split_indices, records, buffered_bytes = [], [], 0
        yield _build_record_batch(batch.select(kept), split_indices, records)


def _build_record_batch(
    splits: pa.RecordBatch, split_indices: list[int], records: list[bytes]
) -> pa.RecordBatch:
    return splits.take(pa.array(split_indices, pa.int32())).append_column(
        "record", pa.array(records, pa.binary())
    )


def _read_split_records(
    system: fs.FileSystem, path: str, start: int, end: int
) -> Iterator[list[bytes]]:
    with system.open_input_file(path) as file:
        if start:
            yield _parse_records(file.read_at(end - start, start))
        elif file.read_at(len(_GZIP_MAGIC), 0) != _GZIP_MAGIC:
            yield _parse_records(file.read_at(end, 0).removeprefix(codecs.BOM_UTF8))[1:]
        else:
            with system.open_input_stream(path, compression="gzip") as stream:
                yield from _stream_records(stream)


def _stream_records(text: pa.NativeFile) -> Iterator[list[bytes]]:
    """Yield batches of records, skipping the header. A chunk's last record may be incomplete, so it is buffered."""
    buffer = text.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    header_rows = 1
    while chunk := text.read(max(_BATCH_BYTES, len(buffer))):
        data = buffer + chunk
        *complete_records, last_record = _RECORD_PATTERN.findall(data) or [b""]
        buffer = data[data.rindex(last_record) :]
        if records := _strip_carriage_returns(complete_records):
            yield records[header_rows:]
            header_rows = 0
    yield _parse_records(buffer)[header_rows:]


def _parse_records(data: bytes) -> list[bytes]:
    return _strip_carriage_returns(_RECORD_PATTERN.findall(data))


def _strip_carriage_returns(records: list[bytes]) -> list[bytes]:
    return [record.removesuffix(b"\r") for record in records if record != b"\r"]


def _read_whole_lines(
    file: io.BufferedReader, range_start: int, range_end: int
) -> tuple[int, bytes]:
    """Read the lines that start in [`range_start`, `range_end`) and return their start offset and bytes."""
    if range_start:
        file.seek(range_start - 1)
        file.readline()
    lines = file.read(max(range_end - file.tell(), 0))
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    lines = lines if range_start else lines.removeprefix(codecs.BOM_UTF8)
    return file.tell() - len(lines), lines


def _scan_record_boundaries(lines: bytes, start: int) -> tuple[int | None, bool]:
    """Return the offset after the first complete record, if any, and whether `lines` ends inside quotes.

    A match that consumes the final line feed has an unclosed quote.
    """
    end_offsets = [
        match.end()
        for match in _RECORD_PATTERN.finditer(lines)
        if match.group() != b"\r"
    ]
    first_end = (
        start + end_offsets[0] + 1
        if end_offsets and end_offsets[0] < len(lines)
        else None
    )
    return first_end, end_offsets[-1:] == [len(lines)]
