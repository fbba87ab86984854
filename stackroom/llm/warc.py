"""Read and write web pages as WARC archives, recovering valid records from corrupt files.

Tasks stream the files through Arrow filesystems, one record at a time. The reader accounts for every byte: it
belongs either to a record that passed validation or to a corrupt range in the quarantine log.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain, takewhile
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stackroom.frames import repartition_for_compute
from stackroom.llm.batches import SLICE_BYTES, Batches, slice_batches
from stackroom.llm.corpus import deduplicate_by_id
from stackroom.llm.warc_format import Segment, encode_record, scan_segments
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize, self_contained
from stackroom.sources import file_tasks
from stackroom.storage.files import Folder

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 256 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Stackroom-Page-ID"
_BUFFER_BYTES = 2**20
_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


@self_contained
def write_pages(
    pages: DataFrame,
    path: str,
    compress: bool = True,
    revisit_from: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per page (`page_id`, `url`, `html`) to a new folder. Return each file's `path` and `records`.

    Payloads of at least `revisit_from` bytes are deduplicated: the page with the lowest id is written as a response
    and the others as revisits of it. A null `html` becomes an empty payload, and a null `url` becomes `about:blank`.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest `html`. Empty input
    produces an empty folder.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.selectExpr(
        "page_id",
        "CAST(url AS string) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    candidates = materialize(
        pages.where(F.length("payload") >= revisit_from).select("page_id", "digest")
    )
    originals = candidates.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = materialize(
        skew_join(candidates, originals, "digest")
        .where("page_id != refers_to")
        .drop("digest")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, folder.uri, date, compress)
    return pages.join(revisits, "page_id", "left").mapInArrow(
        write_partition, "path string, records long"
    )


def scan_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Recursively scan a folder's `.warc` and `.warc.gz` files, returning their records and corrupt ranges.

    Each row has a file `path`, byte `offset` and `length`. A record has its header `fields` keyed by lowercase name,
    an optional `http_header`, and its `payload`. A corrupt range has `damage`, the first check that failed in it.
    A corrupt multi-record gzip member is logged as a corrupt range, and its valid records share that offset.
    Files larger than `range_bytes` are split across tasks. An empty file or folder produces no rows.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    entries = spark.createDataFrame(
        pa.table({"entry": pa.array(folder.names(), pa.string())})
    )
    listing = entries.mapInArrow(
        partial(file_tasks.list_files, folder.uri), file_tasks.LISTING_SCHEMA
    )
    files = listing.where(r"path RLIKE r'\.warc(\.gz)?$' AND size_bytes > 0")
    splits = files.selectExpr(
        "path",
        "size_bytes",
        f"explode(sequence(0, size_bytes - 1, {range_bytes})) AS cut",
    )
    align = partial(_align_splits, folder.uri, range_bytes)
    aligned = repartition_for_compute(splits).mapInArrow(
        align, "path string, size_bytes long, cut long, start long"
    )
    # A split that falls inside a long record defers to the split that read the record from its start.
    file_window = Window.partitionBy("path").orderBy("cut")
    ranges = aligned.withColumn("start", F.max("start").over(file_window))
    ranges = ranges.withColumn(
        "end", F.coalesce(F.lead("start").over(file_window), "size_bytes")
    ).where("start < end")
    return repartition_for_compute(ranges).mapInArrow(
        partial(_read_ranges, folder.uri), from_arrow_schema(_SCAN_SCHEMA)
    )


def quarantine_log(scan: DataFrame) -> DataFrame:
    """Return the `path`, `offset`, `length` and `damage` of every corrupt range."""
    return scan.where("damage IS NOT NULL").select("path", "offset", "length", "damage")


def extract_captures(scan: DataFrame) -> DataFrame:
    """Extract the `record_id`, `record_type`, `url` and `payload` of each response and revisit record.

    `page_id` is set for records written by this package. A revisit has no payload of its own; its `original_id`
    references the record that holds it.
    """
    return scan.where("fields['warc-type'] IN ('response', 'revisit')").selectExpr(
        f"try_cast(fields['{_PAGE_ID_HEADER.lower()}'] AS long) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-refers-to'] AS original_id",
        "payload",
    )


@self_contained
def resolve_revisits(records: DataFrame, *inherited: str) -> DataFrame:
    """Populate each revisit with its original response's `inherited` columns, and its page id as `refers_to`.

    `records` comes from `extract_captures`. These columns are null if the response is missing. Responses are
    deduplicated by record id for the lookup.
    """
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *inherited
    )
    revisits = records.where("record_type = 'revisit'").drop(*inherited)
    resolved = skew_join(
        revisits,
        deduplicate_by_id(originals, "original_id", "refers_to"),
        "original_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` of every recoverable capture. Invalid UTF-8 is replaced with U+FFFD."""
    resolved = resolve_revisits(extract_captures(scan_archives(spark, path)), "payload")
    return resolved.selectExpr(
        "page_id", "url", "make_valid_utf8(CAST(payload AS string)) AS html"
    )


def _write_file(folder: str, date: str, compress: bool, batches: Batches) -> Batches:
    """Write a partition's pages to a file named by partition id, so a task retry overwrites the whole file."""
    pages = (
        page
        for batch in slice_batches(batches, "payload", SLICE_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    n_records = 0
    with file_tasks.new_file(*file_tasks.resolve_filesystem(folder), filename) as file:
        for page in chain([first_page], pages):
            file.write(encode_record(*_page_to_record(page, date), compress))
            n_records += 1
    yield pa.record_batch({"path": [filename], "records": [n_records]})


def _page_to_record(page: dict[str, Any], date: str) -> tuple[dict[str, str], bytes]:
    def make_record_id(page_id: int) -> str:
        return (
            "<"
            + uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{page_id}/{page['digest']}").urn
            + ">"
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID_HEADER: str(page["page_id"]),
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_header %= len(page["payload"])
    if page["refers_to"] is None:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["refers_to"]),
    }
    return fields | revisit_fields, http_header


@contextmanager
def _open_segments(folder: str, path: str, start: int) -> Iterator[Iterator[Segment]]:
    filesystem, root = file_tasks.resolve_filesystem(folder)
    with io.BufferedReader(
        filesystem.open_input_file(f"{root}/{path}"), _BUFFER_BYTES
    ) as file:
        yield scan_segments(file, start)


def _align_splits(folder: str, range_bytes: int, batches: Batches) -> Batches:
    """Add `start`, the offset of the first record at or after each split offset (`cut`).

    Scanning begins at the previous split, so an archive nested in a payload is not mistaken for the next record.
    """

    def find_record_start(path: str, size_bytes: int, cut: int) -> int:
        with _open_segments(folder, path, cut - range_bytes) as segments:
            return next(
                (
                    segment.start
                    for segment in segments
                    if segment.records and segment.start >= cut
                ),
                size_bytes,
            )

    for batch in batches:
        starts = [
            find_record_start(**row) if row["cut"] else 0 for row in batch.to_pylist()
        ]
        yield batch.append_column("start", pa.array(starts, pa.int64()))


def _read_ranges(folder: str, batches: Batches) -> Batches:
    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for byte_range in batch.select(["path", "start", "end"]).to_pylist():
            for row in _iter_range_rows(folder, **byte_range):
                buffered_rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BUFFER_BYTES or len(buffered_rows) == 1024:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _SCAN_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _SCAN_SCHEMA)


def _iter_range_rows(
    folder: str, path: str, start: int, end: int
) -> Iterator[dict[str, Any]]:
    with _open_segments(folder, path, start) as segments:
        for segment in takewhile(lambda s: s.start < end, segments):
            location = {
                "path": path,
                "offset": segment.start,
                "length": segment.end - segment.start,
            }
            if segment.damage:
                yield {**location, "damage": segment.damage}
            for record in segment.records:
                is_http = (
                    record.fields.get("content-type", "")
                    .lower()
                    .startswith("application/http")
                )
                header, _, payload = (
                    record.block.partition(b"\r\n\r\n")
                    if is_http
                    else (None, None, record.block)
                )
                yield {
                    **location,
                    "fields": record.fields,
                    "http_header": header,
                    "payload": payload,
                }
