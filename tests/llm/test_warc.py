"""Tests for WARC reading and writing, using synthetic archives with deliberate corruption."""

import gzip
import io
from random import Random

import pytest

from stackroom.llm import warc
from stackroom.llm.warc_format import encode_record, scan_segments
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id, compress, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2024-05-01T00:00:00Z",
    }
    return encode_record(
        fields, block or Random(record_id).randbytes(300).hex().encode(), compress
    )


def corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


def summarize_segments(data, **options):
    segments = list(scan_segments(io.BytesIO(data), 0, **options))
    assert [0, *(segment.end for segment in segments)] == [
        *(segment.start for segment in segments),
        len(data),
    ]
    return [
        segment.damage or ",".join(r.fields["warc-record-id"] for r in segment.records)
        for segment in segments
    ]


@pytest.mark.parametrize(
    ("compress", "harm", "damage"),
    [
        (True, lambda data: corrupt_byte(data, len(data) - 6), "bad_gzip_member"),
        (True, lambda data: corrupt_byte(data, 0), "no_version_line"),
        (True, lambda data: gzip.compress(b"not a record"), "no_version_line"),
        (True, lambda data: b"\x1f\x8b\x08\xff" * 9000, "bad_gzip_member"),
        (False, lambda data: corrupt_byte(data, len(data) - 20), "bad_digest"),
        (
            False,
            lambda data: data.replace(b"Length: 600", b"Length: 990"),
            "bad_length",
        ),
        (
            False,
            lambda data: data.replace(b"Length: 600", b"Length: 99999999999"),
            "truncated",
        ),
        (
            False,
            lambda data: data.replace(b"Length: 600", b"Length: -60"),
            "bad_header",
        ),
        (False, lambda data: data[:25], "bad_header"),
    ],
)
def test_scan_skips_only_the_corrupt_record(compress, harm, damage):
    data = (
        record(0, compress)
        + harm(record(1, compress))
        + record(2, compress)
        + record(3, compress)
    )
    assert summarize_segments(data) == ["0", damage, "2", "3"]


@pytest.mark.parametrize("compress", [True, False])
def test_truncation_at_any_offset_preserves_adjacent_records(compress):
    first, middle, last = (record(record_id, compress) for record_id in range(3))
    for offset in range(1, len(middle)):
        assert summarize_segments(first + middle[:offset] + last)[::2] == ["0", "2"]
        assert len(summarize_segments(first + middle[:offset])) == 2


def test_gzip_member_can_contain_multiple_records_up_to_size_limit():
    member = gzip.compress(record(0, False) + record(1, False))
    assert summarize_segments(member) == ["0,1"] and summarize_segments(
        member + record(2, True), largest=1000
    ) == ["too_large", "2"]


def get_recovered_record_ids(data):
    return [
        int(r.fields["warc-record-id"])
        for segment in scan_segments(io.BytesIO(data), 0)
        for r in segment.records
    ]


def test_recovers_valid_records_from_gzip_member_with_corrupt_record():
    member = gzip.compress(
        record(0, False) + corrupt_byte(record(1, False), 400) + record(2, False)
    )
    assert summarize_segments(member + record(3, True)) == ["bad_digest", "3"]
    assert get_recovered_record_ids(member + record(3, True)) == [0, 2, 3]


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_complete_records_from_truncated_gzip_member_exactly_once(level):
    member = gzip.compress(
        b"".join(record(record_id, False) for record_id in range(100)), level
    )
    for trailing_data, trailing_ids in ((b"", []), (record(100, True), [100])):
        assert get_recovered_record_ids(member[:-100] + trailing_data) == [
            *range(99),
            *trailing_ids,
        ]
        assert len(summarize_segments(member[:-100] + trailing_data)) == 1 + len(
            trailing_ids
        )


def test_drops_records_without_digest_on_gzip_checksum_mismatch():
    uncompressed = [record(record_id, False) for record_id in range(3)]
    member = gzip.compress(
        uncompressed[0]
        + uncompressed[1].replace(b"WARC-Block-Digest", b"Remark")
        + uncompressed[2]
    )
    assert get_recovered_record_ids(member) == [0, 1, 2] and get_recovered_record_ids(
        corrupt_byte(member, len(member) - 6)
    ) == [0, 2]


@pytest.mark.parametrize("range_bytes", [2**28, 700])
def test_recovered_records_are_independent_of_split_size(spark, tmp_path, range_bytes):
    members = [
        gzip.compress(b"".join(record(10 * i + j, False) for j in range(10)))
        for i in range(5)
    ]
    for index in (1, 2, 4):
        members[index] = members[index][:-100]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    scan_df = warc.scan_archives(spark, str(tmp_path), range_bytes)
    expected = [
        (str(record_id),) for record_id in range(50) if record_id not in (19, 29, 49)
    ]
    assert_same_rows(
        scan_df.filter("damage IS NULL").selectExpr("fields['warc-record-id']"),
        expected,
    )
    corrupt_ranges = [
        (sum(map(len, members[:index])), len(members[index])) for index in (1, 2, 4)
    ]
    assert_same_rows(
        warc.quarantine_log(scan_df).select("offset", "length"), corrupt_ranges
    )


@pytest.mark.parametrize("range_bytes", [2**28, 2500, 333])
def test_records_and_corrupt_ranges_are_independent_of_split_size(
    spark, tmp_path, range_bytes
):
    expected, corrupt_ranges = [], []
    for name, compress in (("a.warc.gz", True), ("day 2/b.warc", False)):
        records = [record(record_id, compress) for record_id in range(30)]
        records[12] = record(
            12, compress, block=b"".join(record(100 + i, False) for i in range(9))
        )
        for record_id in (0, 7, 20, 29):
            records[record_id] = records[record_id][:-30] + b"junk" * 40 * record_id
            corrupt_ranges.append(
                (name, sum(map(len, records[:record_id])), len(records[record_id]))
            )
        expected += [
            (name, str(record_id))
            for record_id in range(30)
            if record_id not in (0, 7, 20, 29)
        ]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    scan_df = warc.scan_archives(spark, str(tmp_path), range_bytes)
    assert_same_rows(
        scan_df.filter("damage IS NULL").selectExpr("path", "fields['warc-record-id']"),
        expected,
    )
    assert_same_rows(warc.quarantine_log(scan_df).drop("damage"), corrupt_ranges)


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, compress
):
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "\r\n\r\n" + record(1, False).decode(),
        "long " * 10**6,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}?a=b", html)
        for page_id, html in enumerate(payloads)
    ]
    invalid_url_rows = [
        (8, None, "é" * 50),
        (9, "https://example.org/a b\r\nWARC-Type: x", ""),
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, PAGES_SCHEMA, [*rows, *invalid_url_rows, rows[4], (None, "u", "h")]
        )
    ).repartition(3)
    assert (
        sum(
            row.records
            for row in warc.write_pages(pages_df, str(tmp_path), compress).collect()
        )
        == 10
    )

    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    expected += [
        (8, "about:blank", "é" * 50),
        (9, "https://example.org/a%20b%0D%0AWARC-Type:%20x", ""),
    ]
    assert_same_rows(warc.read_pages(spark, str(tmp_path)), expected)
    resolved_df = warc.resolve_revisits(
        warc.extract_captures(warc.scan_archives(spark, str(tmp_path)))
    )
    assert_same_rows(
        resolved_df.filter("record_type = 'revisit'").select("page_id", "refers_to"),
        [(5, 4), (8, 4)],
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, str(tmp_path))


def test_revisit_of_corrupt_response_has_null_payload(spark, tmp_path):
    warc.write_pages(
        create_df(spark, PAGES_SCHEMA, [(1, "a", "same" * 50), (2, "b", "same" * 50)]),
        str(tmp_path),
        compress=False,
    )
    for path in tmp_path.glob("*.warc"):
        path.write_bytes(path.read_bytes().replace(b"samesame", b"tampered", 1))
    assert_same_rows(warc.read_pages(spark, str(tmp_path)), [(2, "b", None)])


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_pages(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "new")
    ).isEmpty()
    assert warc.read_pages(spark, str(tmp_path / "new")).isEmpty()
