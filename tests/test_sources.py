"""Tests for landing files, CSV reads and writes, and JDBC. All malformed files are synthetic."""

import csv
import gzip
import io
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stackroom.entities import AUTHORS, BOOKS, ENTITIES, USERS
from stackroom.sources import record_tasks
from stackroom.sources.archive import Archive
from stackroom.sources.csv_files import export_gzip, read_csv, write_csv
from stackroom.sources.intake import quarantine_table, validate_and_quarantine
from stackroom.sources.landing import FileZone, rebuild_working_zone
from stackroom.sources.records import accepted, validate_records, read_records
from tests.awkward import TEXTS
from tests.comparison import assert_same_rows
from tests.landed import author_line, drop, write_landing_file
from tests.rows import create_df, may_datetime, may_date, versions


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [*TEXTS, "\0", '""', "x" * 200_000, None]
    df = create_df(
        spark,
        "id int, text string, time timestamp_ntz",
        [(1, text, may_datetime(1, 2, 3, 4, 5)) for text in texts],
    )
    write_csv(df, f"{tmp_path}/out")
    expected = [(1, text or None, may_datetime(1, 2, 3, 4, 5)) for text in texts]
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", df.schema), expected)


def test_read_csv_fails_on_malformed_file(spark, tmp_path):
    (tmp_path / "author.csv").write_text("header\n1,too short\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), AUTHORS.schema).collect()


def test_export_writes_balanced_files_with_headers_and_replaces_previous_export(
    spark, tmp_path
):
    export_gzip(spark.range(5), str(tmp_path), 2)
    export = export_gzip(spark.range(300, numPartitions=1), str(tmp_path), 3)
    [folder] = export.paths()
    files = [
        gzip.decompress(file.read_bytes()).split()
        for file in Path(folder.removeprefix("file:")).glob("*.csv.gz")
    ]
    assert [(lines[0], len(lines) - 1) for lines in files] == [(b"id", 100)] * 3
    assert_same_rows(export.read(), spark.range(300))


def test_working_zone_contains_only_recognized_files_from_current_run(
    spark, zones, tmp_path
):
    write_landing_file(tmp_path / "yesterday", 1, 1, "author.csv", "old")
    rebuild_working_zone(FileZone(spark, f"{tmp_path}/yesterday"), zones.working)
    write_landing_file(zones.landing, 1, 2, "book.csv", "early")
    write_landing_file(zones.landing, 2, 3, "user.csv", "")
    write_landing_file(zones.landing, 2, 4, "User.csv", "stray")
    landing = FileZone(spark, zones.landing)
    original_checksums = landing.checksums().collect()

    assert_same_rows(
        rebuild_working_zone(landing, zones.working).listing().select("file_id"),
        [(2,), (3,)],
    )
    recent_zone = rebuild_working_zone(
        landing, zones.working, landing.listing(may_date(2))
    )
    assert_same_rows(recent_zone.listing().select("file_id"), [(3,)])
    assert_same_rows(landing.checksums(), original_checksums)


def test_missing_landing_zone_raises(spark, zones):
    with pytest.raises(FileNotFoundError):
        rebuild_working_zone(FileZone(spark, zones.landing), zones.working)


def test_delivered_rows_round_trip(spark, zones):
    users_df = versions(
        spark,
        USERS,
        "user_id location has_image",
        [(user_id, text, True) for user_id, text in enumerate(TEXTS[1:])],
    )
    landing = FileZone(spark, zones.landing)
    for delivery_df in (
        users_df.filter("user_id < 5"),
        users_df.filter("user_id >= 5"),
    ):
        landing.deliver(delivery_df, USERS, may_date(3))
    valid_df = accepted(
        validate_records(
            read_records(
                spark, rebuild_working_zone(landing, zones.working).path, USERS
            ),
            USERS,
        )
    )
    assert_same_rows(
        valid_df.filter("batch_date = '2024-05-03'").select(*USERS.columns),
        users_df.drop("batch_date"),
    )


def test_gzip_and_uncompressed_parts_yield_same_records(spark, tmp_path):
    csv_bytes = b"\xef\xbb\xbfheader\r\n" + bytes(
        Random(1).choices(b'ab,,""\r\n\n', k=5000)
    )
    for zone, name, content in (
        ("plain", "part-0.csv", csv_bytes),
        ("packed", "part-0.csv.gz", gzip.compress(csv_bytes)),
    ):
        (tmp_path / zone / "user.csv").mkdir(parents=True)
        (tmp_path / zone / "user.csv" / name).write_bytes(content)
    gzip_df, plain_df = (
        read_records(spark, f"{tmp_path}/{zone}", USERS, range_bytes=300)
        for zone in ("packed", "plain")
    )
    assert_same_rows(gzip_df.select("record"), plain_df.select("record"))


def test_streamed_records_are_independent_of_batch_boundaries(monkeypatch):
    rng = Random(2)
    for _ in range(3000):
        csv_bytes = bytes(rng.choices(b'a,""\r\n\n', k=rng.randrange(60)))
        monkeypatch.setattr(record_tasks, "_BATCH_BYTES", rng.randrange(1, 20))
        assert (
            sum(record_tasks._stream_records(pa.BufferReader(csv_bytes)), [])
            == record_tasks._parse_records(csv_bytes)[1:]
        )


def test_unpartitioned_file_uses_modification_date_as_batch_date(spark, zones):
    ignored_files = {"notes.txt": 3, "backup/author.csv": 3, "reviews.csv/_SUCCESS": 2}
    recognized_files = {
        "author.csv": 3,
        "user.csv": 2,
        "batch_date=2024-05-01/book.csv": 9,
        "reviews.csv/part-0.csv": 2,
    }
    for path, day in {**ignored_files, **recognized_files}.items():
        drop(zones.landing, day, path, "header")
    landing = FileZone(spark, zones.landing)
    batch_days = {"author.csv": 3, "user.csv": 2, "book.csv": 1, "reviews.csv": 2}
    expected = [(may_date(day), name) for name, day in batch_days.items()]
    for since, expected_files in ((None, expected), (may_date(3), expected[:1])):
        listing_df = rebuild_working_zone(
            landing, zones.working, landing.listing(since)
        ).listing()
        assert_same_rows(listing_df.select("batch_date", "file_name"), expected_files)


def test_quarantine_records_source_and_reason_and_is_idempotent(spark, zones):
    wrong_width_record = '7,"' + "long\n" * 20_000 + '"'
    bad_value_record = '8," a, b ",,,four,1,3000000000,2024-05-01 00:00:00'
    write_landing_file(
        zones.landing,
        1,
        10,
        "author.csv",
        "header",
        wrong_width_record,
        author_line(1, "kept", may_datetime(1)),
    )
    write_landing_file(zones.landing, 2, 20, "author.csv", "header", bad_value_record)
    zone = FileZone(spark, zones.landing)
    assert_same_rows(
        accepted(validate_and_quarantine(zone, AUTHORS, zones.quarantine)).select(
            "name"
        ),
        [("kept",)],
    )
    validate_and_quarantine(
        zone, AUTHORS, zones.quarantine, files=zone.listing(may_date(2))
    )
    assert_same_rows(
        quarantine_table(spark, zones.quarantine, AUTHORS).read(),
        [
            (10, may_date(1), "wrong_width", "", wrong_width_record),
            (
                20,
                may_date(2),
                "bad_value",
                "average_rating,text_review_count",
                bad_value_record,
            ),
        ],
    )


def test_unclosed_quote_does_not_affect_other_files(spark, zones):
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        '1,"never closed',
        author_line(2, "lost", may_datetime(1)),
    )
    write_landing_file(
        zones.landing,
        1,
        2,
        "author.csv",
        "header",
        author_line(3, "fine", may_datetime(1)),
    )
    validated_df = validate_records(
        read_records(spark, zones.landing, AUTHORS), AUTHORS
    )
    assert_same_rows(accepted(validated_df).select("name"), [("fine",)])
    assert read_records(spark, zones.landing, BOOKS).isEmpty()


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_split_read_matches_whole_file_read(spark, zones, awkward_archive, entity):
    FileZone(spark, zones.landing).restore(
        Archive(spark, awkward_archive).landing_files()
    )
    expected = validate_records(
        read_records(spark, zones.landing, entity), entity
    ).collect()
    for range_bytes in (30, 250):
        assert_same_rows(
            validate_records(
                read_records(spark, zones.landing, entity, range_bytes), entity
            ),
            expected,
        )


def test_quote_in_unquoted_field_is_literal_and_does_not_skew_splits(spark, zones):
    names = [
        'Bob 5" tall' if user_id % 700 == 3 else f"reader {user_id}"
        for user_id in range(2000)
    ]
    lines = [
        f'{user_id},{name},,"1 ""Long"" Road\nNorth",,,,,,{may_datetime(1)}'
        for user_id, name in enumerate(names)
    ]
    write_landing_file(zones.landing, 1, 1, "user.csv", "header", *lines)
    records_df = read_records(spark, zones.landing, USERS, range_bytes=1000)
    users_df = accepted(validate_records(records_df, USERS)).select(
        "user_name", "location"
    )
    assert_same_rows(users_df, [(name, '1 "Long" Road\nNorth') for name in names])
    partition_counts = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 8
        and max(row["count"] for row in partition_counts) < 300
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 10_000])
def test_randomly_quoted_records_match_standard_csv_parser(spark, zones, range_bytes):
    rng, expected = Random(0), []
    for file_id in range(40):
        text = "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a", "é"], k=80))
        write_landing_file(
            zones.landing, 1, file_id, "author.csv", rng.choice(["", "\ufeff"]) + text
        )
        expected += [
            (file_id, fields)
            for fields in csv.reader(io.StringIO(text, newline=""))
            if fields
        ][1:]
    records = read_records(spark, zones.landing, AUTHORS, range_bytes).collect()
    assert_same_rows(
        [(row.file_id, next(csv.reader([row.record]))) for row in records], expected
    )


@pytest.mark.parametrize("allow_non_finite", [False, True])
def test_quarantines_very_wide_record_and_double_overflow(
    spark, zones, allow_non_finite
):
    lines = [
        "," * 21_000,
        author_line(1, "huge", may_datetime(1)).replace("4.5", "1e999"),
        author_line(2, "fine", may_datetime(1)),
    ]
    write_landing_file(zones.landing, 1, 1, "author.csv", "header", *lines)
    validated_df = validate_and_quarantine(
        FileZone(spark, zones.landing),
        AUTHORS,
        zones.quarantine,
        allow_non_finite=allow_non_finite,
    )
    expected = [("wrong_width", ""), ("bad_value", "average_rating"), (None, "")]
    assert_same_rows(validated_df.select("reason", "bad_columns"), expected)
