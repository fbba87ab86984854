"""End-to-end tests for the daily pipeline and warehouse load jobs."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stackroom.entities import AUTHORS, ENTITIES, REVIEWS
from stackroom.functions.dates import ReportWindow
from stackroom.plans.daily import run_daily
from stackroom.plans.load import LoadOptions, load_warehouse
from stackroom.plans.retention import (
    delete_superseded_copies,
    retired_paths,
    count_stored_records,
)
from stackroom.quality.gate import EmptyTableError
from stackroom.scratch import materialize
from stackroom.sources.intake import (
    BadDeliveryError,
    quarantine_table,
    validate_and_quarantine,
)
from stackroom.sources.landing import FileZone
from stackroom.storage.files import Folder
from stackroom.storage.snapshots import VersionedFolder
from stackroom.warehouse.history import LoadHistory
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse
from tests.comparison import assert_same_rows
from tests.landed import author_line, drop, write_landing_file, land_sample_files
from tests.rows import may_datetime, may_date, versions
from tests.work import work_done

MAY_WINDOW = ReportWindow(may_datetime(1), may_datetime(31))


def test_daily_run_populates_ten_tables_and_is_idempotent(spark, zones):
    land_sample_files(zones.landing, 2, may_datetime(2))
    summary = run_daily(spark, zones, MAY_WINDOW).collect()
    assert [row[1:] for row in summary] == [(1, 1, 1, 1, True)] * 10
    assert_same_rows(run_daily(spark, zones, MAY_WINDOW), summary)
    assert_same_rows(
        spark.table(zones.analytics.name_of("best_authors")).select("name"),
        [("Ann Other",)],
    )
    dates_df = spark.table(zones.warehouse.name_of("reviews")).select(
        *REVIEWS.date_columns
    )
    assert_same_rows(dates_df, [(datetime(2024, 3, 4, 9, 15), None)])


def test_csv_zones_are_compressed(spark, zones):
    rows = [
        (review_id, may_datetime(1), f"made-up review {review_id}, " * 50)
        for review_id in range(500)
    ]
    batch_df = versions(spark, REVIEWS, "review_id time review_text", rows)
    FileZone(spark, zones.landing).deliver(batch_df, REVIEWS, may_date(1))
    stored_df = load_warehouse(spark, zones).read(REVIEWS)
    assert_same_rows(
        stored_df.select("review_id", "review_text"),
        batch_df.select("review_id", "review_text"),
    )
    for zone in (zones.landing, zones.working, zones.processed):
        assert (
            Folder(spark, zone).size_in_bytes()
            < sum(len(text) for *_, text in rows) / 3
        )


def test_validated_and_staged_data_use_zstd_compression(spark, zones, tmp_path):
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        author_line(1, "Ann", may_datetime(1)),
    )
    validated_df = validate_and_quarantine(
        FileZone(spark, zones.landing),
        AUTHORS,
        zones.quarantine,
        checked_path=f"{tmp_path}/checked",
    )
    staged_df = Staging(spark, zones.staging).load(
        AUTHORS, validated_df.select(*AUTHORS.columns)
    )
    for df in (validated_df, staged_df):
        assert_same_rows(df.select("name"), [("Ann",)])
        file_metadata = [
            metadata
            for metadata in map(pq.read_metadata, df.inputFiles())
            if metadata.num_rows
        ]
        assert {
            metadata.row_group(0).column(0).compression for metadata in file_metadata
        } == {"ZSTD"}


def test_empty_warehouse_table_fails_run_before_analytics(spark, zones):
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        author_line(1, "Ann", may_datetime(1)),
    )
    with pytest.raises(EmptyTableError, match="warehouse.reviews"):
        run_daily(spark, zones, MAY_WINDOW)
    assert not spark.catalog.databaseExists(zones.analytics.name)


def test_incremental_load_upserts_into_existing_data(spark, zones):
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        author_line(1, "kept", may_datetime(1)),
        author_line(2, "old", may_datetime(9)),
    )
    load_warehouse(spark, zones)
    write_landing_file(
        zones.landing,
        1,
        2,
        "author.csv",
        "header",
        author_line(3, "skipped", may_datetime(1)),
    )
    write_landing_file(
        zones.landing,
        2,
        3,
        "author.csv",
        "header",
        author_line(2, "replaced", may_datetime(2)),
    )
    warehouse = load_warehouse(spark, zones, LoadOptions(since=may_date(2)))
    assert_same_rows(
        warehouse.read(AUTHORS).select("author_id", "name"),
        [(1, "kept"), (2, "replaced")],
    )


def test_exceeding_reject_threshold_quarantines_bad_records_and_fails_load(
    spark, zones
):
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        author_line(1, "Ann", may_datetime(1)),
        "2;wrong;separator",
    )
    with pytest.raises(BadDeliveryError, match="1 of 2 records of authors"):
        load_warehouse(spark, zones, LoadOptions(max_rejected_share=0.4))
    assert Warehouse(spark, zones.warehouse).read(AUTHORS).isEmpty()
    assert quarantine_table(spark, zones.quarantine, AUTHORS).read().count() == 1
    assert (
        load_warehouse(spark, zones, LoadOptions(max_rejected_share=0.5))
        .read(AUTHORS)
        .count()
        == 1
    )


def test_rerun_loads_only_new_files_and_merges_late_file_by_batch_date(
    spark, zones, monkeypatch
):
    def get_copied_file_ids():
        [working_path] = VersionedFolder(spark, zones.working).paths()
        return [
            row.file_id for row in FileZone(spark, working_path).listing().collect()
        ]

    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        *(author_line(n, "first", may_datetime(2)) for n in (1, 2, 3, 4)),
    )
    write_landing_file(
        zones.landing,
        3,
        2,
        "author.csv",
        "header",
        author_line(4, "later day", may_datetime(1)),
    )
    load_warehouse(spark, zones)
    late_rows = [
        (1, "older", may_datetime(1)),
        (2, "tie", may_datetime(2)),
        (3, "newer", may_datetime(3)),
    ]
    late_rows += [(4, "overtaken", may_datetime(9)), (5, "new", may_datetime(1))]
    write_landing_file(
        zones.landing,
        1,
        3,
        "author.csv",
        "header",
        *(author_line(*row) for row in late_rows),
        "bad",
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LoadHistory, "commit", None)
        load_warehouse(spark, zones)

    expected = [
        (1, "first"),
        (2, "first"),
        (2, "tie"),
        (3, "newer"),
        (4, "later day"),
        (5, "new"),
    ]
    for new_file_ids in ([3], []):
        warehouse = load_warehouse(spark, zones)
        assert get_copied_file_ids() == new_file_ids
        assert_same_rows(warehouse.read(AUTHORS).select("author_id", "name"), expected)
        warehouse.compact()
    assert quarantine_table(spark, zones.quarantine, AUTHORS).read().count() == 1


def test_appended_file_is_reloaded_without_duplicates(spark, zones):
    lines = [
        author_line(1, "Ann", may_datetime(1)),
        author_line(2, "Bo", may_datetime(1)),
    ]
    for line_count in (1, 2):
        drop(zones.landing, 1, "author.csv", "header", *lines[:line_count])
        assert load_warehouse(spark, zones).read(AUTHORS).count() == line_count


def test_cleanup_deletes_only_copies_from_current_run(spark, zones):
    for day in (1, 2):
        write_landing_file(
            zones.landing,
            day,
            day,
            "author.csv",
            "header",
            author_line(day, "Ann", may_datetime(1)),
        )
        warehouse = load_warehouse(spark, zones)
    other_run_dir = Path(zones.working, "data", "1-another-run")
    other_run_dir.mkdir()
    for _ in range(2):
        delete_superseded_copies(spark, zones)
        assert retired_paths(spark, zones, keep_versions=1) == [f"file:{other_run_dir}"]
    assert (
        warehouse.read(AUTHORS).count()
        == FileZone(spark, zones.landing).listing().count()
        == 2
    )


def test_count_stored_records_lists_each_zone_once(spark, zones, capsys):
    # Synthetic files covering a duplicate record, a missing ID, a malformed record, and files with no records.
    ann_line = author_line(1, "Ann", may_datetime(1))
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        ann_line,
        ann_line,
        ann_line.removeprefix("1"),
        "bad",
    )
    write_landing_file(
        zones.landing,
        1,
        2,
        "user.csv",
        "header",
        f'1,reader,,"1 Road\nNorth",,,,,,{may_datetime(1)}',
    )
    write_landing_file(zones.landing, 1, 3, "book.csv", "header")
    write_landing_file(zones.landing, 1, 4, "reviews.csv")
    write_landing_file(zones.landing, 1, 5, "notes.csv", "header", "of no entity")
    load_warehouse(spark, zones)
    counts_df = count_stored_records(spark, zones)
    counts_df.explain()
    assert capsys.readouterr().out.count("MapInArrow partial(entry") == 2
    author_counts = {
        "landing": 4,
        "working": 4,
        "processed": 2,
        "staging": 2,
        "warehouse": 2,
    }
    expected = {
        zone: {"authors": count, "users": 1} for zone, count in author_counts.items()
    }
    assert_same_rows(
        counts_df,
        [
            (zone, e.name, expected[zone].get(e.name, 0))
            for zone in expected
            for e in ENTITIES
        ],
    )


def test_in_order_batch_does_not_scan_existing_lineage(spark, zones):
    write_landing_file(
        zones.landing,
        1,
        1,
        "author.csv",
        "header",
        *(author_line(n, "first", may_datetime(9)) for n in range(1000)),
    )
    history = load_warehouse(spark, zones).history(AUTHORS)
    rows = [(author_id, may_datetime(1), may_date(2)) for author_id in range(100)]
    batch_df = materialize(versions(spark, AUTHORS, "author_id time batch_date", rows))
    with work_done(spark) as metrics:
        upserts_df, _ = history.claim(batch_df, first_day=may_date(2))
        assert upserts_df.count() == len(rows)
    # One read each for the batch's IDs, their new lineage entries, and the batch's rows.
    assert metrics["read_rows"] == 3 * len(rows)


def test_out_of_order_loads_keep_duplicates_drop_nulls_and_extend_lineage(spark, zones):
    # Synthetic records, including one with no ID and one with no timestamp.
    invalid_lines = [f",no id,,,,,,{may_datetime(9)}", "1,no time,,,,,,"]
    loads = [
        {3: [(1, "third", may_datetime(5)), (2, "third", may_datetime(5))]},
        {5: [(2, "fifth", may_datetime(1))] * 2},
        {
            2: [(1, "second", may_datetime(9)), (3, "second", may_datetime(1))],
            4: [(2, "fourth", may_datetime(9))],
            6: [(4, "sixth", may_datetime(1))],
        },
    ]
    for rows_by_day in loads:
        for day, rows in rows_by_day.items():
            write_landing_file(
                zones.landing,
                day,
                day,
                "author.csv",
                "header",
                *(author_line(*row) for row in rows),
                *invalid_lines,
            )
        warehouse = load_warehouse(spark, zones)
    expected = [(1, "third"), (2, "fifth"), (2, "fifth"), (3, "second"), (4, "sixth")]
    assert_same_rows(warehouse.read(AUTHORS).select("author_id", "name"), expected)
    lineage_days = [(1, 2, 3, 5), (2, 3, 5, 1), (3, 2, 2, 1), (4, 6, 6, 1)]
    expected_lineage = [
        (author, may_date(first), may_date(last), may_datetime(record_day))
        for author, first, last, record_day in lineage_days
    ]
    assert_same_rows(warehouse.history(AUTHORS).lineage(), expected_lineage)


def test_corrected_file_clears_its_quarantined_records(spark, zones):
    # The first line is a synthetic malformed record.
    for line, quarantined_count in (
        ("bad", 1),
        (author_line(1, "Ann", may_datetime(1)), 0),
    ):
        drop(zones.landing, 1, "author.csv", "header", line)
        validate_and_quarantine(
            FileZone(spark, zones.landing), AUTHORS, zones.quarantine
        )
        assert (
            quarantine_table(spark, zones.quarantine, AUTHORS).read().count()
            == quarantined_count
        )
