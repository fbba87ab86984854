"""Tests for streaming jobs: late data, varying micro-batch boundaries, and crash recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stackroom.crosscheck import build_statements, with_ctes
from stackroom.entities import AUTHORS, REVIEWS, USERS
from stackroom.functions.dates import ReportWindow
from stackroom.sources.landing import FileZone
from stackroom.storage.table import Table
from stackroom.streaming import queries
from stackroom.streaming.activity import ReviewSessions
from stackroom.streaming.copies import (
    DUPLICATE_COUNT_COLUMN,
    collapse_duplicates,
    expand_duplicates,
)
from stackroom.streaming.enrich import ReviewUserMatch
from stackroom.streaming.job import StreamJob
from stackroom.streaming.landing import LandingIngest
from stackroom.streaming.replay import replay
from stackroom.streaming.reviews import DeduplicatedReviews, PopularBooks
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.landed import author_line, drop, write_landing_file
from tests.rows import may_datetime, may_date, versions

LAST_MICROSECOND = (23, 59, 59, 999_999)


@pytest.fixture
def crashes(monkeypatch):
    """Inject a crash right after each table's second commit, and restart the job until it succeeds."""
    crashed_paths = []
    original_commit = Table.commit
    original_run_available = StreamJob.run_available

    def commit_and_crash(table, draft):
        original_commit(table, draft)
        if draft.version == 2:
            crashed_paths.append(table.root.path)
            raise RuntimeError("staged crash")

    def run_with_retries(job, *streams):
        while True:
            try:
                return original_run_available(job, *streams)
            except StreamingQueryException as error:
                assert "staged crash" in str(error)

    monkeypatch.setattr(Table, "commit", commit_and_crash)
    monkeypatch.setattr(StreamJob, "run_available", run_with_retries)
    return crashed_paths


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_landing_files,
        queries.stream_upsert_reviews,
        queries.stream_author_daily_totals,
        queries.stream_popular_books,
        queries.stream_review_sessions,
    ],
)
def test_crash_between_commit_and_checkpoint_creates_no_duplicates(
    spark, awkward_archive, crashes, query
):
    result_df = query(spark, awkward_archive, steps=2)
    assert crashes
    assert_matches_sql(result_df, build_statements()[query.__name__], awkward_archive)


@pytest.mark.parametrize("archive", ["medium_archive", "awkward_archive"])
def test_deduplication_emits_one_input_row_per_on_time_version(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    result_df = queries.stream_drop_redeliveries(spark, data_dir)
    sql = f"SELECT {', '.join(result_df.columns)} FROM on_time_reviews WHERE review_id IS NOT NULL"
    on_time_rows = connect_duckdb(data_dir).sql(with_ctes(sql)).fetchall()
    output_rows = [tuple(row) for row in result_df.collect()]
    assert sorted(row[:2] for row in output_rows) == sorted(
        {row[:2] for row in on_time_rows}
    )
    assert set(map(repr, output_rows)) <= set(map(repr, on_time_rows))


def test_watermark_keeps_row_at_maximum_allowed_lateness(spark, tmp_path):
    rows = [
        (1, may_datetime(9, *LAST_MICROSECOND), may_date(9)),
        (1, may_datetime(9, *LAST_MICROSECOND), may_date(10)),
        (2, may_datetime(10, *LAST_MICROSECOND), may_date(10)),
        (3, may_datetime(4), may_date(11)),
        (4, may_datetime(3, *LAST_MICROSECOND), may_date(11)),
        (5, may_datetime(30), may_date(9)),
        (6, None, may_date(9)),
        (None, may_datetime(9), may_date(9)),
    ]
    job = DeduplicatedReviews(spark, str(tmp_path))
    result_df = replay(job, versions(spark, REVIEWS, "review_id time batch_date", rows))
    assert_same_rows(result_df.select("review_id"), [(1,), (2,), (3,)])
    assert_same_rows(
        job.appended("set_aside").select("review_id"), [(4,), (5,), (6,), (None,)]
    )


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    rows = [
        (1, may_datetime(5, 23, 40), may_date(6), True),
        (1, may_datetime(6, 0, 40), may_date(6), None),
        (1, may_datetime(6, 1, 10, 0, 1), may_date(6), False),
        (1, may_datetime(6, 0, 10), may_date(8), True),
    ]
    sessions_df = replay(
        ReviewSessions(spark, str(tmp_path)),
        versions(spark, REVIEWS, "user_id time batch_date spoiler_flag", rows),
    )
    assert_same_rows(
        sessions_df,
        [(1, rows[0][1], rows[1][1], 3, 2), (1, rows[2][1], rows[2][1], 1, 0)],
    )


def test_review_update_retracts_previous_version_from_popular_books(spark, tmp_path):
    initial_rows = [
        (1, 7, may_datetime(2), may_date(2)),
        (2, 7, may_datetime(2), may_date(2)),
        (3, 8, may_datetime(3), may_date(2)),
    ]
    revised_rows = [
        (1, 8, may_datetime(3), may_date(3)),
        (2, 7, datetime(2024, 6, 1), may_date(3)),
        (3, 7, may_datetime(2), may_date(3)),
    ]
    job = PopularBooks(
        spark, str(tmp_path), ReportWindow(may_datetime(1), may_datetime(31))
    )
    reviews_df = versions(
        spark, REVIEWS, "review_id book_id time batch_date", initial_rows + revised_rows
    )
    assert_same_rows(replay(job, reviews_df, steps=2), [(1, 8, 2, None)])


def test_stream_join_matches_within_one_hour_in_either_arrival_order(spark, tmp_path):
    reviews_df = versions(
        spark,
        REVIEWS,
        "user_id time batch_date",
        [(1, may_datetime(1, 12), may_date(4))],
    )
    profiles = [
        (1, may_datetime(1, 11), may_date(1), "before"),
        (1, may_datetime(1, 13), may_date(8), "after"),
        (1, may_datetime(1, 13, 0, 0, 1), may_date(1), "too far"),
        (1, may_datetime(1, 12), may_date(9), "too late"),
        (2, may_datetime(1, 12), may_date(1), "someone else"),
    ]
    users_df = versions(spark, USERS, "user_id time batch_date location", profiles)
    joined_df = replay(ReviewUserMatch(spark, str(tmp_path)), reviews_df, users_df)
    assert_same_rows(joined_df.select("location"), [("before",), ("after",)])


def test_duplicates_collapse_to_few_rows_and_expand_losslessly(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id < 3, id, NULL) AS id", "'text' AS text"
    )
    collapsed_df = collapse_duplicates(df, df.columns)
    assert collapsed_df.count() < 10
    assert_same_rows(
        expand_duplicates(collapsed_df, DUPLICATE_COUNT_COLUMN)
        .groupBy("id", "text")
        .count(),
        df.groupBy("id", "text").count(),
    )


def test_running_ingest_discovers_files_in_initially_empty_zone(spark, zones, tmp_path):
    Path(zones.landing).mkdir()
    job = LandingIngest(spark, f"{tmp_path}/ingested", FileZone(spark, zones.landing))
    active_queries = job.start(job.landing.arrivals(), every="200 milliseconds")
    try:
        write_landing_file(
            tmp_path / "upload",
            1,
            5,
            "author.csv",
            "header",
            author_line(1, "Ann", may_datetime(1)),
            "too,short",
        )
        (tmp_path / "upload/batch_date=2024-05-01").rename(
            Path(zones.landing, "batch_date=2024-05-01")
        )
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_same_rows(job.table(AUTHORS).read().select("name", "file_id"), [("Ann", 5)])
    assert_same_rows(job.result(), [("authors", may_date(1), 1, 1, 1)])


def test_ingests_late_file_with_old_modification_time(spark, zones, tmp_path):
    job = LandingIngest(spark, f"{tmp_path}/ingested", FileZone(spark, zones.landing))
    for day in (30, 1):
        path = f"batch_date={may_date(day)}/file_id={day}/author.csv"
        drop(
            zones.landing,
            day,
            path,
            "header",
            author_line(day, "Ann", may_datetime(day)),
        )
        job.run_available(job.landing.arrivals())
    assert_same_rows(job.table(AUTHORS).read().select("author_id"), [(1,), (30,)])


def test_ingests_unpartitioned_files_once_per_day_and_compacts_output(
    spark, zones, tmp_path, monkeypatch
):
    monkeypatch.setattr("stackroom.streaming.landing.FOLDERS_PER_FOLD", 2)
    landing = FileZone(spark, zones.landing)
    for name, batch_date in (("Ann", None), ("Bo", may_date(7)), ("Bo", may_date(7))):
        drop(
            zones.landing,
            2,
            "author.csv",
            "header",
            author_line(1, name, may_datetime(1)),
        )
        job = LandingIngest(spark, f"{tmp_path}/ingested", landing, batch_date)
        job.run_available(landing.arrivals())
    assert_same_rows(
        job.table(AUTHORS).read().select("name", "batch_date"),
        [("Ann", may_date(2)), ("Bo", may_date(7))],
    )
    assert (
        len(job.table(AUTHORS).paths()) == 1
        and job.quarantine(AUTHORS).read().isEmpty()
    )
