"""Tests that compare sketch estimates with exact results."""

import math
from datetime import timedelta

import pytest

from stackroom.entities import REVIEWS
from stackroom.sketches import queries
from stackroom.sketches.estimates import (
    DailyReaderSketches,
    find_heavy_hitters,
    estimate_readers_per_author,
)
from tests.comparison import assert_same_rows, current_reviews, connect_duckdb
from tests.rows import may_datetime, may_date, versions


@pytest.fixture(params=["medium_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def raw_reviews(archive, *non_null_columns):
    return (
        connect_duckdb(archive)
        .table("raw_reviews")
        .df()
        .dropna(subset=list(non_null_columns))
    )


def test_approx_readers_per_author_within_tolerance(spark, archive):
    exact_pdf = (
        raw_reviews(archive, "author_id", "user_id")
        .groupby("author_id")
        .user_id.agg(["size", "nunique"])
    )
    result = queries.approx_readers_per_author(spark, archive).collect()
    assert {row.author_id: row.row_count for row in result} == exact_pdf[
        "size"
    ].to_dict()
    for row in result:
        assert row.reader_estimate == pytest.approx(
            exact_pdf["nunique"][row.author_id], rel=0.05, abs=2
        )


def test_reader_estimate_is_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    reviews_df = spark.range(900_000).selectExpr(
        "id % 3 AS author_id", "id DIV 6 AS user_id"
    )
    assert [
        row.reader_estimate for row in estimate_readers_per_author(reviews_df).collect()
    ] == pytest.approx([150_000] * 3, 0.05)


def test_approx_active_readers_within_tolerance(spark, archive):
    reviews_pdf = raw_reviews(archive, "user_id", "record_create_timestamp")
    days = reviews_pdf.record_create_timestamp.dt.date
    result = queries.approx_active_readers(spark, archive).collect()
    assert {row.day: row.row_count for row in result} == days.value_counts().to_dict()
    for row in result:
        for window_days in (1, 7, 30):
            exact_count = reviews_pdf[
                (days <= row.day) & (days > row.day - timedelta(days=window_days))
            ].user_id.nunique()
            assert row[f"readers_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=3
            )


def test_daily_sketches_merge_late_rows_and_ignore_replayed_batch(spark, tmp_path):
    DailyReaderSketches(spark, str(tmp_path)).add(
        versions(
            spark, REVIEWS, "user_id time", [(1, may_datetime(1)), (1, may_datetime(7))]
        ),
        1,
    )
    late_df = versions(
        spark,
        REVIEWS,
        "user_id time",
        [(1, may_datetime(1)), (2, may_datetime(1)), (3, may_datetime(8))],
    )
    sketches = DailyReaderSketches(spark, str(tmp_path))
    sketches.add(late_df, 2)
    sketches.add(late_df, 2)
    assert_same_rows(
        sketches.active_readers([7]),
        [(may_date(1), 3, 2), (may_date(7), 1, 2), (may_date(8), 1, 2)],
    )


def test_approx_rating_quantiles_within_tolerance(spark, archive):
    reviews_pdf = current_reviews(archive)
    ratings_by_author = (
        reviews_pdf[reviews_pdf.review_rating.between(0, 5)]
        .groupby("author_id")
        .review_rating.agg(sorted)
    )
    result = queries.approx_rating_quantiles(spark, archive).collect()
    assert {row.author_id: row.rated_count for row in result} == ratings_by_author.map(
        len
    ).to_dict()
    for row in result:
        for percentile in (10, 50, 90):
            min_rank = max(math.floor((percentile - 1) * row.rated_count / 100), 1)
            max_rank = math.ceil((percentile + 1) * row.rated_count / 100)
            assert (
                row[f"p{percentile}"]
                in ratings_by_author[row.author_id][min_rank - 1 : max_rank]
            )


def test_approx_most_reviewed_books_within_tolerance(spark, archive):
    counts = raw_reviews(archive, "book_id").book_id.value_counts()
    total = counts.sum()
    result = queries.approx_most_reviewed_books(spark, archive).collect()
    reported_ids = {row.book_id for row in result}
    assert (
        set(counts[counts >= 0.005 * total].index)
        <= reported_ids
        <= set(counts[counts >= 0.004 * total].index)
    )
    for row in result:
        assert (
            row.total_rows == total
            and abs(row.row_estimate - counts[row.book_id]) <= 0.001 * total
        )


def test_finds_heavy_hitters_with_far_more_keys_than_counters(spark):
    key_expr = "CASE WHEN id % 10000 < 50 THEN -1 WHEN id % 10000 < 89 THEN -2 WHEN id % 10000 < 3089 THEN -3 ELSE id END"
    heavy_hitters = find_heavy_hitters(
        spark.range(1_000_000).selectExpr(f"{key_expr} AS key"), "key"
    ).collect()
    assert {row.key: row.row_estimate for row in heavy_hitters} == pytest.approx(
        {-1: 5_000, -3: 300_000}, abs=1_000
    )
