"""Tests for reports and recommendations on synthetic datasets small enough to verify by hand."""

import math

from stackroom.entities import BOOKS, REVIEWS
from stackroom.recommend import co_reading
from stackroom.reports import books, catalogue, readers
from stackroom.transform.cleaning import clean
from tests.comparison import assert_same_rows
from tests.rows import may_datetime, may_date, versions


def test_rating_distribution_handles_even_and_odd_medians_and_bucket_boundaries(spark):
    ratings = [
        (1, 0.0),
        (1, 1.0),
        (1, 1.5),
        (1, 5.0),
        (1, 5.5),
        (2, 2.0),
        (2, 2.0),
        (2, 4.0),
        (3, math.nan),
    ]
    distribution_df = books.rating_distribution(
        versions(spark, REVIEWS, "book_id review_rating", ratings)
    )
    assert_same_rows(
        distribution_df,
        [(1, 4, 1.875, 1.25, 2, 1, 0, 0, 1), (2, 3, 8 / 3, 2.0, 0, 2, 0, 1, 0)],
    )


def test_trending_books_use_seven_day_window_on_days_with_reviews(spark):
    reviews_df = versions(
        spark,
        REVIEWS,
        "book_id time",
        [
            (1, may_datetime(1)),
            (1, may_datetime(1)),
            (2, may_datetime(7)),
            (1, may_datetime(8)),
        ],
    )
    expected = [(1, 1, 1, 2, 0), (7, 1, 1, 2, 0), (7, 2, 2, 1, 0), (8, 1, 2, 1, 0)]
    assert_same_rows(
        books.find_trending_books(reviews_df),
        [(may_date(day), *values) for day, *values in expected],
    )


def test_single_reader_does_not_trigger_rating_swing(spark):
    baseline_rows = [
        (book, user, may_datetime(user), 4.0) for book in (1, 2) for user in (1, 2, 3)
    ]
    multi_reader_rows = [(1, user, may_datetime(9), 1.0) for user in (7, 8, 9)]
    single_reader_rows = [(2, 7, may_datetime(9), 1.0)] * 5
    reviews_df = versions(
        spark,
        REVIEWS,
        "book_id user_id time review_rating",
        baseline_rows + multi_reader_rows + single_reader_rows,
    )
    assert_same_rows(
        books.detect_rating_swings(reviews_df), [(1, may_date(9), 3, 1.0, 4.0, -3.0)]
    )


def test_weighted_rating_ranks_many_high_ratings_above_single_perfect_rating(spark):
    reviews_df = versions(
        spark,
        REVIEWS,
        "book_id review_rating",
        [(1, 5.0), *[(2, 4.5), (3, 1.0), (4, 5.0)] * 20],
    )
    ranked_df = books.best_by_weighted_rating(
        reviews_df, versions(spark, BOOKS, "book_id", [(1,), (2,), (2,), (3,)])
    )
    assert_same_rows(
        ranked_df.select("rank", "book_id", "rated_count"),
        [(1, 2, 20), (2, 1, 1), (3, 3, 20)],
    )


def test_activity_summary_reports_streaks_and_favourite_authors(spark):
    days_and_authors = [(1, 8), (3, 8), (4, 7), (4, 7), (5, None), (7, None), (8, None)]
    rows = [
        *((1, may_datetime(day), author, 5, 2.0) for day, author in days_and_authors),
        (2, may_datetime(1), None, None, None),
    ]
    activity_df = readers.summarize_activity(
        versions(spark, REVIEWS, "user_id time author_id book_id review_rating", rows)
    )
    assert_same_rows(
        activity_df, [(1, 7, 1, 2.0, 6, 3, 7), (2, 1, 0, None, 1, 1, None)]
    )


def test_cohort_retention_matches_for_raw_and_parsed_dates(spark):
    december = "Sun Dec 31 23:00:00 -0800 2023"
    february = "Thu Feb 01 00:00:00 +0000 2024"
    rows = [(1, december), (1, february), (1, february), (2, december), (3, "unknown")]
    raw_df = versions(spark, REVIEWS, "user_id review_added_date", rows)
    for reviews_df in (raw_df, clean(raw_df, REVIEWS)):
        assert_same_rows(
            readers.cohort_retention(reviews_df).drop("cohort_month"),
            [(0, 2, 2, 1.0), (2, 1, 2, 0.5)],
        )


def test_subtotals_count_distinct_readers(spark):
    books_df = versions(
        spark,
        BOOKS,
        "book_id publisher format",
        [(1, "Acme ", "Paper"), (2, "acme", "")],
    )
    reviews_df = versions(
        spark, REVIEWS, "user_id book_id", [(1, 1), (1, 2), (1, None)]
    )
    expected = [
        (2, "acme", "paper", 1, 1, 1),
        (2, "acme", "(unknown)", 1, 1, 1),
        (2, "(unknown)", "(unknown)", 1, 0, 1),
        (1, "acme", "(all)", 2, 2, 1),
        (1, "(unknown)", "(all)", 1, 0, 1),
        (0, "(all)", "(all)", 3, 2, 1),
    ]
    assert_same_rows(
        catalogue.publisher_format_totals(reviews_df, books_df).drop("mean_rating"),
        expected,
    )


def test_unread_books_are_scored_by_cooccurrence_with_read_books(spark):
    books_by_user = {1: [10, 20, 30], 2: [10, 20, 30, 30], 3: [10, 20], 4: [10, 40]}
    reviews_df = versions(
        spark,
        REVIEWS,
        "user_id book_id",
        [(user, book) for user in books_by_user for book in books_by_user[user]],
    )
    assert_same_rows(
        co_reading.from_co_readers(reviews_df),
        [(3, 1, 30, 4), (4, 1, 20, 3), (4, 2, 30, 2)],
    )
    assert_same_rows(co_reading.book_pairs(reviews_df), [(10, 20, 3, 0.75, 1.0)])
