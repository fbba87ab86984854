"""Tests for validity periods, change logs and as-of joins over versioned records."""

from stackroom.entities import BOOKS, REVIEWS
from stackroom.history.timelines import as_of_join, change_log, validity_periods
from tests.comparison import assert_same_rows
from tests.rows import may_datetime, versions


def titles(spark):
    """Return out-of-order versions of a title that repeats, becomes null and is restored, with a tie at the earliest timestamp."""
    rows = [
        (1, may_datetime(8), "b"),
        (1, may_datetime(2), "a"),
        (1, may_datetime(2), "b"),
        (1, may_datetime(4), "b"),
        (1, may_datetime(6), None),
        (1, None, "x"),
    ]
    return versions(spark, BOOKS, "book_id time title", rows)


def test_validity_period_ends_when_state_changes(spark):
    expected = [
        (1, 1, "b", may_datetime(2), may_datetime(6)),
        (1, 2, None, may_datetime(6), may_datetime(8)),
        (1, 3, "b", may_datetime(8), None),
    ]
    assert_same_rows(validity_periods(titles(spark), "book_id", ["title"]), expected)


def test_changes_to_and_from_null_are_logged(spark):
    expected = [
        (1, may_datetime(6), "title", "b", None),
        (1, may_datetime(8), "title", None, "b"),
    ]
    assert_same_rows(
        change_log(titles(spark), "book_id", ["title", "num_pages"]), expected
    )


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark):
    events = [
        (1, 1, may_datetime(1)),
        (2, 1, may_datetime(2)),
        (2, 1, may_datetime(2)),
        (3, 1, may_datetime(7)),
        (4, None, may_datetime(9)),
        (5, 2, may_datetime(9)),
    ]
    joined_df = as_of_join(
        versions(spark, REVIEWS, "review_id book_id time", events),
        titles(spark),
        "book_id",
        ["title"],
    )
    unmatched_rows = [(review_id, None, None) for review_id in (1, 4, 5)]
    assert_same_rows(
        joined_df.select("review_id", "state_time", "state.title"),
        [
            (2, may_datetime(2), "b"),
            (2, may_datetime(2), "b"),
            (3, may_datetime(6), None),
            *unmatched_rows,
        ],
    )
