"""Tests for constraint checks and batch audits on small synthetic datasets."""

import math

from stackroom.entities import AUTHORS, BOOKS, ENTITIES, REVIEWS
from stackroom.quality import constraints, deliveries
from stackroom.quality.profile import profile_columns
from tests.comparison import assert_same_rows
from tests.rows import create_df, may_datetime, may_date, versions


def arrived(spark, *rows):
    return deliveries.arrivals(
        {BOOKS: versions(spark, BOOKS, "book_id time batch_date", rows)}
    )


def test_duplicate_key_check_distinguishes_duplicates_from_conflicts_and_ignores_superseded_ties(
    spark,
):
    duplicate_rows = [(1, may_datetime(2), None)] * 3
    conflicting_rows = [(2, may_datetime(2), ""), (2, may_datetime(2), None)]
    resolved_rows = [
        (3, may_datetime(1), "a"),
        (3, may_datetime(1), "b"),
        (3, may_datetime(2), "c"),
    ]
    authors_df = versions(
        spark,
        AUTHORS,
        "author_id time name",
        duplicate_rows + conflicting_rows + resolved_rows,
    )
    assert_same_rows(
        constraints.find_duplicate_keys(authors_df, AUTHORS),
        [(1, may_datetime(2), 3, 1), (2, may_datetime(2), 2, 2)],
    )


def test_referenced_key_with_only_null_timestamps_is_reported_missing(spark):
    tables = {
        entity: versions(
            spark, entity, f"{entity.key} time", [(1, may_datetime(1)), (2, None)]
        )
        for entity in ENTITIES
    }
    review_rows = [
        (1, may_datetime(1), 9),
        (1, may_datetime(3), 2),
        (2, may_datetime(2), 2),
        (3, may_datetime(1), 1),
        (4, may_datetime(1), None),
    ]
    tables[REVIEWS] = versions(spark, REVIEWS, "review_id time book_id", review_rows)
    assert_same_rows(
        constraints.find_missing_references(tables),
        [("reviews.book_id", 2, 2, may_datetime(2))],
    )


def test_review_may_reference_any_author_of_its_book(spark):
    books_df = versions(spark, BOOKS, "book_id authors", [(1, 7), (1, 8), (2, None)])
    rows = [
        (1, 8, may_datetime(1)),
        (1, 9, may_datetime(3)),
        (1, 9, may_datetime(2)),
        (1, None, may_datetime(1)),
        (2, 9, may_datetime(1)),
        (3, 9, may_datetime(1)),
    ]
    reviews_df = versions(spark, REVIEWS, "book_id author_id time", rows)
    assert_same_rows(
        constraints.find_misattributed_reviews(reviews_df, books_df),
        [(1, 9, 2, may_datetime(2), 7)],
    )


def test_publication_day_is_validated_against_month_length_when_known(spark):
    rows = [
        (1, 2024, 2, 29),
        (2, 1900, 2, 29),
        (3, None, 2, 31),
        (4, 2024, 13, 31),
        (5, None, None, 32),
    ]
    books_df = versions(
        spark, BOOKS, "book_id publication_year publication_month publication_day", rows
    )
    expected = [
        (2, "publication_day", 1),
        (4, "publication_month", 1),
        (5, "publication_day", 1),
    ]
    assert_same_rows(constraints.find_range_violations(books_df, BOOKS), expected)


def test_length_limit_is_inclusive_and_measured_in_bytes(spark):
    authors_df = versions(
        spark, AUTHORS, "author_id name", [(1, "é" * 128), (2, "é" * 129), (3, None)]
    )
    assert_same_rows(
        constraints.find_length_violations(authors_df, AUTHORS),
        [(2, "name", 256, 258, 1)],
    )


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(spark):
    rows = [(0.0, ""), (-0.0, "a"), (math.nan, "A"), (math.nan, None), (None, None)]
    profile_df = profile_columns(
        {"t": create_df(spark, "number double, text string", rows)}
    )
    assert_same_rows(
        profile_df, [("t", "number", 5, 1, 0, 2), ("t", "text", 5, 2, 1, 3)]
    )


def test_reconciliation_assigns_each_landed_row_to_one_category(spark):
    rows = [
        (None, None),
        (None, may_datetime(1)),
        (1, None),
        (2, None),
        (1, may_datetime(1)),
        (1, may_datetime(2)),
        (1, may_datetime(2)),
    ]
    reconciled_df = deliveries.reconcile_batches(
        arrived(spark, *((*row, may_date(3)) for row in rows))
    )
    assert_same_rows(reconciled_df, [("books", may_date(3), 7, 2, 2, 1, 2, 1)])


def test_stale_version_is_reported_in_upsert_and_late_arrival_summaries(spark):
    arrivals_df = arrived(
        spark,
        (1, may_datetime(5), may_date(5)),
        (1, may_datetime(5), may_date(5)),
        (1, may_datetime(1), may_date(6)),
    )
    changes_df = deliveries.summarize_upsert_changes(arrivals_df).select(
        "batch_date", "inserted_ids", "older_ids", "stored_rows"
    )
    assert_same_rows(changes_df, [(may_date(5), 1, 0, 2), (may_date(6), 0, 1, 1)])
    assert_same_rows(
        deliveries.summarize_late_arrivals(arrivals_df),
        [("books", 0, 2, 0, 2 / 3), ("books", 5, 1, 1, 1.0)],
    )


def test_flags_missing_low_and_high_volume_days(spark):
    volumes = [4, 4, 4, 0, 1, 2, 6, 9]
    arrivals_df = arrived(
        spark,
        *(
            (1, None, may_date(day))
            for day, count in enumerate(volumes, 1)
            for _ in range(count)
        ),
    )
    verdicts = [
        row.verdict
        for row in sorted(deliveries.detect_volume_anomalies(arrivals_df).collect())
    ]
    assert verdicts == [
        "usual",
        "usual",
        "usual",
        "missing",
        "low",
        "usual",
        "usual",
        "high",
    ]


def test_normal_volume_after_outage_is_not_flagged(spark):
    arrivals_df = arrived(
        spark,
        *(
            (1, None, may_date(day))
            for day in (1, 2, 3, 12, 13, 14, 15)
            for _ in range(4)
        ),
    )
    verdicts = [
        row.verdict
        for row in sorted(deliveries.detect_volume_anomalies(arrivals_df).collect())
    ]
    assert verdicts == ["usual"] * 3 + ["missing"] * 8 + ["usual"] * 4


def test_profile_of_empty_table_has_zero_counts(spark):
    profile_df = profile_columns(
        {"shelves": create_df(spark, "id bigint, name string", [])}
    )
    assert_same_rows(
        profile_df, [("shelves", "id", 0, 0, 0, 0), ("shelves", "name", 0, 0, 0, 0)]
    )
