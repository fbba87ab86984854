"""Tests for the analytics tables, the SQL statement runner and the data quality gate."""

import math
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from stackroom.analytics import lists, queries
from stackroom.analytics.statements import Statement, run_statements
from stackroom.analytics.tables import AnalyticsStore
from stackroom.entities import AUTHORS, BOOKS, REVIEWS
from stackroom.functions.dates import ReportWindow
from stackroom.quality.gate import EmptyTableError, require_rows, row_count_report
from stackroom.scratch import materialize
from tests.comparison import assert_same_rows
from tests.rows import may_datetime, versions
from tests.work import work_done

MAY_WINDOW = ReportWindow(may_datetime(1), may_datetime(31))


def refresh_and_read(spark, zones, table, ratings, dimension_ids, **options):
    entity = table.subject
    rows = [(*rating, 1, may_datetime(2)) for rating in ratings]
    reviews_df = versions(
        spark, REVIEWS, f"{entity.key} review_rating review_id time", rows
    )
    analytics = AnalyticsStore(spark, zones.analytics, [table])
    dimension_df = versions(
        spark, entity, entity.key, [(entity_id,) for entity_id in dimension_ids]
    )
    analytics.refresh(
        MAY_WINDOW, {REVIEWS: reviews_df, entity: dimension_df}, **options
    )
    return analytics.read(table, MAY_WINDOW)


def test_top_n_limit_is_applied_before_dimension_join(spark, zones):
    ratings = [(author_id, 1.0) for author_id in [None, *range(11)]]
    result_df = refresh_and_read(
        spark, zones, lists.MOST_REVIEWED_AUTHORS, ratings, [1, *range(1, 11)]
    )
    assert sorted(row.author_id for row in result_df.collect()) == [1, *range(1, 10)]


def test_null_average_ranks_first_and_null_id_counts_toward_limit(spark, zones):
    ratings = [
        (1, 4.0),
        (2, 4.0000004),
        (2, math.nan),
        (3, None),
        (4, math.nan),
        (None, 9.0),
    ]
    result_df = refresh_and_read(
        spark, zones, lists.BEST_RATED_AUTHORS, ratings, [1, 2, 3, 4], list_size=4
    )
    assert_same_rows(
        result_df.select("author_id", "average_review_rating"),
        [(3, None), (4, None), (1, 4.0)],
    )


def test_best_books_rounds_half_to_even_and_fans_out_on_duplicate_keys(spark, zones):
    ratings = [(1, 2.5), (2, 3.5), (3, 3.7), (4, None), (5, 2.5000001)]
    result_df = refresh_and_read(
        spark, zones, lists.BEST_BOOKS, ratings, [1, 1, 2, 3, 4, 5]
    )
    expected = [(1, 2)] * 4 + [(2, 4), (3, 4), (4, None), (5, 2)]
    assert_same_rows(result_df.select("book_id", "average_reviews_rating"), expected)


def test_refresh_scans_reviews_once_for_all_rankings(spark, zones):
    rows = [(i, i % 30, i % 40, i % 7 / 2, may_datetime(2)) for i in range(5000)]
    sources = {
        REVIEWS: materialize(
            versions(
                spark, REVIEWS, "review_id author_id book_id review_rating time", rows
            )
        ),
        **{
            entity: versions(spark, entity, entity.key, zip(range(40)))
            for entity in (AUTHORS, BOOKS)
        },
    }
    with work_done(spark) as metrics:
        AnalyticsStore(spark, zones.analytics).refresh(MAY_WINDOW, sources)
    assert len(rows) <= metrics["read_rows"] < 1.2 * len(rows)


def test_combined_refresh_keeps_author_and_book_ids_and_null_groups_separate(
    spark, zones
):
    ratings = (
        [(None, 1, 5.0)] * 3
        + [(1, None, 1.0)] * 2
        + [(2, 2, math.nan), (3, 3, 4.0), (1, 3, None)]
    )
    rows = [(*rating, 1, may_datetime(2)) for rating in ratings]
    sources = {
        REVIEWS: versions(
            spark, REVIEWS, "author_id book_id review_rating review_id time", rows
        ),
        **{
            entity: versions(spark, entity, entity.key, zip([None, 1, 1, 2, 3]))
            for entity in (AUTHORS, BOOKS)
        },
    }
    analytics = AnalyticsStore(spark, zones.analytics)
    analytics.refresh(MAY_WINDOW, sources, list_size=2)
    expected = {
        lists.MOST_REVIEWED_AUTHORS: [(1, 3)] * 2,
        lists.BEST_RATED_AUTHORS: [(2, None)],
        lists.BEST_AUTHORS: [],
        lists.MOST_REVIEWED_BOOKS: [(1, 3), (1, 3), (3, 2)],
        lists.BEST_RATED_BOOKS: [(2, None), (1, 5.0), (1, 5.0)],
        lists.BEST_BOOKS: [(1, 5)] * 4,
    }
    for table, expected_rows in expected.items():
        assert_same_rows(
            analytics.read(table, MAY_WINDOW).select(table.schema.names[:2]),
            expected_rows,
        )


def test_book_rankings_are_sorted_ascending(spark, small_archive):
    counts = [
        row.review_count
        for row in queries.popular_books_review_count(spark, small_archive).collect()
    ]
    means = [
        row.average_reviews_rating
        for row in queries.popular_books_average_rating(spark, small_archive).collect()
    ]
    assert counts == sorted(counts) and means == sorted(
        means, key=lambda mean: math.inf if mean is None else mean
    )


def test_refresh_overwrites_only_the_target_window(spark, zones):
    april_window = ReportWindow(datetime(2024, 4, 1), may_datetime(1))
    analytics = AnalyticsStore(spark, zones.analytics, [lists.MOST_REVIEWED_AUTHORS])
    [table_name] = analytics.names_of(analytics.lists)
    analytics.publish()
    assert analytics.empty_tables() == [table_name]
    authors_df = versions(spark, AUTHORS, "author_id", [(1,), (2,), (3,)])
    for window, author_id in ((april_window, 1), (MAY_WINDOW, 2), (MAY_WINDOW, 3)):
        reviews_df = versions(
            spark,
            REVIEWS,
            "review_id author_id time",
            [(1, author_id, window.start.replace(day=2))],
        )
        analytics.refresh(window, {REVIEWS: reviews_df, AUTHORS: authors_df})
    assert_same_rows(
        spark.table(table_name).select("window_start", "author_id"),
        [(april_window.start, 1), (MAY_WINDOW.start, 3)],
    )


def test_statements_run_once_and_stop_at_first_failure(spark, zones):
    zones.analytics.create(spark)
    table_name = zones.analytics.name_of("notes")
    text = "it's {not} :sql"
    insert = Statement("insert", f"INSERT INTO {table_name} VALUES (:text)")
    create = Statement(
        "create", f"CREATE TABLE {table_name} (text STRING) USING parquet"
    )
    with pytest.raises(AnalysisException):
        run_statements(
            spark,
            [create, insert, Statement("broken", "SELECT * FROM nowhere"), insert],
            {"text": text},
        )
    assert_same_rows(spark.table(table_name), [(text,)])


def test_refresh_writes_no_tables_after_statement_failure(spark, zones):
    sources = {
        REVIEWS: versions(
            spark,
            REVIEWS,
            "review_id author_id book_id time",
            [(1, 1, 1, may_datetime(2))],
        ),
        AUTHORS: versions(spark, AUTHORS, "author_id", [(1,)]).drop("name"),
        BOOKS: versions(spark, BOOKS, "book_id", [(1,)]),
    }
    analytics = AnalyticsStore(spark, zones.analytics)
    with pytest.raises(AnalysisException, match="name"):
        analytics.refresh(MAY_WINDOW, sources)
    assert not any(
        analytics.table(definition).is_written for definition in analytics.lists
    )


def test_quality_gate_reports_first_empty_table(spark):
    for view_name, row_count in (("filled", 2), ("unfilled", 0), ("also_unfilled", 0)):
        spark.range(row_count).selectExpr("NULL AS nothing").createOrReplaceTempView(
            view_name
        )
    require_rows(spark, ["filled"])
    with pytest.raises(EmptyTableError, match="table unfilled"):
        require_rows(spark, ["filled", "unfilled", "also_unfilled"])
    report_df = row_count_report(spark, ["unfilled", "filled"])
    assert_same_rows(report_df, [("unfilled", 1, 0, False), ("filled", 2, 2, True)])
