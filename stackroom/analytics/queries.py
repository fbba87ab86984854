"""Queries that compute the analytics tables directly from an archive, writing to the shared scratch directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.analytics import lists
from stackroom.analytics.tables import AnalyticsStore
from stackroom.entities import RECORD_TIME, REVIEWS
from stackroom.functions.dates import ReportWindow, timestamp_ntz_lit
from stackroom.operators.versions import get_latest_versions
from stackroom.scratch import Workspace
from stackroom.sources.archive import EARLIER_REPORT_WINDOW, REPORT_WINDOW, Archive
from stackroom.zones import Zones

log = logging.getLogger(__name__)


def popular_authors_review_count(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the ten most reviewed authors in a window, with their details."""
    return _refresh_and_read(
        Archive(spark, data_dir), lists.MOST_REVIEWED_AUTHORS, window
    )


def popular_authors_average_rating(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the ten authors with the highest mean review rating in a window, with their details."""
    return _refresh_and_read(Archive(spark, data_dir), lists.BEST_RATED_AUTHORS, window)


def best_authors(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the authors who rank among both the most reviewed and the best rated in a window."""
    return _refresh_and_read(Archive(spark, data_dir), lists.BEST_AUTHORS, window)


def popular_books_review_count(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the ten most reviewed books in a window, with their details, sorted by ascending review count."""
    return _refresh_and_read(
        Archive(spark, data_dir), lists.MOST_REVIEWED_BOOKS, window
    ).orderBy("review_count", "book_id")


def popular_books_average_rating(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the ten best rated books in a window, with their details, sorted by ascending mean review rating."""
    books_df = _refresh_and_read(
        Archive(spark, data_dir), lists.BEST_RATED_BOOKS, window
    )
    return books_df.orderBy(F.asc_nulls_last("average_reviews_rating"), "book_id")


def best_books(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the books that rank among both the most reviewed and the best rated in a window."""
    return _refresh_and_read(Archive(spark, data_dir), lists.BEST_BOOKS, window)


def analytics_refresh(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[ReportWindow] = (
        EARLIER_REPORT_WINDOW,
        REPORT_WINDOW,
        REPORT_WINDOW,
    ),
) -> DataFrame:
    """Refresh all six tables for each window in order, including repeats, and return a summary of their contents."""
    archive = Archive(spark, data_dir)
    analytics = AnalyticsStore(spark, Zones.scratch(spark).analytics)
    overall_window = ReportWindow(
        min(window.start for window in windows), max(window.end for window in windows)
    )
    with Workspace(spark) as workspace:
        sources = {
            **archive.all_raw(),
            REVIEWS: workspace.table(_read_current_reviews(archive, overall_window)),
        }
        for window in windows:
            analytics.refresh(window, sources, raw_details=True)
    for name in analytics.empty_tables():
        log.warning("the analytics table %s is empty", name)
    return analytics.contents()


def _refresh_and_read(
    archive: Archive, table: lists.RankingTable, window: ReportWindow
) -> DataFrame:
    analytics = AnalyticsStore(
        archive.spark, Zones.scratch(archive.spark).analytics, [table]
    )
    sources = {
        REVIEWS: _read_current_reviews(archive, window),
        table.subject: archive.raw(table.subject),
    }
    analytics.refresh(window, sources, raw_details=True)
    return analytics.read(table, window)


def _read_current_reviews(archive: Archive, window: ReportWindow) -> DataFrame:
    """Read the reviews whose latest version falls within the window.

    Versions from before the window cannot supersede one inside it, so they are filtered out at the scan.
    """
    recent_df = archive.raw(REVIEWS).filter(
        F.col(RECORD_TIME) > timestamp_ntz_lit(window.start)
    )
    projected_df = recent_df.select(
        "review_id", "author_id", "book_id", "review_rating", RECORD_TIME
    )
    return get_latest_versions(projected_df, REVIEWS.key).filter(
        window.contains(RECORD_TIME)
    )
