"""History tables, computed from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import AUTHORS, BOOKS, RECORD_TIME, REVIEWS
from stackroom.history.timelines import as_of_join, change_log, validity_periods
from stackroom.scratch import scratch_path
from stackroom.sources.archive import Archive
from stackroom.storage.table import save_table
from stackroom.transform.cleaning import clean


def author_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 author history table, tracking changes to name, role and rating."""
    versions = clean(Archive(spark, data_dir).raw(AUTHORS), AUTHORS)
    periods = validity_periods(
        versions, AUTHORS.key, ["name", "role", "average_rating"]
    )
    return save_table(periods, output or scratch_path(spark, "author_history"))


def book_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes between consecutive versions of each book."""
    tracked_columns = ["title", "format", "publisher", "num_pages", "authors"]
    return change_log(Archive(spark, data_dir).raw(BOOKS), BOOKS.key, tracked_columns)


def reviews_with_book_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current review to its book's reported rating as of the review's record time."""
    archive = Archive(spark, data_dir)
    reviews = archive.current(REVIEWS).select(
        "review_id", "book_id", "review_rating", RECORD_TIME
    )
    return as_of_join(
        reviews, archive.raw(BOOKS), BOOKS.key, ["average_rating", "ratings_count"]
    ).selectExpr(
        *reviews.columns,
        "state_time AS book_version",
        "state.average_rating AS book_rating",
        "state.ratings_count AS book_ratings_count",
    )
