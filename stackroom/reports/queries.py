"""Reporting queries over the current rows of an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import AUTHORS, BOOKS, REVIEWS, USERS
from stackroom.operators.versions import filter_valid_versions
from stackroom.reports import authors, books, catalogue, readers
from stackroom.scratch import scratch_path
from stackroom.sources.archive import Archive
from stackroom.storage.table import save_table


def review_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a denormalized reporting table of reviews with book, author and reader attributes."""
    archive = Archive(spark, data_dir)
    denormalized = catalogue.denormalize_reviews(
        *map(archive.current, (REVIEWS, BOOKS, AUTHORS, USERS))
    )
    return save_table(denormalized, output or scratch_path(spark, "review_wide_table"))


def publisher_format_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, readers and mean rating by publisher and format, with subtotals and a grand total."""
    archive = Archive(spark, data_dir)
    return catalogue.publisher_format_totals(
        archive.current(REVIEWS), archive.current(BOOKS)
    )


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's book, review, reader and vote counts, with their observed and stated ratings."""
    return authors.build_scorecard(
        *map(Archive(spark, data_dir).current, (AUTHORS, BOOKS, REVIEWS))
    )


def monthly_popular_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed authors for each review month."""
    return authors.most_reviewed_by_month(Archive(spark, data_dir).current(REVIEWS))


def top_books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's three most reviewed books."""
    return authors.most_reviewed_books(Archive(spark, data_dir).current(REVIEWS))


def reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reader's review volume, mean rating, active days, longest streak and favourite author."""
    return readers.summarize_activity(Archive(spark, data_dir).current(REVIEWS))


def reader_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for reader cohorts defined by the month of their first review."""
    return readers.cohort_retention(Archive(spark, data_dir).current(REVIEWS))


def book_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's rating histogram, mean and exact median."""
    return books.rating_distribution(Archive(spark, data_dir).current(REVIEWS))


def trending_books_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten books by week-over-week increase in review count."""
    return books.find_trending_books(Archive(spark, data_dir).current(REVIEWS))


def book_rating_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which several readers rated a book far above or below its baseline rating."""
    return books.detect_rating_swings(Archive(spark, data_dir).current(REVIEWS))


def top_books_weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books by Bayesian average rating, so books with very few ratings do not dominate."""
    archive = Archive(spark, data_dir)
    return books.best_by_weighted_rating(
        archive.current(REVIEWS), filter_valid_versions(archive.raw(BOOKS), BOOKS.key)
    )


def top_books_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten books by reader count per region, parsed from the last line of each reader's address."""
    archive = Archive(spark, data_dir)
    return books.most_read_by_region(archive.current(REVIEWS), archive.current(USERS))


def most_voted_reviews_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most voted spoiler-free reviews for each book."""
    return books.featured_reviews(Archive(spark, data_dir).current(REVIEWS))
