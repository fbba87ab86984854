"""Approximate queries over an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import REVIEWS
from stackroom.scratch import scratch_path
from stackroom.sketches.estimates import (
    DailyReaderSketches,
    find_heavy_hitters,
    estimate_rating_quantiles,
    estimate_readers_per_author,
)
from stackroom.sources.archive import Archive


def approx_readers_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's distinct reader count directly from the raw reviews."""
    return estimate_readers_per_author(Archive(spark, data_dir).raw(REVIEWS))


def approx_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active readers from one stored sketch per day."""
    sketches = DailyReaderSketches(spark, scratch_path(spark, "daily_readers"))
    sketches.add(Archive(spark, data_dir).raw(REVIEWS))
    return sketches.active_readers()


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's 10th, 50th and 90th percentile ratings from the current reviews."""
    return estimate_rating_quantiles(Archive(spark, data_dir).current(REVIEWS))


def approx_most_reviewed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books that account for at least 0.5% of the raw review rows, with estimated counts."""
    return find_heavy_hitters(Archive(spark, data_dir).raw(REVIEWS), "book_id")
