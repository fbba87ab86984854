"""Recommendation queries over the current rows of an archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import AUTHORS, BOOKS, REVIEWS
from stackroom.frames import union_with_label
from stackroom.operators.joins import skew_join
from stackroom.recommend import co_reading
from stackroom.recommend.backtest import (
    recommend_popular_unseen,
    evaluate_recommendations,
)
from stackroom.scratch import materialize, scratch_path, self_contained
from stackroom.sources.archive import TRAIN_BEFORE, Archive
from stackroom.storage.table import save_table
from stackroom.warehouse.queries import open_warehouse
from stackroom.zones import Zones


def books_read_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book pairs with at least three readers in common, with their Jaccard similarity and lift."""
    return co_reading.book_pairs(Archive(spark, data_dir).current(REVIEWS))


def similar_books_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten most similar books by cosine similarity of ratings."""
    return co_reading.similar_books(Archive(spark, data_dir).current(REVIEWS))


def recommend_from_co_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread books per reader using item-based collaborative filtering."""
    return co_reading.from_co_readers(Archive(spark, data_dir).current(REVIEWS))


def frequent_author_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four authors reviewed by the same readers."""
    return co_reading.author_sets(Archive(spark, data_dir).current(REVIEWS))
