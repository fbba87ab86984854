"""Transform jobs that run on an archive. Each job uses its own zones in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import AUTHORS, BOOKS, RECORD_TIME, REVIEWS, USERS, Entity
from stackroom.frames import union_with_label
from stackroom.scratch import scratch_path
from stackroom.sources.archive import SECOND_LOAD_FROM, Archive, split_loads
from stackroom.sources.csv_files import write_csv
from stackroom.transform.feed import FeedFiles
from stackroom.transform.processed import ProcessedZone
from stackroom.zones import Zones

# Per-entity source expressions for the author, text and rating columns in `union_entities`.
_SUMMARY_COLUMNS = {
    AUTHORS: ("author_id", "name", "average_rating"),
    REVIEWS: ("author_id", "review_text", "review_rating"),
    BOOKS: ("authors", "title", "average_rating"),
    USERS: ("NULL", "location", "NULL"),
}


def transform_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each author, with a normalized name, read back from the processed zone."""
    return _transform(spark, data_dir, AUTHORS)


def transform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review, with parsed dates, read back from the processed zone."""
    return _transform(spark, data_dir, REVIEWS)


def transform_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each book, read back from the processed zone."""
    return _transform(spark, data_dir, BOOKS)


def transform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each user, with the address unchanged, read back from the processed zone."""
    return _transform(spark, data_dir, USERS)


def split_review_feed(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Split the denormalized feed into the four entity files over two deliveries, and read the records back."""
    feed_files = FeedFiles(spark, scratch_path(spark, "feed"))
    for delivery_no, delivery_df in enumerate(
        split_loads(Archive(spark, data_dir).review_feed(), split_date), 1
    ):
        feed_files.append(delivery_df, delivery_no)
    return union_entities(feed_files.read)


def union_entities(read_entity: Callable[[Entity], DataFrame]) -> DataFrame:
    """Union all four entities into a common schema of id, author, main text, rating and record time."""
    summary_dfs = {
        entity.name: read_entity(entity)
        .selectExpr(entity.key, *columns, RECORD_TIME)
        .toDF("id", "author_id", "text_value", "rating", RECORD_TIME)
        for entity, columns in _SUMMARY_COLUMNS.items()
    }
    return union_with_label(summary_dfs, "entity")


def _transform(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    zones = Zones.scratch(spark)
    delivery_path = f"{zones.working}/{entity.file_name}"
    write_csv(
        Archive(spark, data_dir).raw(entity).select(*entity.columns), delivery_path
    )
    processed_zone = ProcessedZone(spark, zones.processed)
    processed_zone.transform_file(entity, delivery_path)
    return processed_zone.table(entity).read()
