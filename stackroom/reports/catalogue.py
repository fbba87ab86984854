"""Reports that join reviews to their dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackroom.entities import RECORD_TIME
from stackroom.functions.ratings import valid_rating
from stackroom.functions.text import normalize_category, clean_name, empty_to_null
from stackroom.operators.joins import skew_join

UNKNOWN = "(unknown)"
ALL = "(all)"


def denormalize_reviews(
    reviews: DataFrame, books: DataFrame, authors: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich reviews with book, publisher, author and reader names without dropping or duplicating rows."""
    dimensions = {
        "book_id": _deduplicate_by_key(
            books,
            "book_id",
            title=empty_to_null("title"),
            publisher=empty_to_null("publisher"),
        ),
        "author_id": _deduplicate_by_key(authors, "author_id", name=clean_name("name")),
        "user_id": _deduplicate_by_key(
            users, "user_id", user_display_name=empty_to_null("user_display_name")
        ),
    }
    denormalized = reviews.select(
        "review_id", "user_id", "book_id", "author_id", "review_rating", RECORD_TIME
    )
    for join_key, dimension in dimensions.items():
        denormalized = skew_join(denormalized, dimension, join_key, "left")
    return denormalized


def publisher_format_totals(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Roll up reviews, books, readers and mean rating by publisher and format (level 2), publisher (1) and overall (0).

    A book has one publisher and format, so every measure except the reader count derives from per-book totals.
    This needs one distinct count instead of two and cuts the rows expanded by the rollup to a third.
    """
    book_dim = _deduplicate_by_key(
        books,
        "book_id",
        publisher=normalize_category("publisher"),
        format=normalize_category("format"),
    )
    book_totals = reviews.groupBy("book_id").agg(
        F.count("*").alias("reviews"),
        F.count(valid_rating()).alias("rated"),
        F.sum(valid_rating()).alias("total"),
    )
    facts = book_totals.unionByName(
        reviews.select("book_id", "user_id"), allowMissingColumns=True
    )
    enriched_facts = skew_join(facts, book_dim, "book_id", "left").fillna(
        UNKNOWN, ["publisher", "format"]
    )
    totals = enriched_facts.rollup("publisher", "format").agg(
        F.expr("CAST(2 - grouping(publisher) - grouping(format) AS INT) AS level"),
        F.sum("reviews").alias("review_count"),
        F.expr("count_if(reviews IS NOT NULL AND book_id IS NOT NULL) AS book_count"),
        F.count_distinct("user_id").alias("reader_count"),
        F.expr("try_divide(sum(total), sum(rated)) AS mean_rating"),
    )
    return totals.fillna(ALL, ["publisher", "format"]).selectExpr(
        "level", "* EXCEPT (level)"
    )


def _deduplicate_by_key(df: DataFrame, key: str, **columns: Column) -> DataFrame:
    """Return one row per key, taking the maximum of each column independently."""
    return df.groupBy(key).agg(
        *(F.max(column).alias(name) for name, column in columns.items())
    )
