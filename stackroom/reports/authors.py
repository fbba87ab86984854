"""Reports on authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.functions.ratings import valid_rating
from stackroom.operators.ranking import top_n_per_group
from stackroom.reports.readers import review_month


def build_scorecard(
    authors: DataFrame, books: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row of metrics per author. Each input is aggregated by author before the joins."""
    stated_ratings = authors.groupBy("author_id").agg(
        F.max(valid_rating("average_rating")).alias("stated_rating")
    )
    book_counts = books.groupBy(F.col("authors").alias("author_id")).agg(
        F.count_distinct("book_id").alias("book_count")
    )
    review_stats = reviews.groupBy("author_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("user_id").alias("reader_count"),
        F.avg(valid_rating()).alias("mean_rating"),
        F.sum(F.greatest("review_votes", F.lit(0))).alias("total_votes"),
    )
    scorecard = stated_ratings.join(book_counts, "author_id", "left").join(
        review_stats, "author_id", "left"
    )
    return scorecard.fillna(
        0, ["book_count", "review_count", "reader_count", "total_votes"]
    )


def most_reviewed_by_month(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most reviewed authors for each review month, with their share of that month's reviews."""
    author_months = reviews.filter("author_id IS NOT NULL").select(
        review_month(reviews).alias("month"), "author_id"
    )
    counts = author_months.groupBy("month", "author_id").agg(
        F.count("*").alias("review_count")
    )
    totals = counts.groupBy("month").agg(F.sum("review_count").alias("total"))
    top_authors = top_n_per_group(
        counts, "month", [F.desc("review_count"), "author_id"], top_n
    )
    return (
        top_authors.join(totals, "month")
        .withColumn("share", F.col("review_count") / F.col("total"))
        .drop("total")
    )


def most_reviewed_books(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each author's most reviewed books, using the `author_id` recorded on the reviews."""
    by_author_book = reviews.dropna(subset=["author_id", "book_id"]).groupBy(
        "author_id", "book_id"
    )
    book_stats = by_author_book.agg(
        F.count("*").alias("review_count"), F.avg(valid_rating()).alias("mean_rating")
    )
    return top_n_per_group(
        book_stats, "author_id", [F.desc("review_count"), "book_id"], top_n
    )
