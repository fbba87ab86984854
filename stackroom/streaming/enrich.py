"""Jobs that enrich the review stream using stream-static and stream-stream joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stackroom.entities import RECORD_TIME
from stackroom.operators.joins import skew_join
from stackroom.recommend.high_rated import high_rated_books
from stackroom.scratch import materialize
from stackroom.streaming.copies import (
    DUPLICATE_COUNT_COLUMN,
    collapse_duplicates,
    expand_duplicates,
)
from stackroom.streaming.job import StreamJob
from stackroom.streaming.lateness import is_on_time, with_event_time_watermark

MATCH_SECONDS = 3600


class HighRatedReviews(StreamJob):
    """Appends incoming reviews of recommended books, enriched with the ratings from the book and author records."""

    def __init__(
        self, spark: SparkSession, path: str, books: DataFrame, authors: DataFrame
    ) -> None:
        super().__init__(spark, path)
        rating_aggs = [
            F.max(column).alias(column) for column in ("book_rating", "author_rating")
        ]
        # Spark re-evaluates the static side of a join on every trigger, so aggregate and materialize it once.
        self._recommended = materialize(
            high_rated_books(books, authors).groupBy("book_id").agg(*rating_aggs)
        )

    def sinks(self, reviews_df: DataFrame) -> list[DataStreamWriter]:
        incoming_df = reviews_df.select(
            "review_id", "book_id", "review_rating", RECORD_TIME
        )
        return [
            self._append(
                "reviews", skew_join(incoming_df, self._recommended, "book_id")
            )
        ]

    def result(self) -> DataFrame:
        return self.appended("reviews")


class ReviewUserMatch(StreamJob):
    """Joins each on-time review to its user's on-time profile records from up to an hour before or after.

    The hour bucket is part of the join key, and each profile record is replicated to its own and both adjacent
    buckets. This spreads a hot user key across state partitions and compares only rows that are close in time.
    """

    def sinks(
        self, reviews_df: DataFrame, users_df: DataFrame
    ) -> list[DataStreamWriter]:
        left_df = _prepare_events(reviews_df, "review_id", "reviewed_at").select(
            "review_id",
            "user_id",
            F.col(RECORD_TIME).alias("review_time"),
            F.col(DUPLICATE_COUNT_COLUMN).alias("review_copies"),
            "reviewed_at",
            _hour_bucket("reviewed_at").alias("hour"),
        )
        right_df = _prepare_events(users_df, "location", "profiled_at").select(
            F.col("user_id").alias("profile_id"),
            F.col(RECORD_TIME).alias("user_time"),
            "location",
            F.col(DUPLICATE_COUNT_COLUMN).alias("profile_copies"),
            "profiled_at",
            F.explode(
                F.sequence(
                    _hour_bucket("profiled_at") - 1, _hour_bucket("profiled_at") + 1
                )
            ).alias("offered_hour"),
        )
        tolerance = f"INTERVAL {MATCH_SECONDS} SECONDS"
        join_condition = F.expr(
            "user_id = profile_id AND hour = offered_hour "
            f"AND profiled_at >= reviewed_at - {tolerance} AND profiled_at <= reviewed_at + {tolerance}"
        )
        pairs_df = expand_duplicates(
            left_df.join(right_df, join_condition), "review_copies", "profile_copies"
        )
        return [
            self._append(
                "pairs",
                pairs_df.select(
                    "review_id", "user_id", "review_time", "user_time", "location"
                ),
            )
        ]

    def result(self) -> DataFrame:
        return self.appended("pairs")


def _prepare_events(df: DataFrame, payload_col: str, event_time_col: str) -> DataFrame:
    """Filter to on-time rows with a user ID, keep `payload_col`, collapse duplicates and watermark `event_time_col`."""
    columns = ["user_id", RECORD_TIME, payload_col]
    valid_df = df.filter(is_on_time() & F.col("user_id").isNotNull()).select(columns)
    return with_event_time_watermark(
        collapse_duplicates(valid_df, columns), event_time_col
    )


def _hour_bucket(event_time_col: str) -> Column:
    return F.floor(F.unix_seconds(event_time_col) / MATCH_SECONDS)
