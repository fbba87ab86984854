"""Incrementally maintained review aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stackroom.entities import BIGINT, REVIEWS, build_schema
from stackroom.frames import union_all
from stackroom.functions.ratings import valid_rating
from stackroom.operators.joins import skew_join
from stackroom.storage.table import Table
from stackroom.warehouse.keyed import KeyedTable

# Use decimal sums so that subtracting a rating exactly reverses adding it.
_EXACT_DECIMAL = DecimalType(38, 18)
_MEASURES = {
    "review_count": BIGINT,
    "rated_count": BIGINT,
    "rating_sum": _EXACT_DECIMAL,
}


class ReviewTotals:
    """Stored counts and rating sums per non-null value of the review column `key`."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.key = key
        self.table = Table(spark, path, build_schema(**{key: BIGINT}, **_MEASURES))

    def read(self) -> DataFrame:
        mean = F.try_divide(F.col("rating_sum").cast("double"), F.col("rated_count"))
        return self.table.read().select(
            self.key, "review_count", "rated_count", mean.alias("mean_rating")
        )

    def apply(self, removed_df: DataFrame, added_df: DataFrame, sequence: int) -> None:
        """Subtract `removed_df` from the totals and add `added_df`. Idempotent per `sequence`."""
        if self.table.has_applied(sequence):
            return
        combined_df = union_all(
            [
                self.table.read(),
                self._entries(removed_df, -1),
                self._entries(added_df, 1),
            ]
        )
        totals_df = combined_df.groupBy(self.key).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        self.table.overwrite(totals_df.filter("review_count > 0"), sequence=sequence)

    def _entries(self, reviews_df: DataFrame, sign: int) -> DataFrame:
        ratings_df = reviews_df.filter(F.col(self.key).isNotNull()).select(
            self.key, valid_rating().alias("rating")
        )
        return ratings_df.selectExpr(
            self.key,
            f"{sign} AS review_count",
            f"IF(rating IS NULL, 0, {sign}) AS rated_count",
            f"CAST({sign} * coalesce(rating, 0) AS {_EXACT_DECIMAL.simpleString()}) AS rating_sum",
        )


def upsert_with_totals(
    reviews: KeyedTable, totals: ReviewTotals, staged_df: DataFrame, load_no: int
) -> None:
    """Upsert staged reviews and keep `totals` in sync.

    The totals are committed first, while the rows to be replaced can still be read. If the run stops
    between the two commits, a retry skips the totals and completes the upsert.
    """
    replaced_df = skew_join(
        reviews.read(), staged_df.select(REVIEWS.key).distinct(), REVIEWS.key, "semi"
    )
    totals.apply(replaced_df, staged_df, load_no)
    reviews.upsert(staged_df, load_no)
