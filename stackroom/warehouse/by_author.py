"""Reviews and authors bucketed on the same join key, so they can be joined without a shuffle.

A bucketed join reads each bucket in one task, so an author with a large share of the reviews would cause a straggler.
Reviews for these hot keys go to a separate partition, which is read using regular file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import AUTHORS, REVIEWS, Entity
from stackroom.operators.joins import skew_join
from stackroom.storage.catalog import PARTITION, Namespace, snapshot_table_name
from stackroom.storage.table import MIN_BUCKETS, TableLayout, Table

KEY = "author_id"
HOT_KEY_PARTITION = "crowded"
REGULAR_PARTITION = "regular"
NULL_KEY_PARTITION = "anonymous"


class AuthorStore:
    """The `reviews_by_author` and `authors_by_author` tables, which share the same bucketing."""

    def __init__(
        self, spark: SparkSession, namespace: Namespace, buckets: int = MIN_BUCKETS
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.buckets = buckets
        namespace.create(spark)

    def write(self, reviews_df: DataFrame, authors_df: DataFrame) -> None:
        """Overwrite both tables with the given cleaned, current rows."""
        hot_keys = self._crowded_authors(reviews_df)
        hot_keys_sql = ", ".join(["NULL", *map(str, hot_keys)])
        partition_expr = f"CASE WHEN {KEY} IS NULL THEN '{NULL_KEY_PARTITION}' WHEN {KEY} IN ({hot_keys_sql}) THEN '{HOT_KEY_PARTITION}' ELSE '{REGULAR_PARTITION}' END"
        writes = [
            (self.table(REVIEWS, partition_expr), reviews_df),
            (self.table(AUTHORS), authors_df),
        ]
        run_concurrently(
            self.spark,
            lambda write: write[0].overwrite(
                write[1], notes={HOT_KEY_PARTITION: hot_keys}
            ),
            writes,
        )

    def rating_gaps(self) -> DataFrame:
        """Join each review to every stored row for its author and compute the rating difference."""
        reviews_table = self.table(REVIEWS)
        authors_table = self.table(AUTHORS)
        ratings_df = self._bucketed(authors_table).select(
            KEY, F.col("average_rating").alias("author_rating")
        )
        review_columns = ["review_id", KEY, "book_id", "review_rating"]
        regular_df = (
            self._bucketed(reviews_table)
            .filter(F.col(PARTITION) == REGULAR_PARTITION)
            .select(*review_columns)
            .join(ratings_df, KEY)
        )
        hot_key_ratings_df = ratings_df.filter(
            F.col(KEY).isin(reviews_table.snapshot.notes[HOT_KEY_PARTITION])
        )
        hot_key_df = skew_join(
            reviews_table.read([HOT_KEY_PARTITION]).select(*review_columns),
            hot_key_ratings_df,
            KEY,
        )
        rating_gap = F.col("review_rating") - F.col("author_rating")
        return hot_key_df.unionByName(regular_df).withColumn("rating_gap", rating_gap)

    def table(self, entity: Entity, partition_by: str | None = None) -> Table:
        name = f"{entity.name}_by_author"
        layout = TableLayout(partition_by, KEY, self.buckets)
        return Table(
            self.spark,
            self.namespace.path_of(name),
            entity.stored_schema,
            layout,
            self.namespace.name_of(name),
        )

    def _bucketed(self, table: Table) -> DataFrame:
        name = snapshot_table_name(table.name, table.snapshot)
        if not self.spark.catalog.tableExists(name):
            table.publish()
        return self.spark.table(name)

    def _crowded_authors(self, reviews_df: DataFrame) -> list[int]:
        """Return ids of authors whose reviews exceed half an average bucket (always fewer than `2 * buckets` ids)."""
        counts_df = reviews_df.filter(F.col(KEY).isNotNull()).groupBy(KEY).count()
        hot_keys_df = counts_df.filter(
            F.col("count") * (2 * self.buckets) > counts_df.agg(F.sum("count")).scalar()
        )
        return sorted(row[KEY] for row in hot_keys_df.collect())
