"""Split the denormalized review feed (review, user, book and author per record) into the four entity files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import BATCH_DATE, ENTITIES, Entity
from stackroom.functions.text import clean_review_text
from stackroom.sources.csv_files import read_csv, write_csv
from stackroom.sources.file_tasks import IN_PROGRESS_DIR
from stackroom.storage.files import Folder


def extract_entity_records(feed_df: DataFrame, entity: Entity) -> DataFrame:
    """Extract one entity record per feed row. Books and authors share the same `average_rating` column."""
    derived_columns = {
        "review_text": clean_review_text("review_text"),
        "authors": F.col("author_id"),
    }
    return feed_df.withColumns(derived_columns).select(*entity.columns)


class FeedFiles:
    """The four CSV outputs that feed deliveries are appended to, laid out as a landing zone that `load` reads.

    If `day` is set, all deliveries belong to that day's batch. Otherwise, each delivery's batch date is its write date.
    """

    def __init__(self, spark: SparkSession, path: str, day: date | None = None) -> None:
        self.spark = spark
        self.zone = Folder(spark, path)
        self._batch = f"{BATCH_DATE}={day}/" if day else ""

    def read(self, entity: Entity) -> DataFrame:
        output_path = self.zone.child(f"{self._batch}{entity.file_name}")
        return read_csv(self.spark, output_path, entity.schema).select(*entity.columns)

    def append(self, delivery_df: DataFrame, delivery_no: int) -> None:
        """Append a delivery as new files, atomically per output. Skip outputs that already contain `delivery_no`."""

        def append_entity(entity: Entity) -> None:
            target_dir = f"{self._batch}{entity.file_name}/delivery={delivery_no}"
            if not self.zone.exists(target_dir):
                temp_dir = self.zone.new_child(f"{IN_PROGRESS_DIR}/{entity.name}")
                write_csv(
                    extract_entity_records(delivery_df, entity),
                    self.zone.child(temp_dir),
                )
                self.zone.move(temp_dir, target_dir)

        run_concurrently(self.spark, append_entity, ENTITIES)
