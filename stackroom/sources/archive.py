"""Archive of all delivered rows, stored unchanged as Parquet with one table per input type."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.entities import (
    BATCH_DATE,
    BIGINT,
    DATE,
    ENTITIES,
    RECORD_TIME,
    STRING,
    Entity,
    extend_schema,
    build_schema,
)
from stackroom.functions.dates import ReportWindow, timestamp_ntz_lit
from stackroom.operators.versions import get_latest_versions
from stackroom.storage.files import Folder

LANDING_FILES_SCHEMA = build_schema(
    file_id=BIGINT, batch_date=DATE, file_name=STRING, content=STRING
)

# Default dates for archive queries. Each query accepts an argument to override the dates it uses.
REPORT_WINDOW = ReportWindow(datetime(2024, 5, 1), datetime(2024, 5, 31))
EARLIER_REPORT_WINDOW = ReportWindow(datetime(2024, 4, 1), datetime(2024, 4, 30))
SECOND_LOAD_FROM = date(2024, 5, 15)
LAST_DELIVERY = date(2024, 6, 30)
NEXT_DELIVERY = date(2024, 7, 1)
TRAIN_BEFORE = datetime(2024, 6, 15)


class Archive:
    """A folder with `raw_<entity>.parquet` for each entity, `review_feed.parquet` and `landing_files.parquet`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def raw(self, entity: Entity) -> DataFrame:
        """Read all versions of an entity's records, each with its delivery `batch_date`."""
        schema = extend_schema(entity.schema, batch_date=DATE)
        return self.spark.read.schema(schema).parquet(
            self._path_of(f"raw_{entity.name}")
        )

    def all_raw(self) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in ENTITIES}

    def current(self, entity: Entity, before: datetime | None = None) -> DataFrame:
        """Return the latest raw version of each record, optionally among those recorded `before` a cutoff."""
        df = self.raw(entity).drop(BATCH_DATE)
        return get_latest_versions(
            df.filter(F.col(RECORD_TIME) < timestamp_ntz_lit(before)) if before else df,
            entity.key,
        )

    def review_feed(self) -> DataFrame:
        """Read the denormalized source feed: each review with its user, book and author."""
        return self.spark.read.parquet(self._path_of("review_feed"))

    def landing_files(self) -> DataFrame:
        """Read the archived landing files, one row per file with its full text content."""
        return self.spark.read.schema(LANDING_FILES_SCHEMA).parquet(
            self._path_of("landing_files")
        )

    def size_in_bytes(self, entity: Entity) -> int:
        return Folder(self.spark, self._path_of(f"raw_{entity.name}")).size_in_bytes()

    def landed_size_in_bytes(self) -> int:
        return Folder(self.spark, self._path_of("landing_files")).size_in_bytes()

    def _path_of(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"


def split_loads(df: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those delivered before `cutoff_date` and those delivered on or after it."""
    is_second_load = F.col(BATCH_DATE) >= F.lit(cutoff_date)
    return df.filter(~is_second_load), df.filter(is_second_load)
