"""Staging tables, which hold one load between the processed zone and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.entities import Entity
from stackroom.storage.catalog import Namespace, recreate_table
from stackroom.storage.snapshots import VersionedFolder
from stackroom.transform.processed import ProcessedZone


class Staging:
    """One typed catalog table per entity, recreated on every load."""

    def __init__(self, spark: SparkSession, namespace: Namespace) -> None:
        self.spark = spark
        self.namespace = namespace
        namespace.create(spark)

    def read(self, entity: Entity) -> DataFrame:
        return self.spark.table(self.namespace.name_of(entity.name))

    def load(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Drop and recreate the entity's typed table, then insert `df`, matching columns by position."""
        name = self.namespace.name_of(entity.name)
        with VersionedFolder(
            self.spark, self.namespace.path_of(entity.name)
        ).refilling() as folder:
            recreate_table(
                self.spark, name, entity.stored_schema, folder, compression="zstd"
            )
            df.write.insertInto(name)
        return self.read(entity)

    def bulk_load(self, entity: Entity, processed_zone: ProcessedZone) -> DataFrame:
        """Load the entity's processed CSV files. Raises FileNotFoundError if there are none."""
        return self.load(entity, processed_zone.read(entity))
