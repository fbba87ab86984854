"""Post-load cleanup. A run deletes only the copies it wrote, and lists other obsolete paths for a retention job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.entities import ENTITIES, Entity
from stackroom.frames import union_with_label, union_all
from stackroom.sources.csv_files import read_csv
from stackroom.sources.records import read_records
from stackroom.storage.files import Folder
from stackroom.storage.snapshots import VersionedFolder
from stackroom.warehouse.tables import Warehouse
from stackroom.zones import Zones

_COUNTED_ZONES = ["landing", "working", "processed", "staging", "warehouse"]


def retired_paths(
    spark: SparkSession, zones: Zones, keep_versions: int = 2
) -> list[str]:
    """List the folders, across all zones, not referenced by their table's last `keep_versions` versions."""
    persistent_tables = _list_tables(
        spark, zones.quarantine, zones.warehouse.path, zones.analytics.path
    )
    return [
        path
        for table in _list_transient_folders(spark, zones) + persistent_tables
        for path in table.retired_paths(keep_versions)
    ]


def delete_superseded_copies(spark: SparkSession, zones: Zones) -> None:
    """Delete the working, processed and staging copies that this process wrote and a later load has replaced."""
    for table in _list_transient_folders(spark, zones):
        for path in table.retired_paths(keep_versions=1):
            Folder(spark, path).discard()


def count_stored_records(spark: SparkSession, zones: Zones) -> DataFrame:
    """Count rows per `zone` and `entity`, in all stored files (including hidden ones) or the warehouse table."""
    warehouse = Warehouse(spark, zones.warehouse)

    def list_stored_paths(path: str) -> list[str]:
        return VersionedFolder(spark, path).stored_paths()

    def read_zone_labels(entity: Entity) -> Iterator[DataFrame]:
        schema, name = entity.stored_schema, entity.name
        dfs_by_zone = {
            "processed": [
                read_csv(spark, path, schema)
                for path in list_stored_paths(f"{zones.processed}/{name}")
            ],
            "staging": [
                spark.read.schema(schema).parquet(path)
                for path in list_stored_paths(zones.staging.path_of(name))
            ],
            "warehouse": [warehouse.read(entity)],
        }
        return (
            df.select(F.lit(zone).alias("zone"))
            for zone, dfs in dfs_by_zone.items()
            for df in dfs
        )

    label_dfs = [
        union_with_label(
            {entity.name: union_all(read_zone_labels(entity)) for entity in ENTITIES},
            "entity",
        )
    ]
    # The entities share these zones' folders, so each folder is listed and read once for all of them.
    for zone, paths in (
        ("landing", [zones.landing]),
        ("working", list_stored_paths(zones.working)),
    ):
        label_dfs += [
            read_records(spark, path).select("entity", F.lit(zone).alias("zone"))
            for path in paths
        ]
    all_zones = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(_COUNTED_ZONES)).alias("zone")
    )
    zone_entity_pairs = all_zones.withColumn(
        "entity", F.explode(F.lit([entity.name for entity in ENTITIES]))
    )
    partial_counts = zone_entity_pairs.selectExpr("*", "0L AS rows").unionByName(
        union_all(label_dfs).selectExpr("*", "1L AS rows")
    )
    return partial_counts.groupBy("zone", "entity").agg(
        F.sum("rows").alias("row_count")
    )


def _list_transient_folders(spark: SparkSession, zones: Zones) -> list[VersionedFolder]:
    return [
        VersionedFolder(spark, zones.working),
        *_list_tables(spark, zones.processed, zones.staging.path),
    ]


def _list_tables(spark: SparkSession, *zone_paths: str) -> list[VersionedFolder]:
    folders = [Folder(spark, zone_path) for zone_path in zone_paths]
    return [
        VersionedFolder(spark, folder.child(name))
        for folder in folders
        for name in folder.names()
    ]
