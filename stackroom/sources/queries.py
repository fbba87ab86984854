"""File ingestion and export jobs over an archive. Each uses isolated zones in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.concurrency import run_concurrently
from stackroom.entities import ENTITIES, REVIEWS, USERS, Entity
from stackroom.frames import union_all
from stackroom.scratch import scratch_path
from stackroom.sources.archive import Archive
from stackroom.sources.csv_files import export_gzip
from stackroom.sources.intake import validate_and_quarantine, count_validation_results
from stackroom.sources.landing import FileZone, rebuild_working_zone
from stackroom.sources.records import accepted
from stackroom.zones import Zones

ARCHIVE_BYTES_PER_EXPORT_FILE = 128 * 2**20
MIN_EXPORT_FILES = 8

_STORAGE_COLUMNS = ("path", "written_at")


def restore_landing_zone(archive: Archive, zones: Zones) -> FileZone:
    """Restore the archived files to the landing zone and return the zone."""
    landing = FileZone(archive.spark, zones.landing)
    landing.restore(archive.landing_files())
    return landing


def list_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the landing zone with its size and the entity whose job it would trigger."""
    return (
        restore_landing_zone(Archive(spark, data_dir), Zones.scratch(spark))
        .listing()
        .drop(*_STORAGE_COLUMNS)
    )


def copy_landing_to_working(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the entity files to an empty working zone and list the copies with their checksums."""
    zones = Zones.scratch(spark)
    landing = restore_landing_zone(Archive(spark, data_dir), zones)
    return (
        rebuild_working_zone(landing, zones.working)
        .checksums()
        .drop("entity", *_STORAGE_COLUMNS)
    )


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from all landed review files and quarantine the rest."""
    return _read_files(spark, data_dir, REVIEWS)


def read_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from all landed user files and quarantine the rest."""
    return _read_files(spark, data_dir, USERS)


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per landed entity file that are valid, have the wrong field count, or have an invalid value."""
    zones = Zones.scratch(spark)
    landing = restore_landing_zone(Archive(spark, data_dir), zones)
    validated_dfs = run_concurrently(
        spark,
        lambda entity: validate_and_quarantine(landing, entity, zones.quarantine),
        ENTITIES,
    )
    results_df = union_all(df.select("file_id", "reason") for df in validated_dfs)
    return count_validation_results(
        landing.listing().filter("entity IS NOT NULL"), results_df
    )


def export_reviews_gzip(
    spark: SparkSession, data_dir: str, num_files: int | None = None
) -> DataFrame:
    """Export the current reviews as gzip CSV files of roughly equal row counts and read them back."""
    archive = Archive(spark, data_dir)
    num_files = num_files or max(
        MIN_EXPORT_FILES,
        archive.size_in_bytes(REVIEWS) // ARCHIVE_BYTES_PER_EXPORT_FILE,
    )
    return export_gzip(
        archive.current(REVIEWS), scratch_path(spark, "export"), num_files
    ).read()


def _read_files(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    zones = Zones.scratch(spark)
    landing = restore_landing_zone(Archive(spark, data_dir), zones)
    return accepted(validate_and_quarantine(landing, entity, zones.quarantine)).select(
        "file_id", *entity.columns
    )
