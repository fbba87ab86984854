"""Data quality checks and audits over an archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stackroom.analytics.lists import BEST_AUTHORS
from stackroom.analytics.tables import AnalyticsStore
from stackroom.entities import AUTHORS, BOOKS, ENTITIES, REVIEWS
from stackroom.frames import union_with_label
from stackroom.quality import constraints, deliveries
from stackroom.quality.gate import EmptyTableError, require_rows, row_count_report
from stackroom.quality.profile import profile_columns
from stackroom.sources.archive import Archive
from stackroom.warehouse.queries import open_warehouse
from stackroom.zones import Zones

log = logging.getLogger(__name__)


def warehouse_not_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row count quality gate on a loaded warehouse whose best_authors table is still empty."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    warehouse = open_warehouse(archive, zones)
    warehouse.rebuild(archive.all_raw())
    best_authors = AnalyticsStore(spark, zones.analytics).table(BEST_AUTHORS)
    best_authors.publish()
    table_names = [*warehouse.table_names, best_authors.name]
    try:
        require_rows(spark, table_names)
    except EmptyTableError as error:
        log.warning("the quality gate failed: %s", error)
    return row_count_report(spark, table_names)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated in the warehouse and flag whether their rows conflict."""
    archive = Archive(spark, data_dir)
    return union_with_label(
        {e.name: constraints.find_duplicate_keys(archive.raw(e), e) for e in ENTITIES},
        "entity",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, books and authors that current rows reference but that are missing from the archive."""
    return constraints.find_missing_references(Archive(spark, data_dir).all_raw())


def review_author_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current reviews whose author differs from the book's author, per book and author."""
    archive = Archive(spark, data_dir)
    return constraints.find_misattributed_reviews(
        archive.current(REVIEWS), archive.current(BOOKS)
    )


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current records with out-of-range ratings, counts or publication dates."""
    archive = Archive(spark, data_dir)
    return union_with_label(
        {
            e.name: constraints.find_range_violations(archive.current(e), e)
            for e in (AUTHORS, REVIEWS, BOOKS)
        },
        "entity",
    )


def overlong_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current text values that exceed a SQL warehouse's column length limits."""
    archive = Archive(spark, data_dir)
    return union_with_label(
        {
            e.name: constraints.find_length_violations(archive.current(e), e)
            for e in ENTITIES
        },
        "entity",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values for every column of the four raw inputs."""
    archive = Archive(spark, data_dir)
    return profile_columns(
        {
            entity.name: archive.raw(entity).select(*entity.columns)
            for entity in ENTITIES
        }
    )


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily batch by counting every row as invalid, superseded or staged."""
    return deliveries.reconcile_batches(
        deliveries.arrivals(Archive(spark, data_dir).all_raw())
    )


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each daily upsert: keys inserted, updated, replayed or regressed, plus table growth."""
    return deliveries.summarize_upsert_changes(
        deliveries.arrivals(Archive(spark, data_dir).all_raw())
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and count rows that arrive after a newer version of the same record."""
    return deliveries.summarize_late_arrivals(
        deliveries.arrivals(Archive(spark, data_dir).all_raw())
    )


def delivery_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's daily volume with the previous week's and flag missing days, drops and spikes."""
    return deliveries.detect_volume_anomalies(
        deliveries.arrivals(Archive(spark, data_dir).all_raw())
    )


def review_date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parsed and unparseable review dates per batch."""
    return deliveries.summarize_date_parsing(Archive(spark, data_dir).raw(REVIEWS))
